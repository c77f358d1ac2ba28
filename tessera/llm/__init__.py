"""Operators that turn raw documents into training data: filters, dedup, tokens, packing, shards."""
