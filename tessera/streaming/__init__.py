"""Structured Streaming jobs over a page-hit topic: parsing with rejects,
sessions, tumbling counts, checkpointed sinks and late-hit reports."""
