"""Raw documents to packed training sequences, one stored step after the other.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet before the next stage reads it. All stages but the last return the
columns of ``docs``. An empty table passes through as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, near_dedup, packing, quality_rules, secret_scan
from tessera.llm.common import documents, store


def _with_length(docs: DataFrame) -> DataFrame:
    """The stated text length, where the table has one, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop poor documents and take boilerplate lines out of the others."""
    return _with_length(quality_rules.keep_good_documents(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets; every document stays."""
    return _with_length(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"pipeline-{name}")
    return docs
