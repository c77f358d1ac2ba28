"""Exact de-duplication of texts through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A to Z. The index
holds one entry per distinct text. Its directory maps the leading bits of the
text's hash to buckets: a bucket with too many entries doubles its part of the
directory and splits by one more bit. Each bucket, a range of hash values, is
owned by one task, which chains entries whose hashes collide.

Nulls count as empty texts. Repeated rows are copies like any others. An empty
table gives an empty result. Only the named id and text columns are read, so
further columns may have any names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, store, whole_rows

# The directory has at most 2 ** MAX_DEPTH slots, whatever the size of the corpus.
MAX_DEPTH = 14
BUCKET_ENTRIES = 4096


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(letters)


def directory_depths(counts: dict[int, int], max_depth: int = MAX_DEPTH,
                     bucket_entries: int = BUCKET_ENTRIES) -> list[tuple[int, int, int]]:
    """(first slot, slots, depth) of every bucket, from entries per slot at ``max_depth``.

    Starts with one bucket for the whole range and splits each overfull one in
    half. A bucket of a single slot cannot split and keeps all its entries.
    """
    done, open_buckets = [], [(0, 1 << max_depth, 0, counts)]
    while open_buckets:
        first, slots, depth, own = open_buckets.pop()
        if slots == 1 or sum(own.values()) <= bucket_entries:
            done.append((first, slots, depth))
            continue
        half = first + slots // 2
        low = {slot: n for slot, n in own.items() if slot < half}
        high = {slot: n for slot, n in own.items() if slot >= half}
        open_buckets += [(half, slots // 2, depth + 1, high), (first, slots // 2, depth + 1, low)]
    return sorted(done)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    return (docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
            .select("doc_id", "body", F.xxhash64("body").alias("hash")))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_depth: int = MAX_DEPTH, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index: (bucket, hash, chain, text_sha256, keep_id, group_size) per distinct text.

    Grouping by hash and text compares the bytes of colliding texts. Copies are
    combined before the shuffle, so one text with very many copies is no hot key.
    """
    entries = store(
        _keyed(docs, doc_id, text).groupBy("hash", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-dedup-entries")
    slot = F.shiftrightunsigned("hash", 64 - max_depth).cast("int").alias("slot")
    # At most 2 ** max_depth counts reach the driver.
    counts = {r["slot"]: r["n"] for r in
              entries.groupBy(slot).agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = docs.sparkSession.createDataFrame(
        directory_depths(counts, max_depth, bucket_entries), "first INT, slots INT, depth INT")
    directory = buckets.select(
        F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("slot"),
        F.col("first").alias("bucket"))
    owned = (entries.withColumn("slot", slot).join(F.broadcast(directory), "slot")
             .repartition("bucket"))
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("text_sha256"))
    return store(owned.select("bucket", "hash", chain.alias("chain"), "text_sha256", "keep_id",
                              "group_size"), "exact-dedup-index")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with the row that stands for its text.

    Columns: doc_id, keep_id (largest doc_id of the equal texts), group_size,
    kept, text_sha256 (of the lower-cased text), bucket.
    """
    index = build_index(docs, doc_id, text)
    rows = _keyed(docs, doc_id, text).select("doc_id", "hash",
                                             F.sha2("body", 256).alias("text_sha256"))
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "bucket")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row of each distinct text, with all its columns: the one with the largest doc_id."""
    index = build_index(docs, doc_id, text)
    body = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    kept = (whole_rows(docs, doc_id=F.col(doc_id), hash=F.xxhash64(body),
                       text_sha256=F.sha2(body, 256))
            .join(index, ["hash", "text_sha256"])
            .filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    single = kept.filter("group_size = 1").select("row.*")
    # Rows repeated under one doc_id all match it; only groups with copies can hold such rows.
    repeated = kept.filter("group_size > 1").dropDuplicates(["hash", "text_sha256"]).select("row.*")
    return single.unionByName(repeated)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each text."""
    return exact_duplicates(documents(spark, root))
