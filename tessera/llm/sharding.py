"""Reproducible shuffle of a table into equal shards by a permutation of its row numbers.

A Feistel network permutes the numbers 0 to n - 1: each number is split into
two digits, and rounds add a keyed hash of one digit to the other. The digits
span slightly more than n numbers; a result outside the table walks on through
the permutation until it falls inside (cycle walking). Shard and slot follow
from the permuted number alone, so any row's place can be computed, and any
shard can be read in shuffled order, without sorting the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, number_rows

ROUNDS = 6
# Walks longer than this have a probability below 64 ** -64 and raise an error.
_MAX_WALK = 64


def _digits(n: int) -> tuple[int, int]:
    """Sizes of the two digits: as equal as possible, with a product of at least ``n``."""
    high = max(1, math.isqrt(n))
    return high, max(1, -(-n // high))


def _feistel(x: Column, n: int, seed: int) -> Column:
    high_size, low_size = _digits(n)
    low = F.pmod(x, F.lit(low_size))
    high = ((x - low) / low_size).cast("long")
    pair = F.struct(high.alias("h"), low.alias("l"))

    def round_(state: Column, i: Column) -> Column:
        h, l = state["h"], state["l"]
        key = F.lit(seed) * F.lit(ROUNDS) + i
        new_h = F.pmod(h + F.pmod(F.xxhash64(key, l), F.lit(high_size)), F.lit(high_size))
        new_l = F.pmod(l + F.pmod(F.xxhash64(key, h), F.lit(low_size)), F.lit(low_size))
        even = i % 2 == 0
        return F.struct(F.when(even, new_h).otherwise(h).alias("h"),
                        F.when(even, l).otherwise(new_l).alias("l"))

    rounds = F.array(*[F.lit(i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(rounds, pair, round_, lambda s: s["h"] * F.lit(low_size) + s["l"])


def permuted(row_number: Column, n: int, seed: int = 0) -> Column:
    """The place, from 0 to ``n`` - 1, of a row number in the shuffled table."""
    high_size, low_size = _digits(n)
    walks = min(high_size * low_size - n, _MAX_WALK)
    place = _feistel(row_number.cast("long"), n, seed)
    if walks:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(walks)), place,
                            lambda x, _: F.when(x < n, x).otherwise(_feistel(x, n, seed)))
        place = F.when(place < n, place).otherwise(
            F.raise_error(F.lit("cycle walking left the table")).cast("long"))
    return place


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = 16,
                        seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row numbers follow the order of ``keys``; equal rows are interchangeable.
    Shards differ by one row at most. Pass narrow rows: the texts themselves are
    only needed when the shards are written.
    """
    numbered = number_rows(rows, keys, "shards")
    n = numbered.count()
    place = permuted(F.col("row_number"), max(n, 1), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_place", "row_number"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 16 shards of equal row counts.

    size is the text's bytes in UTF-8 plus one; a null text has none and the
    checksum of an empty one. Repeated rows get places of their own.
    """
    text = F.col("text")
    rows = documents(spark, root).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    sharded = shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))
