"""Stored intermediate tables and global row numbers, shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

# monotonically_increasing_id puts the partition above this bit and the row's place below it.
_PLACE_BITS = 33
# Marks that ``likely_matches`` has for keys: 4 MB at most.
_MARKS = 1 << 25
# Python gets texts in batches of this size, so that long ones do not fill a task's memory.
_BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def whole_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Each row as one struct ``row`` beside ``keys``, so no column of ``df`` clashes with them."""
    return df.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and every later branch sees the same rows in the same files. Batches for Python
    are small meanwhile, unless the session sets their size.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    ours = {key: value for key, value in _BATCH_BYTES.items() if key not in spark.conf.getAll}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key in ours:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, a 64-bit hash, is in ``keys``, and a few others.

    Put before a join, this keeps most rows without a partner out of the shuffle. Each key
    sets one bit of a bitmap of fixed size, which is sent to all tasks; keys that share a
    bit let other rows through.
    """
    mark = F.pmod(F.col(key), F.lit(_MARKS))
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = (keys.groupBy(part.alias("_part"))
             .agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int"))
    return (rows.withColumn("_part", part).join(F.broadcast(marks), "_part")
            .filter(is_set == 1).select(*rows.columns))


def number_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``row_number``: the gapless place (from 0) of each row in the order of ``keys``.

    A range partitioning sorts the rows; only the row count of each partition
    passes through a single task. The input's own place breaks ties, so one
    value that fills a large part of the table still spreads over partitions.
    """
    placed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie")
    rows = store(ordered.drop("_tie").withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", _PLACE_BITS).alias("_part")
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    # One row per partition, so this side is a few kilobytes at any size.
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("row_number", F.col("_start") + place)
            .drop("_part", "_start", "_at"))
