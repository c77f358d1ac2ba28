"""Find the rows in which two copies of a table differ, without joining them row by row.

Each group of rows, such as a host's day, gets checksums that don't depend on row order.
They add up, so the checksums of a month follow from those of its days. Only groups
whose checksums differ are then compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMS = ("rows", "sum_1", "sum_2")


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # Hash functions skip nulls, so each column's null flag is hashed too.
    return F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), c) for c in columns])


def checksums(rows: DataFrame, columns: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Row count and two sums of 64-bit row hashes per group; null is a group of its own."""
    wide = "decimal(20,0)"
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("rows"),
        *[F.sum(_row_hash(columns, seed).cast(wide)).cast("decimal(38,0)").alias(f"sum_{seed}")
          for seed in (1, 2)])


def roll_up(sums: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The checksums of larger groups from those of smaller ones."""
    return sums.groupBy(*groups).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SUMS])


def agreement(source: DataFrame, copy: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group of two tables of checksums: their row counts and whether they ``agree``."""
    both = (source.withColumn("sign", F.lit(1))
            .unionByName(copy.withColumn("sign", F.lit(-1))).groupBy(*groups)
            .agg(*[F.sum(F.when(F.col("sign") == sign, F.col("rows")).otherwise(0)).cast("long")
                   .alias(name) for sign, name in ((1, "source_rows"), (-1, "copy_rows"))],
                 *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in _SUMS]))
    return both.select(*groups, "source_rows", "copy_rows",
                       ((F.col("rows") == 0) & (F.col("sum_1") == 0) & (F.col("sum_2") == 0))
                       .alias("agree"))


def row_differences(source: DataFrame, copy: DataFrame, columns: Sequence[str],
                    groups: Sequence[str], agreed: DataFrame) -> DataFrame:
    """Distinct rows that the tables hold a different number of times, with both counts.

    Nulls are equal, and text is compared exactly. Groups that ``agreed`` reports as
    equal are left out before any row is shuffled. Nearly all rows differ from each other, so
    they are dealt out before they are counted: counting them where they are read would hold
    a whole file's rows in one task's memory.
    """
    differing = agreed.filter(~F.col("agree")).select(*[F.col(g).alias(f"_{g}") for g in groups])
    both = (source.select(*columns, *[g for g in groups if g not in columns], F.lit(1).alias("_s"))
            .unionByName(copy.select(*columns, *[g for g in groups if g not in columns],
                                     F.lit(0).alias("_s"))))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    return (both.join(differing, same, "left_semi").repartition(*columns).groupBy(*columns)
            .agg(F.sum("_s").alias("source_rows"), F.sum(1 - F.col("_s")).alias("copy_rows"))
            .filter(F.col("source_rows") != F.col("copy_rows")))
