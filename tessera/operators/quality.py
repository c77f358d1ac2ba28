"""Data-quality checks: column profiles, repeated rows and keys, rule failures,
reconciliations and calendar gaps.

Repeats are counted with two aggregations (whole rows, then keys), so a key
held by a third of the table is still reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count, nulls and exact distinct non-null values for each column.

    The table is unpivoted to (column_name, value) once; values are compared as
    text, which is exact for strings and integers.
    """
    cols = list(cols) if cols else df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_kv")).select("_kv.*")
    return (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_distinct("value").alias("distinct_values")))


def duplicate_rows(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Whole rows that occur more than once, with their number of occurrences (nulls equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)) \
        .filter(F.col(count_col) > 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with row count and number of distinct whole rows.

    Whole rows are compared by two 64-bit hashes, so the shuffle carries keys
    and hashes only.
    """
    keys = list(keys)
    whole = [F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in df.columns]).alias("_h1"),
             F.hash(*[F.struct(F.col(c).isNull(), c) for c in df.columns]).alias("_h2")]
    distinct_rows = (df.select(*keys, *whole).groupBy(*keys, "_h1", "_h2")
                     .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy(*keys)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is true, in rule order (empty if none fail)."""
    named = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(named, lambda x: x.isNotNull())


def invalid_rows(df: DataFrame, rules: Sequence[tuple[str, Column]],
                 out_col: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, each with the list of rules it fails."""
    return df.withColumn(out_col, failed_rules(rules)).filter(F.size(out_col) > 0)


def valid_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows failing no rule: the complement of ``invalid_rows``."""
    bad = None
    for _, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        bad = c if bad is None else (bad | c)
    return df.filter(~bad)


def reconcile_totals(raw: DataFrame, derived: DataFrame, keys: Sequence[str],
                     raw_col: str, derived_col: str) -> DataFrame:
    """Side-by-side totals per key from two aggregates, with whether they agree."""
    joined = raw.join(derived, list(keys), "full")
    r = F.coalesce(F.col(raw_col), F.lit(0).cast("long"))
    d = F.coalesce(F.col(derived_col), F.lit(0).cast("long"))
    return joined.select(*keys, r.alias(raw_col), d.alias(derived_col), (r == d).alias("agree"))


def missing_dates(df: DataFrame, key: str, day: str, first: str, last: str) -> DataFrame:
    """(key, day) pairs in [first, last] with no row, for every key that has any row."""
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    # A key whose every day is null has an empty set and misses the whole period.
    seen = (df.filter(F.col(key).isNotNull()).select(key, day).distinct()
            .groupBy(key).agg(F.collect_set(day).alias("_seen")))
    return seen.select(key, F.explode(F.array_except(calendar, "_seen")).alias(day))
