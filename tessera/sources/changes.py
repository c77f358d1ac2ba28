"""Keyed tables stored as base rows plus changes.

Correcting a few keys of a large table should not rewrite the rest. Each period of
such a table holds its base rows and, beside them, numbered sets of changes; reading
lets the newest set replace all rows of a key. Compaction folds the sets back into
the base. The folders are ``<period>=<value>/change=<number>``; the base is number 0.

Keys must not be null. A key may have several rows in a period: they are replaced together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_root
from tessera.sources.tables import partition_exists
from tessera.sources.writers import write_partitioned

BASE = 0
_MARKS = "deleted BOOLEAN, change INT"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write(rows: DataFrame, path: str, period: str, periods_at_once: int) -> None:
    by = [period, "change"]
    if not periods_at_once:
        write_partitioned(rows, path, by)
        return
    conf = rows.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, str(periods_at_once))
    try:
        write_partitioned(rows, path, by, rebalance=False)
    finally:
        conf.set(_OPEN_FILES, before)


def write_base(rows: DataFrame, path: str, period: str, periods_at_once: int = 0) -> None:
    """Write whole periods; other periods of the table stay.

    With ``periods_at_once``, rows stay in their tasks: each task keeps a file open for
    that many periods, so rows that repeat in every period are neither shuffled nor sorted.
    """
    _write(rows.withColumn("change", F.lit(BASE)), path, period, periods_at_once)


def write_changes(rows: DataFrame, path: str, period: str, change: int,
                  periods_at_once: int = 0) -> None:
    """Write the set of changes with number ``change``: all rows of every key that it touches.

    A row with ``deleted`` true removes its key. Writing a number again replaces
    that set in the periods written, so a repeated job leaves no double rows.
    ``periods_at_once`` is as in ``write_base``.
    """
    if change <= BASE:
        raise ValueError(f"changes are numbered from {BASE + 1}")
    _write(rows.withColumn("change", F.lit(change)), path, period, periods_at_once)


def next_change(spark: SparkSession, path: str, period: str, value: str) -> int:
    """The number after the newest set of changes in one period; 1 if there is none."""
    if not partition_exists(spark, path, period, value):
        return BASE + 1
    newest = (spark.read.schema("change INT").parquet(f"{path.rstrip('/')}/{period}={value}")
              .agg(F.max("change")).first()[0])
    return (newest or BASE) + 1


def read_current(spark: SparkSession, path: str, columns: str, keys: Sequence[str], period: str,
                 since: str | None = None, before: int | None = None) -> DataFrame:
    """The table's present rows; ``columns`` declares them, the period included.

    ``since`` reads only periods from that value on. ``before`` leaves out the
    sets of changes from that number on, which gives the state they started from.
    """
    stored = spark.read.schema(f"{columns}, {_MARKS}").parquet(path)
    if since is not None:
        stored = stored.filter(F.col(period) >= F.lit(since).cast(stored.schema[period].dataType))
    if before is not None:
        stored = stored.filter(F.col("change") < before)
    by = [*keys, period]
    changes = stored.filter(F.col("change") > BASE)
    newest = changes.groupBy(*by).agg(F.max("change").alias("change"))
    untouched = stored.filter(F.col("change") == BASE).join(newest, by, "left_anti")
    changed = changes.join(newest, [*by, "change"]).filter(~F.coalesce("deleted", F.lit(False)))
    names = [c for c in stored.columns if c not in ("deleted", "change")]
    return untouched.select(*names).unionByName(changed.select(*names))


def compact(spark: SparkSession, path: str, columns: str, keys: Sequence[str], period: str,
            value: str) -> None:
    """Fold the changes of one period into its base; readers get the same rows as before.

    The merged rows are stored under the checkpoint folder before they replace the
    period, so the period is not read while it is written and a crash loses no row.
    """
    merged = read_current(spark, path, columns, keys, period).filter(F.col(period) == value)
    ensure_checkpoint_root(spark)
    rows = merged.drop(period).withColumn("change", F.lit(BASE)).checkpoint()
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("change").parquet(f"{path.rstrip('/')}/{period}={value}"))
