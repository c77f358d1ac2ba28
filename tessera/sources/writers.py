"""Writes: period snapshots, partitioned and bucketed tables, overwrites and upserts.

Every overwrite of a period is a *dynamic* partition overwrite, so re-running a
period replaces that period's folder and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_root


def write_snapshot(df: DataFrame, path: str, period: str, rebalance: bool = False) -> None:
    """Write the periods present in ``df`` as partitions of ``path``, replacing only those.

    With ``rebalance`` (for writes spanning many periods) rows are first
    rebalanced by period, so adaptive execution writes files of the advisory
    size per period instead of one small file per task and period.
    """
    if rebalance:
        df = df.hint("rebalance", period)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(period)
       .parquet(path))


def replace_partition(df: DataFrame, path: str, period: str, value: str) -> None:
    """Make the rows of ``df`` the whole content of one partition, also when there are none.

    ``write_snapshot`` leaves a period alone for which it gets no row.
    """
    rows = df.withColumn(period, F.lit(value).cast(df.schema[period].dataType))
    if rows.isEmpty():
        rows.drop(period).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{period}={value}")
    else:
        write_snapshot(rows, path, period)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] | str,
                      mode: str = "overwrite", rebalance: bool = True) -> None:
    """A Parquet table partitioned by ``by``; overwrite replaces only the partitions written.

    Rows are rebalanced by the partition columns first (see ``write_snapshot``),
    which also splits a partition value that holds a large share of the rows.
    """
    by = [by] if isinstance(by, str) else list(by)
    if rebalance:
        df = df.hint("rebalance", *by)
    (df.write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by)
       .parquet(path))


def declare_table(spark: SparkSession, name: str, columns_ddl: str, location: str,
                  partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
                  buckets: int = 16, sort_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Declare a typed catalog table at ``location`` (external, so dropping keeps files)."""
    parts = [f"CREATE TABLE {name} ({columns_ddl}) USING {fmt}"]
    if partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    if bucket_by:
        clause = f"CLUSTERED BY ({', '.join(bucket_by)})"
        if sort_by:
            clause += f" SORTED BY ({', '.join(sort_by)})"
        parts.append(f"{clause} INTO {buckets} BUCKETS")
    parts.append(f"LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(" ".join(parts))


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    cols = df.sparkSession.table(table).columns
    return df.select(*cols)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a declared table's rows, keeping its declared types and layout.

    ``insertInto`` is positional, so columns are first put in the table's order.
    """
    _in_table_order(df, table).write.insertInto(table, overwrite=True)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                   partition_by: Sequence[str] = ()) -> None:
    """Load a declared bucketed table.

    Rows are spread by partition value and bucket number, so every (partition,
    bucket) gets one file. As many tasks write as the session shuffles to: the work
    lies in opening files, so small tables must not end up in a single task.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # the bucket number that Spark assigns
    tasks = max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (_in_table_order(df.repartition(tasks, *partition_by, bucket), table)
        .write.insertInto(table, overwrite=True))


def upsert_partition(updates: DataFrame, path: str, keys: Sequence[str], period: str,
                     existing: DataFrame | None) -> None:
    """Insert or replace rows by ``keys`` inside the periods that ``updates`` touches.

    ``existing`` may be read from the very partition being replaced: the merged
    rows are stored under the checkpoint folder first, so a crash loses none.
    """
    merged = updates
    if existing is not None:
        kept = existing.join(updates.select(*keys).distinct(), list(keys), "left_anti")
        ensure_checkpoint_root(updates.sparkSession)
        merged = kept.unionByName(updates).checkpoint()
    write_snapshot(merged, path, period)
