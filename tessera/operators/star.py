"""Star-schema operators: co-located fact joins, broadcast enrichment, top-k leaders,
sorted storage layouts and their size report."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def co_partitioned_joins(spark: SparkSession):
    """Let joins on (bucket key, more keys) reuse tables bucketed on the bucket key alone.

    Spark by default re-shuffles such joins; with this setting the bucketed
    sides are joined where they lie. The previous value is restored on exit.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def broadcast_enrich(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                     prefix: str = "", how: str = "left") -> DataFrame:
    """Add dimension attributes to every fact row; Spark broadcasts a small dimension.

    With ``how='left'`` no fact row is dropped; the dimension must be unique on
    ``on`` so none is multiplied. ``prefix`` renames the added columns.
    """
    on = [on] if isinstance(on, str) else list(on)
    renamed = dim.select(*on, *[F.col(c).alias(f"{prefix}{c}") for c in dim.columns
                                if c not in on])
    return fact.join(renamed, on, how)


def top_by(df: DataFrame, keys: Sequence[str], measure: Column, name: str, k: int = 1,
           where: Column | None = None) -> DataFrame:
    """The ``k`` keys with the largest aggregate ``measure``; ties to the smallest keys.

    Sort-and-limit plans as a top-k (no full sort): each task keeps k rows.
    """
    keys = list(keys)
    src = df if where is None else df.filter(where)
    agg = src.groupBy(*keys).agg(measure.alias(name)).filter(F.col(name).isNotNull())
    return agg.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def sorted_layout(df: DataFrame, n: int, by: Column,
                  sort_by: Sequence[Column | str] = ()) -> DataFrame:
    """``df`` in ``n`` hash partitions of ``by``, each sorted by ``sort_by``.

    Sorting inside partitions groups similar values in each file, which helps
    Parquet's dictionary and run-length encodings without a global sort.
    """
    laid = df.repartition(n, by)
    return laid.sortWithinPartitions(*sort_by) if sort_by else laid


def write_sorted_layout(df: DataFrame, path: str, n: int, by: Column,
                        sort_by: Sequence[Column | str] = (), table: str | None = None) -> None:
    """Write ``sorted_layout(df, ...)`` to ``path``, as catalog table ``table`` if given."""
    writer = sorted_layout(df, n, by, sort_by).write.mode("overwrite")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def layout_sizes(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Files, bytes and rows of each stored layout, from the scan's file metadata."""
    parts = []
    for name, path in layouts.items():
        scan = spark.read.parquet(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"))
        per_file = scan.groupBy("file").agg(F.first("size").alias("size"),
                                            F.count(F.lit(1)).alias("rows"))
        parts.append(per_file.agg(F.count(F.lit(1)).alias("files"),
                                  F.sum("size").alias("total_bytes"),
                                  F.sum("rows").alias("rows"))
                     .select(F.lit(name).alias("layout"), "files", "total_bytes", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rows looked at to find where a column's values split into equal shares. They decide
# how well files can be skipped, never which rows are stored.
SAMPLE_ROWS = 10_000


def value_bounds(df: DataFrame, columns: Sequence[str], parts: int,
                 sample_rows: int = SAMPLE_ROWS) -> dict[str, list]:
    """Per column up to ``parts - 1`` values that split its rows into equal shares."""
    sample = (df.select(*columns).orderBy(F.xxhash64(*columns)).limit(sample_rows)).collect()
    bounds = {}
    for column in columns:
        values = sorted(row[column] for row in sample if row[column] is not None)
        bounds[column] = sorted({values[len(values) * i // parts] for i in range(1, parts)}
                                if values else [])
    return bounds


def interleaved_key(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """A sort key that keeps rows together which are close in every one of the columns.

    Each column's value becomes the number of its share of the rows, and the bits of
    these numbers take turns in the key (a Z-order curve). Nulls join the first share.
    """
    bounds = value_bounds(df, columns, 1 << bits)
    key = F.lit(0)
    shares = []
    for column in columns:
        below = [F.when(F.col(column) >= F.lit(b), 1).otherwise(0) for b in bounds[column]]
        shares.append(sum(below, F.lit(0)))
    for bit in reversed(range(bits)):
        for share in shares:
            key = key * 2 + F.shiftright(share, bit).bitwiseAND(F.lit(1))
    return key


def write_interleaved_layout(df: DataFrame, path: str, n: int, columns: Sequence[str],
                             table: str) -> None:
    """Write ``df`` as ``n`` files at most, each covering a narrow range of every column."""
    keyed = df.withColumn("_key", interleaved_key(df, columns))
    (keyed.repartitionByRange(n, "_key").sortWithinPartitions("_key", *columns).drop("_key")
     .write.mode("overwrite").option("path", path).saveAsTable(table))


def filter_cost(spark: SparkSession, layouts: dict[str, str],
                columns: dict[str, Column]) -> DataFrame:
    """How many files a filter on one value must read, per stored layout and column.

    ``layouts`` names the tables and ``columns`` the filter values as expressions that
    keep the order of text. A file can be skipped if its smallest and largest value do
    not enclose the filter's. The comparison is with each file, and a layout has few.
    """
    def by_column(value) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(name).alias("filter_column"), *value(name))
                                   for name in columns])).alias("c")

    files, values = None, None
    for layout, table in layouts.items():
        rows = spark.table(table).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
            *[value.cast("string").alias(name) for name, value in columns.items()])
        per_file = (rows.groupBy("file").agg(
            F.first("size").alias("size"),
            *[f(name).alias(f"{name}_{end}") for name in columns
              for f, end in ((F.min, "low"), (F.max, "high"))])
            .select(F.lit(layout).alias("layout"), "size", by_column(
                lambda name: [F.col(f"{name}_low").alias("low"), F.col(f"{name}_high").alias("high")]))
            .select("layout", "size", "c.*"))
        files = per_file if files is None else files.unionByName(per_file)
        if values is None:  # every layout holds the same rows
            values = (rows.select(by_column(lambda name: [F.col(name).alias("value")]))
                      .select("c.*").filter(F.col("value").isNotNull()).distinct())
    sizes = files.groupBy("layout", "filter_column").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    counted = values.groupBy("filter_column").agg(F.count(F.lit(1)).alias("filter_values"))
    # One row per file and column, as many as the layouts were told to have.
    reads = (values.join(F.broadcast(files), "filter_column")
             .filter(F.col("value").between(F.col("low"), F.col("high")))
             .groupBy("layout", "filter_column").agg(F.count(F.lit(1)).alias("reads")))
    return (sizes.join(counted, "filter_column", "left")
            .join(reads, ["layout", "filter_column"], "left")
            .select("layout", "filter_column",
                    F.coalesce("filter_values", F.lit(0)).alias("filter_values"), "files", "bytes",
                    (F.col("reads") / F.col("filter_values")).alias("avg_files_read")))
