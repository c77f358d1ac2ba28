"""Scans of the raw tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table; with ``declared`` the declared schema is imposed on the scan."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """CSV with a header row: all strings, inferred types, or a declared schema.

    Inference costs an extra pass over the data; prefer a declared schema.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_partition(spark: SparkSession, path: str, column: str, value, schema: str) -> DataFrame:
    """One partition of a partitioned Parquet table, listing only that partition's folder.

    The partition value is still a column, taken from the folder name, so the
    result looks like a filtered scan of the whole table.
    """
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(f"{path.rstrip('/')}/{column}={value}"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def partition_exists(spark: SparkSession, path: str, column: str, value) -> bool:
    """Whether a partition folder was committed (folders appear only at job commit)."""
    return path_exists(spark, f"{path.rstrip('/')}/{column}={value}")


def read_partition_or_none(spark: SparkSession, path: str, column: str, value,
                           schema: str) -> DataFrame | None:
    """``read_partition``, or None when no rows were ever written for that value."""
    if not partition_exists(spark, path, column, value):
        return None
    return read_partition(spark, path, column, value, schema)
