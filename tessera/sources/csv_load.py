"""Load CSV files with declared types; records that don't fit are set aside.

A record is broken if a value doesn't read as its column's type or the number of values
is wrong. Broken records go to a quarantine with their text and source file. Files
follow RFC 4180: quotes inside quoted text are doubled, and text may hold line breaks,
for which a file is read by one task. So large tables come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Nothing is trimmed, and an empty text is quoted while a null is not.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
# What the reader takes an unquoted empty value for; text never consists of this code point.
_NULL = "\uffff"
_TEXT = "_record"


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files from which ``load_csv`` gets the same rows."""
    rows.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def load_csv(spark: SparkSession, path: str, schema: str, table: str,
             quarantine: str) -> DataFrame:
    """Load the files under ``path`` as the Parquet table ``table``; returns its rows.

    The ``quarantine`` gets each broken record's text (``record``) and ``source_file``.
    Both are folders. Every record is parsed once and lands in exactly one of them.
    """
    declared = StructType.fromDDL(schema)
    stage = f"{table.rstrip('/')}-parsed"
    records = (spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("nullValue", _NULL)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _TEXT)
               .schema(f"{schema}, {_TEXT} STRING").csv(path))
    (records.select("*", F.col("_metadata.file_path").alias("_source"),
                    F.col(_TEXT).isNotNull().alias("_broken"))
     .write.partitionBy("_broken").parquet(stage))
    parsed = spark.read.schema(f"{schema}, {_TEXT} STRING, _source STRING, _broken BOOLEAN"
                               ).parquet(stage)
    (parsed.filter("_broken").select(F.col(_TEXT).alias("record"),
                                     F.col("_source").alias("source_file"))
     .write.parquet(quarantine))
    parsed.filter("NOT _broken").select(*declared.names).write.parquet(table)
    return spark.read.schema(schema).parquet(table)
