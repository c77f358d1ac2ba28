"""Data-quality jobs over the raw tables: profiles, repeated rows and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.sources.tables import read_table


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every page-hit column."""
    return quality.profile_columns(read_table(spark, root, "web_events"))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole box-score rows occurring more than once, with their occurrences."""
    return quality.duplicate_rows(read_table(spark, root, "game_details"))


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Box-score keys held by more than one row, with rows and distinct payloads."""
    return quality.duplicate_keys(read_table(spark, root, "game_details"),
                                  ["game_id", "team_id", "player_id"])


def medal_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated medal ids in the medal dimension, before it is broadcast."""
    return quality.duplicate_keys(read_table(spark, root, "medals"), ["medal_id"])


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines recorded more than once, with whether the copies conflict."""
    lines = read_table(spark, root, "lineitem").filter(F.col("l_linenumber").isNotNull())
    return quality.duplicate_keys(lines, ["l_orderkey", "l_linenumber"])


# Jobs of this module, by name.
JOBS = (
    "column_profile",
    "duplicate_rows_report",
    "duplicate_keys_report",
    "medal_duplicate_check",
    "duplicate_order_lines",
)
