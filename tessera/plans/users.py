"""Site-user growth jobs: daily lifecycle states and growth accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import patterns
from tessera.operators.facts import with_event_day
from tessera.operators.ingest import split_typed_hits
from tessera.plans.experiments import cell_of
from tessera.session import work_dir
from tessera.sources.tables import read_table

FIRST_DAY = "2023-01-01"
LAST_DAY = "2023-03-31"


def _active_days(spark: SparkSession, root: str) -> DataFrame:
    hits = with_event_day(read_table(spark, root, "web_events"))
    return hits.filter(F.col("user_id").isNotNull()).select("user_id", "day")


def user_lifecycle_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each user's lifecycle state on every day from first activity to 2023-03-31."""
    return patterns.lifecycle_backfill(
        _active_days(spark, root), "user_id", "day", LAST_DAY, daily=True,
        labels=patterns.DAILY_LABELS,
        names=("day", "first_active_day", "last_active_day", "state"))


def user_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Users per day and lifecycle state, 2023-01-01 to 2023-03-31."""
    return patterns.growth_accounting(_active_days(spark, root), "user_id", "day",
                                      FIRST_DAY, LAST_DAY)


def monthly_growth_close(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Each month's new, retained, returned and lost users, with its missing days.

    Writes under the folder ``base``: hits with unusable times (``quarantine``), daily
    active and new users per experiment cell (``daily_growth``) and the result
    (``monthly_growth``).
    """
    base = base or work_dir(spark, "growth_close")
    kept, quarantined = split_typed_hits(read_table(spark, root, "web_events"))
    quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
    (kept.filter(F.col("user_id").isNotNull())
     .select("user_id", F.col("event_date").alias("day")).distinct()
     .write.mode("overwrite").parquet(f"{base}/active_days"))
    active = spark.read.schema("user_id BIGINT, day DATE").parquet(f"{base}/active_days")

    firsts = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    daily = (active.join(firsts, "user_id")
             .groupBy("day", cell_of(F.col("user_id")).alias("cell"))
             .agg(F.count(F.lit(1)).alias("active_users"),
                  F.count_if(F.col("day") == F.col("first_day")).alias("new_users")))
    daily.write.mode("overwrite").parquet(f"{base}/daily_growth")

    patterns.monthly_growth(active).write.mode("overwrite").parquet(f"{base}/monthly_growth")
    return spark.read.parquet(f"{base}/monthly_growth")


# Jobs of this module, by name.
JOBS = (
    "monthly_growth_close",
    "user_lifecycle_daily",
    "user_growth_accounting",
)
