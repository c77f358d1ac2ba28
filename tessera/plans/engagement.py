"""Engagement reports: weekly active users per host and retention by first channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classify import referrer_channel
from tessera.functions.times import week_start
from tessera.operators.facts import with_event_day
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _user_hits(spark: SparkSession, root: str) -> DataFrame:
    hits = with_event_day(read_table(spark, root, "web_events"))
    return hits.filter(F.col("user_id").isNotNull() & F.col("day").isNotNull())


def build_host_user_days(spark: SparkSession, root: str) -> DataFrame:
    """Each user's active days on each host, newest first, stored as a table."""
    path = work_dir(spark, "host_user_days")
    (_user_hits(spark, root).filter(F.col("host").isNotNull()).groupBy("host", "user_id")
     .agg(F.sort_array(F.collect_set("day"), asc=False).alias("active_days"))
     .write.parquet(path))
    return spark.read.parquet(path)


def weekly_engagement_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active users of each host and how many days they came."""
    days = build_host_user_days(spark, root).select(
        "host", "user_id", F.explode("active_days").alias("day"))
    per_user = (days.groupBy("host", "user_id", week_start(F.col("day")).alias("week"))
                .agg(F.count(F.lit(1)).alias("days")))
    return (per_user.groupBy("host", "week")
            .agg(F.count(F.lit(1)).alias("weekly_active_users"), F.sum("days").alias("user_days"))
            .withColumn("avg_active_days", F.col("user_days") / F.col("weekly_active_users")))


def channel_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of new users active again in each full week, by the channel of their first hit."""
    hits = _user_hits(spark, root)
    last_day = F.lit(hits.agg(F.max("day")).first()[0]).cast("date")
    first = F.min(F.struct("event_ts", referrer_channel(F.col("referrer")).alias("channel"), "day"))
    users = (hits.groupBy("user_id")
             .agg(first.alias("first"), F.collect_set("day").alias("days"))
             .select(F.col("first.channel").alias("channel"), F.col("first.day").alias("first_day"),
                     "days"))
    full_weeks = F.floor((F.datediff(last_day, "first_day") + 1) / 7).cast("int")
    active = F.array_distinct(F.transform(
        "days", lambda day: F.floor(F.datediff(day, F.col("first_day")) / 7).cast("int")))
    weeks = (users.withColumn("active", active).filter(full_weeks > 0)
             .select("channel", "active",
                     F.explode(F.sequence(F.lit(0), full_weeks - 1)).alias("weeks_since_first")))
    return (weeks.groupBy("channel", "weeks_since_first")
            .agg(F.count(F.lit(1)).alias("eligible_users"),
                 F.count_if(F.array_contains("active", F.col("weeks_since_first")))
                 .alias("active_users"))
            .withColumn("retention_rate", F.col("active_users") / F.col("eligible_users")))


# Jobs of this module, by name.
JOBS = ("weekly_engagement_by_host", "channel_retention_curve")
