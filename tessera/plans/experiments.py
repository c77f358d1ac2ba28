"""Experiment jobs: salted-hash cell assignment and per-cell feature, session,
retention and sign-up metrics.

A user's cell is a pure function of the user id, so metric jobs compute it
inline on each hit instead of joining an assignment table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import assign_cell, hash_bucket
from tessera.functions.times import month_start, week_start
from tessera.operators.facts import with_event_day
from tessera.operators.sessions import sessionize
from tessera.sources.tables import read_table

# Experiment settings: hash salt, buckets, cells with their bucket weights.
SALT = "course_cta"
BUCKETS = 100
CELLS = (("treatment", 25), ("control", 75))
FEATURE_PREFIX = "/courses"
COHORT_MONTH = "2023-01-01"
RETENTION_DAYS = 28
SESSION_GAP_SECONDS = 300


def cell_of(user: Column) -> Column:
    return assign_cell(hash_bucket(user, SALT, BUCKETS), CELLS)


def _user_hits(spark: SparkSession, root: str) -> DataFrame:
    hits = with_event_day(read_table(spark, root, "web_events"))
    return hits.filter(F.col("user_id").isNotNull()).withColumn("cell", cell_of(F.col("user_id")))


def experiment_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every site user's bucket and cell (25% treatment, 75% control)."""
    users = read_table(spark, root, "web_events").filter(F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    b = hash_bucket(F.col("user_id"), SALT, BUCKETS)
    return users.select("user_id", b.alias("bucket"), assign_cell(b, CELLS).alias("cell"))


def feature_usage_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Weekly feature uses and users per cell, with the share of active users who used it."""
    hits = _user_hits(spark, root).filter(F.col("day").isNotNull())
    feature = F.col("url").startswith(FEATURE_PREFIX)
    out = (hits.withColumn("week", week_start(F.col("day")))
           .groupBy("cell", "week")
           .agg(F.count_distinct("user_id").alias("active_users"),
                F.count_distinct(F.when(feature, F.col("user_id"))).alias("feature_users"),
                F.count_if(feature).alias("feature_uses")))
    return out.withColumn("usage_rate",
                          F.col("feature_users").cast("double") / F.col("active_users"))


def session_length_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Mean visit length per cell; a visit ends after 300 idle seconds."""
    hits = _user_hits(spark, root).select("user_id", "event_ts")
    sessions = sessionize(hits, ["user_id"], "event_ts", SESSION_GAP_SECONDS)
    length = (F.unix_micros("last_hit") - F.unix_micros("session_start")) / F.lit(1e6)
    return (sessions.withColumn("cell", cell_of(F.col("user_id")))
            .groupBy("cell")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.avg(length).alias("avg_session_seconds")))


def _first_and_last_days(hits: DataFrame) -> DataFrame:
    return (hits.filter(F.col("day").isNotNull()).groupBy("user_id", "cell")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def retention_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Share of January's new users active again 28 or more days after their first day."""
    per_user = _first_and_last_days(_user_hits(spark, root))
    cohort = per_user.filter(F.trunc("first_day", "month") == F.lit(COHORT_MONTH).cast("date"))
    retained = F.datediff("last_day", "first_day") >= RETENTION_DAYS
    return (cohort.groupBy("cell")
            .agg(F.count(F.lit(1)).alias("cohort_users"),
                 F.count_if(retained).alias("retained_users"))
            .withColumn("retention_rate",
                        F.col("retained_users").cast("double") / F.col("cohort_users")))


def experiment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Treatment against control on session length, retention and profit, with significance."""
    from tessera.plans.profit import customer_unit_profit

    hits = _user_hits(spark, root)
    sessions = sessionize(hits.select("user_id", "event_ts"), ["user_id"], "event_ts",
                          SESSION_GAP_SECONDS)
    length = (F.unix_micros("last_hit") - F.unix_micros("session_start")) / F.lit(1e6)
    visits = sessions.groupBy("user_id").agg(F.avg(length).alias("value"))
    stays = (_first_and_last_days(hits)
             .filter(F.trunc("first_day", "month") == F.lit(COHORT_MONTH).cast("date"))
             .withColumn("value", (F.datediff("last_day", "first_day") >= RETENTION_DAYS)
                         .cast("double")))
    profit = customer_unit_profit(spark, root).withColumnRenamed("net_profit", "value")
    metrics = {"session_seconds": visits.withColumn("cell", cell_of(F.col("user_id"))),
               "retained": stays, "unit_profit": profit}
    # A row without a cell keeps each metric in the result, also when it has no units.
    units = spark.createDataFrame([(metric, None, None) for metric in metrics],
                                  "metric STRING, cell STRING, value DOUBLE")
    for metric, rows in metrics.items():
        units = units.unionByName(rows.select(F.lit(metric).alias("metric"), "cell", "value"))

    def of(cell: str) -> Column:
        return F.when(F.col("cell") == cell, F.col("value"))

    cells = ("treatment", "control")
    stats = units.groupBy("metric").agg(
        *[F.count(of(c)).alias(f"{c}_units") for c in cells],
        *[F.avg(of(c)).alias(f"{c}_mean") for c in cells],
        *[F.var_samp(of(c)).alias(f"_{c}_var") for c in cells])
    parts = [F.when(F.col(f"{c}_units") > 1, F.col(f"_{c}_var") / F.col(f"{c}_units"))
             for c in cells]
    scored = (stats.withColumn("difference", F.col("treatment_mean") - F.col("control_mean"))
              .withColumn("std_error", F.sqrt(parts[0] + parts[1]))
              .withColumn("ci_low", F.col("difference") - 1.96 * F.col("std_error"))
              .withColumn("ci_high", F.col("difference") + 1.96 * F.col("std_error")))
    outside = (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    return scored.select(
        "metric", *[f"{c}_units" for c in cells], *[f"{c}_mean" for c in cells], "difference",
        "std_error", "ci_low", "ci_high",
        F.coalesce(outside, F.lit(False)).alias("is_significant"))


def signups_by_period_cell(spark: SparkSession, root: str) -> DataFrame:
    """New users per cell and month of their first hit."""
    firsts = (_user_hits(spark, root).filter(F.col("day").isNotNull())
              .groupBy("user_id", "cell").agg(F.min("day").alias("first_day")))
    return firsts.groupBy("cell", month_start(F.col("first_day")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("signups"))


# Jobs of this module, by name.
JOBS = (
    "experiment_assignment",
    "feature_usage_by_cell",
    "session_length_by_cell",
    "retention_by_cell",
    "signups_by_period_cell",
    "experiment_scorecard",
)
