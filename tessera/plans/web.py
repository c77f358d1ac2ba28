"""Page-hit fact jobs: typed ingest, device lookup, activity lists, bitmaps, reduced facts.

The daily jobs run one step per day over a day-partitioned copy of the hits,
so a day reads only its own partition and the previous day's snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import facts, quality
from tessera.operators.ingest import split_typed_hits
from tessera.session import ensure_checkpoint_root, work_dir
from tessera.sources.changes import compact, next_change, read_current, write_changes
from tessera.sources.tables import (
    partition_exists,
    path_exists,
    read_partition_or_none,
    read_table,
)
from tessera.sources.writers import write_partitioned, write_snapshot

FIRST_DAY = "2023-01-01"
LAST_DAY = "2023-03-31"
BITS_FIRST_DAY = "2023-03-01"
ROLLING_DAYS = (1, 7, 28)

TYPED_HITS_DDL = ("user_id BIGINT, device_id BIGINT, referrer STRING, host STRING, url STRING, "
                  "event_time TIMESTAMP, event_date DATE")
ACTIVITY_DDL = "user_id BIGINT, device_activity_datelist MAP<STRING, ARRAY<DATE>>, date DATE"
UBD_DDL = "user_id BIGINT, browser_type STRING, day DATE"
HOST_DAY_DDL = "host STRING, day DATE"
HOST_HITS_DDL = "host STRING, user_id BIGINT, day DATE"
VISITORS_DDL = "host STRING, user_id BIGINT, day DATE"
HOST_LIST_DDL = "host STRING, host_activity_datelist ARRAY<DATE>, date DATE"
REDUCED_DDL = ("host STRING, hit_array ARRAY<BIGINT>, unique_visitors_array ARRAY<BIGINT>, "
               "month DATE")


def days(first: str, last: str) -> list[str]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(n)).isoformat() for n in range((b - a).days + 1)]


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return facts.with_event_day(read_table(spark, root, "web_events"))


def ingest_hits(spark: SparkSession, root: str, path: str, quarantine_path: str,
                load: str = "initial") -> None:
    """Load raw hits with the declared schema into a table partitioned by event date.

    Unusable rows go to the quarantine under the name of the ``load``, so
    repeating a load replaces its own rejects and no others.
    """
    kept, bad = split_typed_hits(read_table(spark, root, "web_events"))
    write_partitioned(kept, path, "event_date")
    write_partitioned(bad.withColumn("load", F.lit(load)), quarantine_path, "load")


def _stage_by_day(rows: DataFrame, name: str) -> str:
    """Write what a daily loop needs, one partition per day; returns the path."""
    path = work_dir(rows.sparkSession, name)
    write_partitioned(rows.filter(F.col("day").isNotNull()), path, "day")
    return path


def _of_day(spark: SparkSession, path: str, day: str, ddl: str) -> DataFrame:
    """One day's staged rows; an empty frame when that day has none."""
    rows = read_partition_or_none(spark, path, "day", day, ddl)
    return spark.createDataFrame([], ddl) if rows is None else rows


def _day_before(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(1)).isoformat()


def web_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed page hits, partitioned by day; unparsable times are quarantined."""
    base = work_dir(spark, "web_events")
    ingest_hits(spark, root, f"{base}/hits", f"{base}/quarantine")
    return spark.read.schema(TYPED_HITS_DDL).parquet(f"{base}/hits")


def device_lookup_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One device row per device_id: the smallest report, nulls last, all columns from it."""
    devices = read_table(spark, root, "devices")
    return facts.dedup_by_key(devices, ["device_id"],
                              order_by=["browser_type", "os_type", "device_type",
                                        "browser_version_major"],
                              nulls_last=True)


def _user_browser_days(spark: SparkSession, root: str) -> DataFrame:
    return facts.user_browser_days(_hits(spark, root),
                                   facts.device_browsers(read_table(spark, root, "devices")))


def load_user_device_day(spark: SparkSession, staged: str, path: str, day: str) -> None:
    """Write one day's activity snapshot, replacing that day's partition and no other."""
    prev = read_partition_or_none(spark, path, "date", _day_before(day), ACTIVITY_DDL)
    today = _of_day(spark, staged, day, UBD_DDL)
    write_snapshot(facts.activity_map_step(prev, today, day), path, "date")


def user_device_activity_cumulate(spark: SparkSession, root: str, path: str | None = None,
                                  resume: bool = False) -> DataFrame:
    """Each user's active days per browser type, cumulated one day at a time to 2023-03-31.

    The daily (user, browser) activity is staged once by day, so a step reads one
    small partition and the previous snapshot. A run over an existing table
    ``path`` replaces every day; with ``resume``, days already written are kept.
    """
    path = path or work_dir(spark, "user_devices_cumulated")
    staged = _stage_by_day(_user_browser_days(spark, root), "user_browser_days")
    for day in days(FIRST_DAY, LAST_DAY):
        if not (resume and partition_exists(spark, path, "date", day)):
            load_user_device_day(spark, staged, path, day)
    last = read_partition_or_none(spark, path, "date", LAST_DAY, ACTIVITY_DDL)
    if last is None:
        last = spark.createDataFrame([], ACTIVITY_DDL)
    return last.select("user_id", "device_activity_datelist", "date")


def _activity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return facts.activity_map_at_once(_user_browser_days(spark, root), LAST_DAY)


def user_device_activity_bits(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day of March 2023: the day's activity bit value in the 32-day bitmap."""
    return facts.activity_bits(_activity_snapshot(spark, root), BITS_FIRST_DAY, LAST_DAY,
                               LAST_DAY)


def user_device_datelist_int(spark: SparkSession, root: str) -> DataFrame:
    """Each user's last 32 days of activity packed into one integer, newest day on top."""
    return facts.activity_datelist_int(_activity_snapshot(spark, root), LAST_DAY)


def user_engagement_flags(spark: SparkSession, root: str) -> DataFrame:
    """Active days in the last 7 and 28 days and daily/weekly/monthly flags, from the bitmap."""
    return facts.engagement_flags(user_device_datelist_int(spark, root))


def load_host_day(spark: SparkSession, staged: str, path: str, day: str) -> None:
    """Write one day's host snapshot, replacing that day's partition and no other."""
    prev = read_partition_or_none(spark, path, "date", _day_before(day), HOST_LIST_DDL)
    today = _of_day(spark, staged, day, HOST_DAY_DDL)
    write_snapshot(facts.host_datelist_step(prev, today, day), path, "date")


def host_activity_datelist(spark: SparkSession, root: str, path: str | None = None,
                           resume: bool = False) -> DataFrame:
    """Each host's active days, newest first, cumulated one day at a time to 2023-03-31.

    A run over an existing table ``path`` replaces every day; with ``resume``,
    days already written are kept.
    """
    path = path or work_dir(spark, "hosts_cumulated")
    staged = _stage_by_day(_hits(spark, root).select("host", "day").distinct(), "host_days")
    for day in days(FIRST_DAY, LAST_DAY):
        if not (resume and partition_exists(spark, path, "date", day)):
            load_host_day(spark, staged, path, day)
    last = read_partition_or_none(spark, path, "date", LAST_DAY, HOST_LIST_DDL)
    if last is None:
        last = spark.createDataFrame([], HOST_LIST_DDL)
    return last.select("host", "host_activity_datelist", "date")


def host_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits and distinct visitors per host."""
    return facts.host_daily(_hits(spark, root))


def host_activity_reduced_monthly(spark: SparkSession, root: str,
                                  path: str | None = None) -> DataFrame:
    """Monthly arrays of daily hits and visitors per host, upserted one day per run.

    A run over an existing table ``path`` writes every day again, in place.
    """
    path = path or work_dir(spark, "host_activity_reduced")
    staged = _stage_by_day(_hits(spark, root).select("host", "user_id", "day"), "host_hits")
    for day in days(FIRST_DAY, LAST_DAY):
        load_reduced_day(spark, _of_day(spark, staged, day, HOST_HITS_DDL), path, day)
    return _reduced_fact(spark, path)


def _reduced_fact(spark: SparkSession, path: str) -> DataFrame:
    rows = (spark.read.schema(REDUCED_DDL).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], REDUCED_DDL))
    return rows.select("host", "month", "hit_array", "unique_visitors_array")


def load_reduced_day(spark: SparkSession, hits: DataFrame, path: str, day: str) -> None:
    """One run of the reduced fact: merge the day into its month and rewrite that month.

    The merged rows hold every host of the month, so replacing the month's
    partition with them is the upsert on (host, month). They are stored first: the
    partition is not replaced while it is read, and a crash loses no rows.
    """
    month = dt.date.fromisoformat(day).replace(day=1).isoformat()
    # The month's partition does not exist before its first day with hits.
    existing = read_partition_or_none(spark, path, "month", month, REDUCED_DDL)
    ensure_checkpoint_root(spark)
    write_snapshot(facts.reduced_step(existing, hits, day).checkpoint(), path, "month")


def reduced_fact_by_changes(spark: SparkSession, path: str) -> DataFrame:
    """The reduced fact that ``upsert_reduced_day`` keeps."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REDUCED_DDL)
    return read_current(spark, path, REDUCED_DDL, ["host"], "month")


def upsert_reduced_day(spark: SparkSession, hits: DataFrame, path: str, day: str) -> None:
    """Merge one day into the reduced fact, writing only the hosts that the day concerns.

    These are the hosts with hits on the day, now or in an earlier load of it. The
    others' rows stay as they are; ``compact_reduced_month`` folds a month's days together.
    """
    date = dt.date.fromisoformat(day)
    month = date.replace(day=1).isoformat()
    stored = reduced_fact_by_changes(spark, path).filter(F.col("month") == month)
    today = hits.filter(F.col("host").isNotNull()).select("host").distinct()
    concerned = (today.unionByName(stored.filter(F.get("hit_array", F.lit(date.day - 1)) > 0)
                                   .select("host")).distinct())
    rows = facts.reduced_step(stored.join(concerned, "host", "left_semi"), hits, day)
    write_changes(rows, path, "month", next_change(spark, path, "month", month))


def compact_reduced_month(spark: SparkSession, path: str, month: str) -> None:
    """Fold the days written by ``upsert_reduced_day`` into the month's base rows."""
    compact(spark, path, REDUCED_DDL, ["host"], "month", month)


def reconcile_reduced_hits(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Monthly hit totals from raw hits against the reduced fact; agree must be true.

    ``path`` is the table that ``host_activity_reduced_monthly`` wrote; without
    it, the fact is built in one pass.
    """
    fact = (facts.reduced_at_once(facts.host_daily(_hits(spark, root))) if path is None
            else _reduced_fact(spark, path))
    months = spark.createDataFrame(
        [(dt.date(2023, m, 1),) for m in (1, 2, 3)], "month DATE")
    raw = (_hits(spark, root).filter(F.col("host").isNotNull() & F.col("day").isNotNull())
           .groupBy(F.trunc("day", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("raw_hits")))
    reduced = (fact.groupBy("month")
               .agg(F.sum(F.aggregate("hit_array", F.lit(0).cast("long"),
                                      lambda a, x: a + x)).alias("reduced_hits")))
    both = quality.reconcile_totals(raw, reduced, ["month"], "raw_hits", "reduced_hits")
    return months.join(both, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                   for c in ("raw_hits", "reduced_hits")],
        F.coalesce("agree", F.lit(True)).alias("agree"))


def host_monthly_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per host and month from mergeable HLL sketches, with exact hits.

    Daily sketches are built once and unioned per month, so monthly (or any
    longer) counts never need a pass over distinct user ids.
    """
    hits = _hits(spark, root).filter(F.col("host").isNotNull() & F.col("user_id").isNotNull()
                                     & F.col("day").isNotNull())
    daily = (hits.groupBy("host", "day")
             .agg(F.hll_sketch_agg("user_id", 14).alias("sketch"),
                  F.count(F.lit(1)).alias("hits")))
    return (daily.groupBy("host", F.trunc("day", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("est_visitors"),
                 F.sum("hits").alias("hits")))


def stored_visitors(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the visitors of each host and day once, one partition per day, and read them back."""
    visits = facts.host_visitors(_hits(spark, root))
    write_partitioned(visits, path, "day")
    return spark.read.schema(VISITORS_DDL).parquet(path)


def host_rolling_visitors(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exact visitors of each host on each day, in the 7 and in the 28 days ending on it."""
    visits = stored_visitors(spark, root, path or work_dir(spark, "host_visitors"))
    daily, weekly, monthly = (f"visitors_{n}d" for n in ROLLING_DAYS)
    return (facts.rolling_visitors(visits, ROLLING_DAYS).filter(F.col(monthly) > 0)
            .select("host", "day", daily, weekly, monthly,
                    (F.col(daily) / F.col(monthly)).alias("stickiness")))


def host_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Host and day pairs in 2023-01-01..2023-03-31 on which the host has no hit."""
    return quality.missing_dates(_hits(spark, root), "host", "day", FIRST_DAY, LAST_DAY) \
        .withColumnRenamed("day", "missing_day")


# Jobs of this module, by name.
JOBS = (
    "web_events_ingest",
    "device_lookup_dedup",
    "user_device_activity_cumulate",
    "user_device_activity_bits",
    "user_device_datelist_int",
    "user_engagement_flags",
    "host_activity_datelist",
    "host_activity_reduced_monthly",
    "host_daily_traffic",
    "host_monthly_visitors_approx",
    "host_rolling_visitors",
    "host_missing_days",
    "reconcile_reduced_hits",
)
