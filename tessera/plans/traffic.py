"""Web-traffic reports: channels, months, browsers, operating systems and slices.

The executive dashboard is the channel trend; the exploratory one is the month,
share, channel, browser and OS reports under an optional OS or channel slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classify import referrer_channel
from tessera.operators import traffic
from tessera.plans.web import device_lookup_dedup
from tessera.sources.tables import read_table

TREND_CHANNELS = ("LinkedIn", "Instagram")
MIN_HITS = 100


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def events_with_devices(spark: SparkSession, root: str) -> DataFrame:
    """Every hit with channel, browser, browser class, OS and device type."""
    return traffic.events_with_devices(_hits(spark, root), device_lookup_dedup(spark, root))


def referrer_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct referrer with its marketing channel and hit count."""
    counts = traffic.traffic_by(_hits(spark, root), ["referrer"])
    return counts.select("referrer", referrer_channel(F.col("referrer")).alias("channel"),
                         "events")


def traffic_by_month_channel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hits per marketing channel."""
    hits = traffic.with_channel_month(_hits(spark, root)).filter(F.col("month").isNotNull())
    return traffic.traffic_by(hits, ["month", "channel"])


def channel_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hits from LinkedIn and from Instagram."""
    hits = traffic.traffic_slice(traffic.with_channel_month(_hits(spark, root)),
                                 channel=TREND_CHANNELS)
    return traffic.traffic_by(hits.filter(F.col("month").isNotNull()), ["channel", "month"])


def channel_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's share of its month's hits."""
    return traffic.channel_share(traffic_by_month_channel(spark, root))


def traffic_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Total hits per marketing channel."""
    hits = _hits(spark, root).withColumn("channel", referrer_channel(F.col("referrer")))
    return traffic.traffic_by(hits, ["channel"])


def traffic_by_browser_class(spark: SparkSession, root: str) -> DataFrame:
    """Hits per browser class (bots folded together) with at least 100 hits."""
    return traffic.traffic_by(events_with_devices(spark, root), ["browser_class"], MIN_HITS)


def traffic_by_os(spark: SparkSession, root: str) -> DataFrame:
    """Hits per operating system with at least 100 hits."""
    return traffic.traffic_by(events_with_devices(spark, root), ["os_type"], MIN_HITS)


def traffic_slice_by_os(spark: SparkSession, root: str, os: str = "iOS") -> DataFrame:
    """Monthly hits per channel restricted to one operating system."""
    rows = traffic.traffic_slice(events_with_devices(spark, root), os=os)
    rows = traffic.with_channel_month(rows).filter(F.col("month").isNotNull())
    return traffic.traffic_by(rows, ["month", "channel"])


# Jobs of this module, by name.
JOBS = (
    "referrer_channels",
    "events_with_devices",
    "traffic_by_month_channel",
    "channel_monthly_trend",
    "channel_monthly_share",
    "traffic_by_channel",
    "traffic_by_browser_class",
    "traffic_by_os",
    "traffic_slice_by_os",
)
