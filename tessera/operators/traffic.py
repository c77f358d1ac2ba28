"""Traffic attribution: hits related to devices, channel and browser reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.classify import browser_class, referrer_channel
from tessera.functions.times import month_start, parse_event_time, utc_date


def events_with_devices(events: DataFrame, devices_one_per_id: DataFrame) -> DataFrame:
    """Every hit, once, with its channel and its device's attributes (null if unknown).

    ``devices_one_per_id`` must hold one row per device_id, so the left join
    neither multiplies nor drops hits.
    """
    dev = devices_one_per_id.select("device_id", "browser_type", "os_type", "device_type")
    out = (events.withColumn("event_time", parse_event_time(F.col("event_time")))
           .withColumn("channel", referrer_channel(F.col("referrer")))
           .join(dev, "device_id", "left"))
    return out.select("user_id", "device_id", "referrer", "host", "url", "event_time",
                      "channel", "browser_type",
                      browser_class(F.col("browser_type")).alias("browser_class"),
                      "os_type", "device_type")


def with_channel_month(events: DataFrame) -> DataFrame:
    """Add ``channel`` (from referrer) and ``month`` (from the typed event time)."""
    ts = events["event_time"]
    if dict(events.dtypes)["event_time"] == "string":
        ts = parse_event_time(F.col("event_time"))
    out = events.withColumn("month", month_start(utc_date(ts)))
    if "channel" not in events.columns:
        out = out.withColumn("channel", referrer_channel(F.col("referrer")))
    return out


def traffic_by(events: DataFrame, dims: Sequence[str], min_count: int | None = None,
               count_col: str = "events") -> DataFrame:
    """Hits per combination of ``dims`` (nulls are a value), optionally at least ``min_count``."""
    out = events.groupBy(*dims).agg(F.count(F.lit(1)).alias(count_col))
    if min_count is not None:
        out = out.filter(F.col(count_col) >= min_count)
    return out


def channel_share(by_month_channel: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Each channel's share of its month's hits.

    The window runs over the already aggregated (month, channel) rows, so each
    month partition holds at most one row per channel.
    """
    rows = by_month_channel
    if exclude:
        rows = rows.filter(~F.col("channel").isin(list(exclude)))
    total = F.sum("events").over(Window.partitionBy("month"))
    return rows.withColumn("share", F.col("events").cast("double") / total)


def traffic_slice(events: DataFrame, os: Sequence[str] | str | None = None,
                  channel: Sequence[str] | str | None = None) -> DataFrame:
    """Restrict hits to chosen operating systems and/or channels before any report.

    Filtering before aggregation lets the reports run on the slice alone.
    """
    out = events
    if os is not None:
        out = out.filter(F.col("os_type").isin([os] if isinstance(os, str) else list(os)))
    if channel is not None:
        names = [channel] if isinstance(channel, str) else list(channel)
        out = out.filter(F.col("channel").isin(names))
    return out
