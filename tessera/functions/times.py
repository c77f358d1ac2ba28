"""Event-time parsing and calendar buckets.

Raw times are UTC text. Parsing pins the zone to UTC (a trailing Z), so the instant
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored page-hit times: 'YYYY-MM-DD HH:MM:SS' with an optional fraction; digits past microseconds are cut off.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# Streamed hit times: ISO 8601 with optional fraction and a literal Z.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def parse_event_time(text: Column) -> Column:
    """UTC text 'YYYY-MM-DD HH:MM:SS[.f]' to a timestamp; null when it does not parse.

    A shape check plus a cast with an explicit Z is strict about the layout and
    cheaper than pattern-based parsing; the cast still rejects impossible dates.
    """
    return F.when(text.rlike(EVENT_TIME_SHAPE),
                  F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_iso_utc(text: Column) -> Column:
    """ISO text 'YYYY-MM-DDTHH:MM:SS[.f]Z' to a timestamp; null when it does not parse."""
    # X reads the trailing Z as offset zero; other offsets are refused.
    return F.when(text.endswith("Z"), F.try_to_timestamp(text, F.lit(ISO_UTC_PATTERN)))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date (use ``utc_date`` first for an instant)."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """The Monday on or before a date (use ``utc_date`` first for an instant)."""
    # dayofweek counts Sunday = 1 ... Saturday = 7, so a date is (dow + 5) % 7 days after Monday.
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
