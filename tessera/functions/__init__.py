"""Column functions: tiers, channels, browser classes, time parsing, bit lists, cell hashing."""

from tessera.functions.bits import bit_count_top, bits_string, datelist_int
from tessera.functions.classify import (
    DEFAULT_CHANNEL_RULES,
    DEFAULT_TIERS,
    browser_class,
    classify_tier,
    referrer_channel,
)
from tessera.functions.hashing import hash_bucket, assign_cell
from tessera.functions.times import (
    month_start,
    parse_event_time,
    parse_iso_utc,
    utc_date,
    week_start,
)

__all__ = [
    "classify_tier", "DEFAULT_TIERS", "referrer_channel", "DEFAULT_CHANNEL_RULES",
    "browser_class", "parse_event_time", "parse_iso_utc", "utc_date", "month_start",
    "week_start",
    "datelist_int", "bits_string", "bit_count_top", "hash_bucket", "assign_cell",
]
