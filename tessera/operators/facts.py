"""Fact modelling: de-duplication, cumulative activity lists, bitmaps and reduced facts.

Stateful facts come as a one-day *step* (previous snapshot plus one day of
events) and as an *at-once* build from all events; both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bits import bit_count_top, bits_string, datelist_int, pow2
from tessera.functions.times import parse_event_time, utc_date


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                 nulls_last: bool = False) -> DataFrame:
    """One whole row per key: the smallest by ``order_by`` (default: all other columns).

    Done as a ``min`` over a struct, so the choice is deterministic, columns are
    never mixed from different rows, and partial aggregation shrinks hot keys
    before the shuffle. With ``nulls_last`` a null orders after every value.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by else others
    rest = [c for c in others if c not in order]
    fields = []
    for i, c in enumerate(order):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    fields += [F.col(c).alias(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def with_event_day(events: DataFrame, text_col: str = "event_time") -> DataFrame:
    """Add ``event_ts`` (parsed UTC timestamp) and ``day`` (its date)."""
    return (events.withColumn("event_ts", parse_event_time(F.col(text_col)))
                  .withColumn("day", utc_date(F.col("event_ts"))))


def device_browsers(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, browser_type) pairs with a known browser."""
    return (devices.filter(F.col("browser_type").isNotNull() & F.col("device_id").isNotNull())
            .select("device_id", "browser_type").distinct())


def user_browser_days(events: DataFrame, browsers: DataFrame) -> DataFrame:
    """Distinct (user_id, browser_type, day) of events with a user and a known browser.

    ``events`` must carry ``day``; ``browsers`` is small and may be broadcast.
    """
    return (events.filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
                          & F.col("day").isNotNull())
            .select("user_id", "device_id", "day")
            .join(browsers, "device_id")
            .select("user_id", "browser_type", "day").distinct())


_EMPTY_DAY_MAP = "map<string,array<date>>"


def activity_map_at_once(ubd: DataFrame, as_of: str, keep: str = "all") -> DataFrame:
    """Each user's browser -> active days (newest first), from all days up to ``as_of``.

    ``keep='latest'`` keeps only each browser's newest day instead of the full list.
    """
    per_browser = (ubd.filter(F.col("day") <= F.lit(as_of).cast("date"))
                   .groupBy("user_id", "browser_type")
                   .agg(F.sort_array(F.collect_set("day"), asc=False).alias("days")))
    if keep == "latest":
        per_browser = per_browser.withColumn("days", F.slice("days", 1, 1))
    return (per_browser.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("browser_type", "days")))
                 .alias("device_activity_datelist"))
            .withColumn("date", F.lit(as_of).cast("date")))


def activity_map_step(prev: DataFrame | None, ubd_day: DataFrame, day: str,
                      keep: str = "all") -> DataFrame:
    """Merge one day's (user, browser) activity into the previous snapshot.

    The day is prepended to each active browser's list; idle users and browsers
    carry forward unchanged. The day's rows and the snapshot meet in a single
    aggregation by user, so each step shuffles once. ``keep='latest'`` replaces
    an active browser's list with the day alone.
    """
    d = F.lit(day).cast("date")
    empty = F.create_map().cast(_EMPTY_DAY_MAP)
    today = ubd_day.select("user_id", "browser_type",
                           F.lit(None).cast(_EMPTY_DAY_MAP).alias("_old"))
    if prev is not None:
        today = today.unionByName(prev.select(
            "user_id", F.lit(None).cast("string").alias("browser_type"),
            F.col("device_activity_datelist").alias("_old")))
    merged = today.groupBy("user_id").agg(
        F.collect_set("browser_type").alias("_active"),
        F.first("_old", ignorenulls=True).alias("_old"))
    new = F.map_from_arrays(F.col("_active"),
                            F.transform(F.col("_active"), lambda _: F.array(d)))
    no_days = F.array().cast("array<date>")

    def merge(_key: Column, old: Column, add: Column) -> Column:
        if keep == "latest":
            return F.coalesce(add, old)
        return F.concat(F.coalesce(add, no_days), F.coalesce(old, no_days))

    return merged.select(
        "user_id",
        F.map_zip_with(F.coalesce("_old", empty), new, merge).alias("device_activity_datelist"),
        d.alias("date"))


def active_days(datelist_map: Column) -> Column:
    """All days on which any browser of the map was active."""
    return F.array_distinct(F.flatten(F.map_values(datelist_map)))


def activity_bits(snapshot: DataFrame, first: str, last: str, as_of: str) -> DataFrame:
    """One row per user and day in [first, last]: 2^(31 - age) if active that day, else 0."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    exploded = snapshot.select("user_id", active_days(F.col("device_activity_datelist"))
                               .alias("_days"), F.explode(days).alias("day"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("day"))
    bit = F.when(F.array_contains("_days", F.col("day")) & age.between(0, 31),
                 pow2(F.lit(31) - age)).otherwise(F.lit(0).cast("long"))
    return exploded.select("user_id", "day", bit.alias("bit_value"))


def activity_datelist_int(snapshot: DataFrame, as_of: str, width: int = 32) -> DataFrame:
    """Each user's last ``width`` days of activity as one integer and its bit string."""
    packed = datelist_int(active_days(F.col("device_activity_datelist")),
                          F.lit(as_of).cast("date"), width)
    return snapshot.select("user_id", packed.alias("datelist_int")) \
        .withColumn("datelist_bits", bits_string(F.col("datelist_int"), width))


def engagement_flags(packed: DataFrame, width: int = 32) -> DataFrame:
    """Active-day counts over the last 7 and 28 days and daily/weekly/monthly flags."""
    v = F.col("datelist_int")
    return packed.select(
        "user_id",
        bit_count_top(v, 7, width).alias("active_days_7"),
        bit_count_top(v, 28, width).alias("active_days_28"),
        (bit_count_top(v, 1, width) > 0).alias("is_daily_active"),
        (bit_count_top(v, 7, width) > 0).alias("is_weekly_active"),
        (bit_count_top(v, 28, width) > 0).alias("is_monthly_active"))


def host_datelist_at_once(events: DataFrame, as_of: str) -> DataFrame:
    """Each host's distinct active days up to ``as_of``, newest first."""
    return (events.filter(F.col("host").isNotNull() & (F.col("day") <= F.lit(as_of).cast("date")))
            .groupBy("host")
            .agg(F.sort_array(F.collect_set("day"), asc=False).alias("host_activity_datelist"))
            .withColumn("date", F.lit(as_of).cast("date")))


def host_datelist_step(prev: DataFrame | None, day_events: DataFrame, day: str) -> DataFrame:
    """Prepend the day to each active host's list, start new hosts, carry idle hosts.

    The day's hits are reduced to one row per host before they meet the snapshot.
    """
    d = F.lit(day).cast("date")
    rows = (day_events.filter(F.col("host").isNotNull()).select("host").distinct()
            .select("host", F.lit(None).cast("array<date>").alias("_old"),
                    F.lit(True).alias("_active")))
    if prev is not None:
        rows = rows.unionByName(prev.select("host", F.col("host_activity_datelist").alias("_old"),
                                            F.lit(False).alias("_active")))
    merged = rows.groupBy("host").agg(F.max("_active").alias("_active"),
                                      F.first("_old", ignorenulls=True).alias("_old"))
    lst = F.coalesce("_old", F.array().cast("array<date>"))
    return merged.select(
        "host",
        F.when(F.col("_active"), F.concat(F.array(d), lst)).otherwise(lst)
         .alias("host_activity_datelist"),
        d.alias("date"))


def host_daily(events: DataFrame) -> DataFrame:
    """Hits (rows) and distinct non-null visitors per host and day."""
    return (events.filter(F.col("host").isNotNull() & F.col("day").isNotNull())
            .groupBy("host", "day")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("user_id").alias("unique_visitors")))


def host_visitors(events: DataFrame) -> DataFrame:
    """The distinct visitors (host, user_id, day) of every host and day."""
    return (events.select("host", "user_id", "day")
            .dropna().distinct())


def visitors_between(visits: DataFrame, first: str, last: str) -> DataFrame:
    """Exact distinct visitors per host in any range of days, from stored daily visitors."""
    return (visits.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .groupBy("host").agg(F.count_distinct("user_id").alias("visitors")))


def rolling_visitors(visits: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Per host and day, the exact visitors of the last ``n`` days for each n in ``spans``.

    A visit counts on its day and the n - 1 days after it, or until the user's next
    visit, which then counts on. So every visit adds one on its day and takes one
    away where it ends, and running sums over a host's days give all counts. The work
    grows with the visits, not with visits times days. Bitmaps of users would merge as
    well, but user ids are spread over 64 bits and nearly every one would need
    a bitmap of its own.

    There is a row for every day from a host's first visit to the last day of all.
    """
    following = F.lead("day").over(Window.partitionBy("host", "user_id").orderBy("day"))

    def step(day: Column, starts: bool, span: int | None = None) -> Column:
        return F.struct(day.alias("day"), *[
            F.lit(1 if starts else -(n == span)).cast("long").alias(f"visitors_{n}d")
            for n in spans])

    steps = F.array(step(F.col("day"), True), *[
        step(F.least(F.date_add("day", n), F.coalesce("following", F.date_add("day", n))), False, n)
        for n in spans])
    counts = [f"visitors_{n}d" for n in spans]
    changes = (visits.withColumn("following", following).select("host", F.inline(steps))
               .groupBy("host", "day").agg(*[F.sum(c).alias(c) for c in counts]))
    last = visits.agg(F.max("day")).first()[0]
    calendar = (visits.groupBy("host").agg(F.min("day").alias("first"))
                .select("host", F.explode(F.sequence("first", F.lit(last).cast("date")))
                        .alias("day")))
    so_far = (Window.partitionBy("host").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return calendar.join(changes, ["host", "day"], "left").select(
        "host", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])


def _month_len(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def reduced_at_once(daily: DataFrame) -> DataFrame:
    """Monthly reduced fact from daily aggregates: one array element per day of month."""
    by_month = (daily.withColumn("month", F.trunc("day", "month"))
                .groupBy("host", "month")
                .agg(F.map_from_entries(F.collect_list(F.struct(
                    F.dayofmonth("day"), F.struct("hits", "unique_visitors")))).alias("_m")))
    idx = F.sequence(F.lit(1), _month_len(F.col("month")))
    return by_month.select(
        "host", "month",
        F.transform(idx, lambda i: F.coalesce(F.element_at("_m", i)["hits"], F.lit(0).cast("long")))
         .alias("hit_array"),
        F.transform(idx, lambda i: F.coalesce(F.element_at("_m", i)["unique_visitors"],
                                              F.lit(0).cast("long")))
         .alias("unique_visitors_array"))


def reduced_step(month_rows: DataFrame | None, day_hits: DataFrame, day: str) -> DataFrame:
    """The month's rows after writing one day's hits and visitors at its position.

    ``day_hits`` are that day's raw hits (host, user_id). They are counted per host
    first, so the merge with the month's rows handles one row per host. New hosts start from zero arrays of the month's length,
    so days before the first hit and skipped days read 0; an idle host gets 0
    at the day's position, so writing a day twice gives the same arrays.
    """
    d = F.lit(day).cast("date")
    pos = F.dayofmonth(d) - 1
    zeros = F.array_repeat(F.lit(0).cast("long"), _month_len(d))
    rows = (day_hits.filter(F.col("host").isNotNull()).groupBy("host")
            .agg(F.count(F.lit(1)).alias("_h"), F.count_distinct("user_id").alias("_v"))
            .select("host", "_h", "_v",
                    F.lit(None).cast("array<bigint>").alias("hit_array"),
                    F.lit(None).cast("array<bigint>").alias("unique_visitors_array")))
    if month_rows is not None:
        rows = rows.unionByName(month_rows.select(
            "host", F.lit(0).cast("long").alias("_h"), F.lit(0).cast("long").alias("_v"),
            "hit_array", "unique_visitors_array"))
    merged = rows.groupBy("host").agg(
        F.sum("_h").alias("_h"), F.sum("_v").alias("_v"),
        F.first("hit_array", ignorenulls=True).alias("hit_array"),
        F.first("unique_visitors_array", ignorenulls=True).alias("unique_visitors_array"))

    def put(arr: str, val: str) -> Column:
        return F.transform(F.coalesce(F.col(arr), zeros),
                           lambda x, i: F.when(i == pos, F.col(val)).otherwise(x))
    return merged.select("host", F.trunc(d, "month").alias("month"),
                         put("hit_array", "_h").alias("hit_array"),
                         put("unique_visitors_array", "_v").alias("unique_visitors_array"))
