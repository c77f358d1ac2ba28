"""Corrections of past periods, carried forward to everything built on them.

Snapshots and histories repeat what earlier periods held, so a late or wrong fact also
shows in every later period. These functions work out the difference that a correction
makes and apply it to the keys concerned, without reading the other facts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dimensions import scd2_backfill


def activity_map_snapshots(ubd: DataFrame, first: str, last: str) -> DataFrame:
    """Every daily snapshot of the users' activity maps from ``first`` to ``last`` at once.

    Equal to running ``facts.activity_map_step`` day by day. ``ubd`` holds distinct
    (user_id, browser_type, day).
    """
    per_browser = (ubd.filter(F.col("day").between(F.lit(first).cast("date"),
                                                   F.lit(last).cast("date")))
                   .groupBy("user_id", "browser_type")
                   .agg(F.sort_array(F.collect_set("day"), asc=False).alias("days")))
    users = per_browser.groupBy("user_id").agg(
        F.collect_list(F.struct("browser_type", "days")).alias("browsers"),
        F.min(F.array_min("days")).alias("first_day"))
    dated = users.select("user_id", "browsers", F.explode(
        F.sequence("first_day", F.lit(last).cast("date"))).alias("date"))
    so_far = F.transform("browsers", lambda b: F.struct(
        b["browser_type"], F.filter(b["days"], lambda d: d <= F.col("date"))))
    return dated.select("user_id", F.map_filter(
        F.map_from_entries(so_far), lambda _, days: F.size(days) > 0)
        .alias("device_activity_datelist"), "date")


def day_difference(stored: DataFrame, correct: DataFrame) -> DataFrame:
    """(user_id, browsers): which browser types a corrected day adds (true) or removes (false)."""
    both = (stored.select("user_id", "browser_type", F.lit(True).alias("was"),
                          F.lit(False).alias("is"))
            .unionByName(correct.select("user_id", "browser_type", F.lit(False).alias("was"),
                                        F.lit(True).alias("is"))))
    return (both.groupBy("user_id", "browser_type").agg(F.max("was").alias("was"),
                                                        F.max("is").alias("is"))
            .filter(F.col("was") != F.col("is"))
            .groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("browser_type", "is")))
                 .alias("browsers")))


def repaired_activity_maps(snapshots: DataFrame, difference: DataFrame, day: str,
                           last: str) -> DataFrame:
    """The snapshot rows from ``day`` to ``last`` that a corrected day changes.

    ``deleted`` marks users who had no activity but the day's wrong one. Rows that
    already agree with the correction are left out.
    """
    on = F.lit(day).cast("date")
    dates = F.explode(F.sequence(on, F.lit(last).cast("date"))).alias("date")
    old = F.coalesce("device_activity_datelist", F.create_map().cast("map<string,array<date>>"))
    rows = (difference.select("user_id", "browsers", dates)
            .join(snapshots, ["user_id", "date"], "left").withColumn("old", old))

    def has_day(browser: Column) -> Column:
        return F.coalesce(F.array_contains(F.element_at("old", browser), on), F.lit(False))

    def patch(_browser: Column, days: Column, active: Column) -> Column:
        days = F.coalesce(days, F.array().cast("array<date>"))
        return (F.when(active.isNull(), days)
                .when(active, F.sort_array(F.array_union(days, F.array(on)), asc=False))
                .otherwise(F.array_remove(days, on)))

    needed = F.map_filter("browsers", lambda browser, active: active != has_day(browser))
    patched = F.map_filter(F.map_zip_with("old", "browsers", patch),
                           lambda _, days: F.size(days) > 0)
    return (rows.filter(F.size(needed) > 0)
            .select("user_id", patched.alias("device_activity_datelist"), "date")
            .withColumn("deleted", F.size("device_activity_datelist") == 0))


def repaired_history(history: DataFrame, late: DataFrame, as_of: int) -> DataFrame:
    """The type-2 history of actors with late facts, as if those had come in time.

    ``late`` has (actorid, year, actor, quality_class): what the years concerned
    come to with all their facts. A run of active years is known by its tier, so the
    stored runs say enough: they are opened into active years, the late years are
    put among them, idle years follow the last active one, and equal years close
    into runs again. Only actors in ``late`` whose runs change are returned, with
    all of their runs.
    """
    runs = history.join(late.select("actorid").distinct(), "actorid", "left_semi")
    stored = runs.filter("is_active").select(
        "actorid", F.explode(F.sequence("start_year", "end_year")).alias("year"),
        F.struct(F.lit(0).alias("is_late"), "actor", "quality_class").alias("state"))
    arrived = late.filter(F.col("year") <= as_of).select(
        "actorid", "year", F.struct(F.lit(1).alias("is_late"), "actor", "quality_class")
        .alias("state"))
    active = (stored.unionByName(arrived).groupBy("actorid", "year")
              .agg(F.max("state").alias("state")))
    until = F.lead("year", 1).over(Window.partitionBy("actorid").orderBy("year")) - 1
    years = (active.withColumn("until", F.coalesce(until, F.lit(as_of)))
             .select("actorid", "state.actor", "state.quality_class", "year",
                     F.explode(F.sequence("year", "until")).alias("current_year"))
             .withColumn("is_active", F.col("year") == F.col("current_year")))
    repaired = scd2_backfill(years, ["quality_class", "is_active"], as_of=as_of, carry=["actor"])

    def whole(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[c for c in history.columns if c != "actorid"])
        return df.groupBy("actorid").agg(F.sort_array(F.collect_list(row)).alias(name))

    changed = (whole(repaired, "now").join(whole(runs, "before"), "actorid", "left")
               .filter(~F.col("now").eqNullSafe(F.col("before"))))
    return changed.select("actorid", F.inline("now")).select(*history.columns)
