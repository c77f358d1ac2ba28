"""Repairs of stored tables after a past period turns out wrong or incomplete.

Each repair writes only the keys that it changes, as a numbered set of changes beside
the stored rows. Repeating a repair changes nothing: an interrupted one is simply
run again under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dimensions, repairs
from tessera.plans.actors import FIRST_YEAR, HISTORY_COLUMNS, LAST_YEAR
from tessera.plans.web import ACTIVITY_DDL, LAST_DAY, UBD_DDL, days
from tessera.sources.changes import read_current, write_changes
from tessera.sources.tables import read_partition_or_none
from tessera.sources.writers import replace_partition

HISTORY_DDL = ("actorid STRING, start_year INT, actor STRING, quality_class STRING, "
               "is_active BOOLEAN, end_year INT, current_year INT")


def activity_snapshots(spark: SparkSession, path: str, since: str | None = None,
                       before: int | None = None) -> DataFrame:
    """The stored daily snapshots of the users' activity maps, with all repairs."""
    return read_current(spark, path, ACTIVITY_DDL, ["user_id"], "date", since, before)


def correct_activity_day(spark: SparkSession, staged: str, path: str, day: str,
                         correct: DataFrame, change: int, last: str = LAST_DAY) -> DataFrame:
    """Replace one past day of user activity and repair every later snapshot.

    ``staged`` holds (user_id, browser_type, day) by day, ``path`` the snapshots, and
    ``correct`` the day's true activity. Returns the snapshot rows changed or created.
    The day itself is replaced last, so a repair that was cut short still finds
    the difference when it is run again.
    """
    stored = read_partition_or_none(spark, staged, "day", day, UBD_DDL)
    if stored is None:
        stored = spark.createDataFrame([], UBD_DDL)
    changed = repairs.repaired_activity_maps(
        activity_snapshots(spark, path, since=day, before=change),
        repairs.day_difference(stored, correct), day, last)
    write_changes(changed, path, "date", change, periods_at_once=len(days(day, last)))
    replace_partition(correct.select("user_id", "browser_type", "day").distinct(), staged, "day",
                      day)
    written = (spark.read.schema(f"{ACTIVITY_DDL}, deleted BOOLEAN, change INT").parquet(path)
               .filter((F.col("change") == change) & ~F.col("deleted")))
    return written.select("user_id", "date", "device_activity_datelist")


def tier_history(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The stored type-2 history of the actors, with all repairs."""
    return read_current(spark, path, HISTORY_DDL, ["actorid"], "current_year",
                        before=before).select(*HISTORY_COLUMNS)


def add_late_films(spark: SparkSession, path: str, films: DataFrame, late: DataFrame, change: int,
                   as_of: int = LAST_YEAR) -> DataFrame:
    """Bring films of past years into the stored tier history; returns it with ``is_changed``.

    ``films`` are all films, the late ones included: a year's tier depends on all of
    the actor's films of that year. Only the years concerned are rated again.
    ``is_changed`` is true for runs that the history did not hold before.
    """
    years = (late.filter(F.col("year").between(FIRST_YEAR, as_of))
             .select("actorid", "year").distinct())
    rated = dimensions.yearly_tiers(films.join(years, ["actorid", "year"], "left_semi"))
    before = tier_history(spark, path, before=change)
    write_changes(repairs.repaired_history(before, rated, as_of), path, "current_year", change)
    both = (tier_history(spark, path).withColumn("is_now", F.lit(True))
            .unionByName(before.withColumn("is_now", F.lit(False))))
    return (both.groupBy(*HISTORY_COLUMNS)
            .agg(F.max("is_now").alias("is_now"), F.min("is_now").alias("is_changed"))
            .filter("is_now").drop("is_now"))
