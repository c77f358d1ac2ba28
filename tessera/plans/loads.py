"""Checks of reloaded tables against their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import reconcile
from tessera.operators.facts import with_event_day
from tessera.sources.schemas import SCHEMAS

HIT_COLUMNS = [c.split()[0] for c in SCHEMAS["web_events"].split(", ")]


def compare_hit_tables(source: DataFrame, copy: DataFrame, base: str) -> DataFrame:
    """The page hits that a copy lost, altered or repeated, with their count on either side.

    Writes under the folder ``base`` whether the tables agree for each host and day
    (``by_day``) and for each month (``by_month``). Hits with an unusable time are
    compared under a null day.
    """
    spark = source.sparkSession
    sides = [with_event_day(table).select(*HIT_COLUMNS, "day") for table in (source, copy)]
    for name, side in zip(("source", "copy"), sides, strict=True):
        reconcile.checksums(side, HIT_COLUMNS, ["host", "day"]).write.parquet(f"{base}/{name}")
    sums = [spark.read.parquet(f"{base}/{name}") for name in ("source", "copy")]
    reconcile.agreement(*sums, ["host", "day"]).write.parquet(f"{base}/by_day")
    months = [reconcile.roll_up(s.withColumn("month", F.trunc("day", "month")), ["month"])
              for s in sums]
    reconcile.agreement(*months, ["month"]).write.parquet(f"{base}/by_month")
    return reconcile.row_differences(*sides, HIT_COLUMNS, ["host", "day"],
                                     spark.read.parquet(f"{base}/by_day"))
