"""Typed loading of raw page hits with a quarantine for unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import parse_event_time, utc_date


def split_typed_hits(raw: DataFrame, text_col: str = "event_time") -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): kept rows get a typed ``event_time`` and ``event_date``.

    A row is kept when its time text parses; every other row, including a null
    time, goes to quarantine unchanged with a ``reason``. Repeats are kept.
    """
    parsed = raw.withColumn("_ts", parse_event_time(F.col(text_col)))
    kept = (parsed.filter(F.col("_ts").isNotNull())
            .withColumn(text_col, F.col("_ts"))
            .withColumn("event_date", utc_date(F.col("_ts")))
            .drop("_ts"))
    quarantined = (parsed.filter(F.col("_ts").isNull()).drop("_ts")
                   .withColumn("reason", F.when(F.col(text_col).isNull(), F.lit("null_time"))
                               .otherwise(F.lit("unparsable_time"))))
    return kept, quarantined
