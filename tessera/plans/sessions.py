"""Batch sessionization of stored page hits, the batch twin of the streaming sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.facts import with_event_day
from tessera.operators.sessions import sessionize
from tessera.sources.tables import read_table

GAP_SECONDS = 300


def web_sessions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per (host, user) with a five-minute gap; late rows count like any other."""
    hits = with_event_day(read_table(spark, root, "web_events")) \
        .filter(F.col("user_id").isNotNull()).select("host", "user_id", "event_ts")
    s = sessionize(hits, ["host", "user_id"], "event_ts", GAP_SECONDS)
    return s.select("session_start", "host", "user_id",
                    (F.col("last_hit") + F.expr(f"INTERVAL {GAP_SECONDS} SECONDS"))
                    .alias("session_end"), "num_hits")


# Jobs of this module, by name.
JOBS = (
    "web_sessions_batch",
)
