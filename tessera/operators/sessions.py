"""Gap-based sessionization of timestamped rows, split so that hot keys scale.

Rows of one key are first sessionized inside fixed time chunks (key, chunk),
so no single window holds all of a key's rows. Only sessions within a gap of a chunk
boundary can go on in the next chunk. They are stitched in a small per-key pass,
whose size is bounded by the number of chunks, not by the rows; all others are final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300,
               chunk_seconds: int = 86_400) -> DataFrame:
    """Sessions per key: consecutive rows at most ``gap_seconds`` apart share one.

    Returns keys plus ``session_start``, ``last_hit`` (timestamps) and
    ``num_hits``. Null keys are values of their own. Exactly ``gap_seconds``
    apart stays in the session; more starts a new one.
    """
    if chunk_seconds < gap_seconds:
        raise ValueError("chunk_seconds must be at least gap_seconds")
    keys = list(keys)
    gap = gap_seconds * MICROS
    t = F.unix_micros(F.col(ts))
    rows = (df.filter(F.col(ts).isNotNull())
            .select(*keys, t.alias("_t"))
            .withColumn("_c", F.floor(F.col("_t") / F.lit(chunk_seconds * MICROS))))
    w = Window.partitionBy(*keys, "_c").orderBy("_t")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A session lasts from its first row to the one before the next session's first row.
    marked = rows.select(*keys, "_c", "_t", F.lag("_t").over(w).alias("_prev"),
                         (F.row_number().over(w) - 1).cast("long").alias("_before"),
                         F.max("_t").over(whole).alias("_last"),
                         F.count(F.lit(1)).over(whole).alias("_rows"))
    starts = marked.filter(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap))
    local = starts.select(
        *keys, "_c", F.col("_t").alias("_start"),
        F.coalesce(F.lead("_prev").over(w), "_last").alias("_end"),
        (F.coalesce(F.lead("_before").over(w), "_rows") - F.col("_before")).alias("num_hits"))
    chunk = chunk_seconds * MICROS
    at_boundary = ((F.col("_start") - F.col("_c") * chunk < gap)
                   | ((F.col("_c") + 1) * chunk - F.col("_end") <= gap))
    wk = Window.partitionBy(*keys).orderBy("_start")
    apart = F.when(F.col("_start") - F.lag("_end").over(wk) <= gap, 0).otherwise(1)
    stitched = (local.filter(at_boundary).withColumn("_apart", apart)
                .withColumn("_sid", F.sum("_apart").over(
                    wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy(*keys, "_sid")
                .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                     F.sum("num_hits").alias("num_hits")))
    columns = [*keys, "_start", "_end", "num_hits"]
    sessions = local.filter(~at_boundary).select(*columns).unionByName(stitched.select(*columns))
    return sessions.select(*keys, F.timestamp_micros("_start").alias("session_start"),
                           F.timestamp_micros("_end").alias("last_hit"), "num_hits")
