"""Property tests on generated rows: sessions, history runs and reduced arrays."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import dimensions as dim
from tessera.operators import facts
from tessera.operators.sessions import sessionize
from tests.test_sessions import brute

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2023, 1, 1, 23, 0, 0)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20_000)),
                min_size=1, max_size=60))
def test_sessionize_matches_brute_force(spark, hits):
    rows = [(k, T0 + dt.timedelta(seconds=s)) for k, s in hits]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    got = sessionize(df, ["k"], "ts", 300, chunk_seconds=3_600)
    got = sorted(((r.k, r.session_start, r.last_hit, r.num_hits) for r in got.collect()),
                 key=repr)
    assert got == brute(rows, 300)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(2000, 2010),
                          st.sampled_from(["x", "y", None])), min_size=1, max_size=30))
def test_history_runs_cover_snapshots_without_overlap(spark, snaps):
    seen = {}
    for k, y, v in snaps:
        seen[(k, y)] = v
    rows = [(k, y, v) for (k, y), v in seen.items()]
    df = spark.createDataFrame(rows, "actorid STRING, current_year INT, quality_class STRING")
    runs = dim.scd2_backfill(df, ["quality_class"]).collect()
    covered = {}
    for r in runs:
        for y in range(r.start_year, r.end_year + 1):
            assert (r.actorid, y) not in covered
            covered[(r.actorid, y)] = r.quality_class
    assert covered == seen


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["h1", "h2", None]), st.integers(0, 89),
                          st.sampled_from([1, 2, None])), min_size=1, max_size=40))
def test_reduced_arrays_sum_to_hits(spark, hits):
    rows = [(u, 1, h, (dt.datetime(2023, 1, 1) + dt.timedelta(days=d)).isoformat(" "))
            for h, d, u in hits]
    events = facts.with_event_day(spark.createDataFrame(
        rows, "user_id BIGINT, device_id BIGINT, host STRING, event_time STRING"))
    reduced = facts.reduced_at_once(facts.host_daily(events))
    total = reduced.select(F.sum(F.aggregate("hit_array", F.lit(0).cast("long"),
                                             lambda a, x: a + x))).first()[0] or 0
    assert total == sum(1 for h, _, _ in hits if h is not None)
    for r in reduced.collect():
        assert len(r.hit_array) == len(r.unique_visitors_array)
        assert all(v <= n for v, n in zip(r.unique_visitors_array, r.hit_array))
