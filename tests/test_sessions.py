"""Gap sessionization against a brute-force pass, including chunk boundaries."""

from __future__ import annotations

import datetime as dt
import random

from tessera.operators.sessions import sessionize

T0 = dt.datetime(2023, 1, 1, 23, 50, 0)


def brute(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out, key=repr)


def _run(spark, rows, gap=300, chunk=86_400):
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    got = sessionize(df, ["k"], "ts", gap, chunk)
    return sorted(((r.k, r.session_start, r.last_hit, r.num_hits) for r in got.collect()),
                  key=repr)


def test_gap_of_exactly_300_seconds_stays(spark):
    s = dt.timedelta(seconds=1)
    rows = [("a", T0), ("a", T0 + 299 * s), ("a", T0 + 599 * s), ("a", T0 + 900 * s),
            (None, T0), (None, T0 + 301 * s)]
    assert _run(spark, rows) == brute(rows, 300)
    assert len(_run(spark, rows)) == 4


def test_sessions_cross_chunk_boundaries(spark):
    rng = random.Random(7)
    rows = []
    for key in ("hot", "cold", None):
        t = T0
        for _ in range(400 if key == "hot" else 40):
            t += dt.timedelta(seconds=rng.choice([5, 60, 200, 300, 301, 900, 4000]),
                              microseconds=rng.choice([0, 1, 999]))
            rows.append((key, t))
            if rng.random() < 0.05:
                rows.append((key, t))
    # Small chunks force many sessions to span several chunks.
    assert _run(spark, rows, chunk=600) == brute(rows, 300)
    assert _run(spark, rows) == brute(rows, 300)
