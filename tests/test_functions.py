"""Column functions: time parsing independent of the session zone, calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.hashing import assign_cell, hash_bucket
from tessera.functions.times import month_start, parse_event_time, parse_iso_utc, week_start


def test_parsing_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [("2023-01-01 00:00:50.774000", "2023-03-01T08:15:07.179Z"),
             ("2023-01-01 00:00:50", "2023-03-01T08:15:07Z"),
             ("2023-02-30 00:00:00", "03/01/2023 08:15"),
             ("2023-01-01", "2023-03-01T08:15:07+01:00"),
             (None, None)], "a STRING, b STRING")
        got = df.select(F.unix_micros(parse_event_time(F.col("a"))),
                        F.unix_micros(parse_iso_utc(F.col("b")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    a0 = int(dt.datetime(2023, 1, 1, 0, 0, 50, 774000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    b0 = int(dt.datetime(2023, 3, 1, 8, 15, 7, 179000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert [tuple(r) for r in got] == [(a0, b0), (a0 - 774000, b0 - 179000), (None, None),
                                       (None, None), (None, None)]


def test_calendar_buckets(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),),
                                (dt.date(2024, 2, 29),)], "d DATE")
    got = [tuple(r) for r in df.select(week_start(F.col("d")), month_start(F.col("d"))).collect()]
    assert got == [(dt.date(2022, 12, 26), dt.date(2023, 1, 1)),
                   (dt.date(2023, 1, 2), dt.date(2023, 1, 1)),
                   (dt.date(2024, 2, 26), dt.date(2024, 2, 1))]


def test_cells_follow_the_salted_hash(spark):
    import hashlib
    ids = [1, 2, 12345678901234, -5]
    df = spark.createDataFrame([(i,) for i in ids], "u BIGINT")
    b = hash_bucket(F.col("u"), "course_cta")
    got = [tuple(r) for r in df.select(b, assign_cell(b, (("treatment", 25), ("control", 75))))
           .collect()]
    want = []
    for i in ids:
        bucket = int(hashlib.md5(f"course_cta:{i}".encode()).hexdigest()[:8], 16) % 100
        want.append((bucket, "treatment" if bucket < 25 else "control"))
    assert got == want


def test_jobs_do_not_depend_on_the_session_zone(spark, sf001):
    from tessera.plans.catalog import JOBS
    from tests.compare import rows_of
    names = ["host_daily_traffic", "traffic_by_month_channel", "feature_usage_by_cell",
             "signups_by_period_cell", "user_growth_accounting", "stream_host_tumbling_counts"]
    utc = {n: rows_of(JOBS[n](spark, sf001).collect()) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = {n: rows_of(JOBS[n](spark, sf001).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for n in names:
        assert other[n] == utc[n], n
