"""De-duplication, activity maps and bitmaps, date lists and reduced facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.bits import bits_string, datelist_int
from tessera.operators import facts

D = dt.date


def test_dedup_keeps_whole_rows(spark):
    rows = [(1, "a", 5, None), (1, "b", 1, "z"), (2, None, 3, "y"), (2, None, 3, "y"),
            (None, "c", 9, "w")]
    df = spark.createDataFrame(rows, "k INT, s STRING, n INT, t STRING")
    got = sorted(map(tuple, facts.dedup_by_key(df, ["k"]).collect()), key=repr)
    assert len(got) == 3
    assert set(got) <= set(rows)


def test_dedup_nulls_last_order(spark):
    rows = [(1, None, "x"), (1, "b", None), (1, "b", "y"), (2, None, None)]
    df = spark.createDataFrame(rows, "device_id INT, browser_type STRING, os_type STRING")
    got = {r[0]: tuple(r) for r in facts.dedup_by_key(
        df, ["device_id"], order_by=["browser_type", "os_type"], nulls_last=True).collect()}
    assert got[1] == (1, "b", "y") and got[2] == (2, None, None)


def test_datelist_int_known_value(spark):
    as_of = D(2023, 3, 31)
    days = [as_of, as_of - dt.timedelta(2), as_of - dt.timedelta(3), as_of + dt.timedelta(1),
            as_of - dt.timedelta(32), as_of]
    df = spark.createDataFrame([(days,)], "d ARRAY<DATE>")
    v = df.select(datelist_int(F.col("d"), F.lit(as_of)).alias("v"))
    r = v.select("v", bits_string(F.col("v")).alias("b")).first()
    assert r.v == 2952790016 and r.b == "10110000000000000000000000000000"
    oldest = spark.createDataFrame([([as_of - dt.timedelta(31)],)], "d ARRAY<DATE>")
    assert oldest.select(datelist_int(F.col("d"), F.lit(as_of))).first()[0] == 1


EVENTS = "user_id BIGINT, device_id BIGINT, host STRING, event_time STRING"


def _events(spark):
    # Made-up hits: an unknown device, a null user, one browser on two days,
    # a device reported with two browsers, and a null host.
    rows = [(1, 10, "a", "2023-01-01 10:00:00.000000"), (1, 10, "a", "2023-01-03 10:00:00"),
            (1, 11, "b", "2023-01-03 11:00:00.500000"), (2, 12, "a", "2023-01-02 00:00:00"),
            (None, 10, "a", "2023-01-02 00:00:00"), (3, 99, None, "2023-01-02 00:00:00")]
    devices = spark.createDataFrame(
        [(10, "Chrome"), (11, "Firefox"), (11, "Safari"), (12, None)],
        "device_id BIGINT, browser_type STRING")
    return facts.with_event_day(spark.createDataFrame(rows, EVENTS)), devices


def _maps(df):
    return sorted((r.user_id, sorted((k, tuple(v)) for k, v in r.device_activity_datelist.items()))
                  for r in df.collect())


def test_activity_map_steps_equal_at_once(spark):
    events, devices = _events(spark)
    ubd = facts.user_browser_days(events, facts.device_browsers(devices))
    prev = None
    for day in ("2023-01-01", "2023-01-02", "2023-01-03"):
        prev = facts.activity_map_step(prev, ubd.filter(F.col("day") == F.lit(day).cast("date")),
                                       day)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
    at_once = facts.activity_map_at_once(ubd, "2023-01-03")
    assert _maps(prev) == _maps(at_once)
    assert _maps(at_once) == [(1, [("Chrome", (D(2023, 1, 3), D(2023, 1, 1))),
                                   ("Firefox", (D(2023, 1, 3),)), ("Safari", (D(2023, 1, 3),))])]


def test_activity_map_latest_only(spark):
    events, devices = _events(spark)
    ubd = facts.user_browser_days(events, facts.device_browsers(devices))
    prev = None
    for day in ("2023-01-01", "2023-01-02", "2023-01-03"):
        prev = facts.activity_map_step(prev, ubd.filter(F.col("day") == F.lit(day).cast("date")),
                                       day, keep="latest")
        prev = spark.createDataFrame(prev.collect(), prev.schema)
    at_once = facts.activity_map_at_once(ubd, "2023-01-03", keep="latest")
    assert _maps(prev) == _maps(at_once)
    assert _maps(at_once)[0][1][0] == ("Chrome", (D(2023, 1, 3),))


def test_host_datelist_step_with_idle_null_and_new_hosts(spark):
    # Made-up hosts: one idle, one seen three times today, one new, and a hit without a host.
    may = [D(2021, 5, n) for n in range(9)[1:]]
    prev = spark.createDataFrame([("idle", [may[4], may[0]], may[6]), ("busy", [may[6]], may[6])],
                                 "host STRING, host_activity_datelist ARRAY<DATE>, date DATE")
    today = spark.createDataFrame([("busy",), ("busy",), ("new",), (None,), ("busy",)],
                                  "host STRING")
    got = {r.host: r.host_activity_datelist
           for r in facts.host_datelist_step(prev, today, "2021-05-08").collect()}
    assert got == {"idle": [may[4], may[0]], "busy": [may[7], may[6]], "new": [may[7]]}


def test_host_datelist_idle_host_keeps_newest_first(spark):
    prev = spark.createDataFrame([("a", [D(2023, 1, 2), D(2023, 1, 1)], D(2023, 1, 2))],
                                 "host STRING, host_activity_datelist ARRAY<DATE>, date DATE")
    empty = facts.with_event_day(spark.createDataFrame([], "event_time STRING, host STRING"))
    got = facts.host_datelist_step(prev, empty, "2023-01-03").first()
    assert got.host_activity_datelist == [D(2023, 1, 2), D(2023, 1, 1)]
    assert got.date == D(2023, 1, 3)


def _reduced(rows):
    return sorted((r.host, r.month, tuple(r.hit_array), tuple(r.unique_visitors_array))
                  for r in rows)


def test_reduced_steps_rerun_skip_and_rollover(spark):
    events = facts.with_event_day(spark.createDataFrame(
        [(1, 1, "a", "2023-02-27 01:00:00"), (None, 1, "a", "2023-02-27 02:00:00"),
         (2, 1, "a", "2023-02-28 01:00:00"), (1, 1, "b", "2023-03-01 00:00:00"),
         (None, 1, "b", "2023-03-03 00:00:00")], EVENTS))
    daily = facts.host_daily(events)
    state = {}
    for day in ("2023-02-27", "2023-02-28", "2023-02-28", "2023-03-01", "2023-03-03"):
        month = day[:8] + "01"
        existing = state.get(month)
        prev = None if existing is None else spark.createDataFrame(existing[0], existing[1])
        rows = facts.reduced_step(prev, events.filter(F.col("day") == F.lit(day).cast("date")),
                                  day)
        state[month] = (rows.collect(), rows.schema)
    got = _reduced(state["2023-02-01"][0] + state["2023-03-01"][0])
    want = _reduced(facts.reduced_at_once(daily).collect())
    assert got == want
    feb = [r for r in got if r[1] == D(2023, 2, 1)][0]
    assert len(feb[2]) == 28 and feb[2][26:] == (2, 1) and feb[3][26:] == (1, 1)
    mar = [r for r in got if r[1] == D(2023, 3, 1)][0]
    assert len(mar[2]) == 31 and mar[2][:3] == (1, 0, 1) and mar[3][:3] == (1, 0, 0)
