"""Channel rules, browser classes, hit/device relation and data-quality checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.classify import browser_class, referrer_channel
from tessera.operators import quality, traffic


def test_channel_rules_first_match_wins(spark):
    refs = [None, "", "https://www.linkedin.example/", "https://lnkd.in.example/x",
            "https://www.reddit.com.example/", "https://t.co.example/a", "https://google.com",
            "https://instagram.com/google", "https://www.brightpath.example/", "bpacademy",
            "https://LINKEDIN.example", "android-app://x"]
    df = spark.createDataFrame([(r,) for r in refs], "r STRING")
    got = [x[0] for x in df.select(referrer_channel(F.col("r"))).collect()]
    assert got == ["Direct", "Other", "LinkedIn", "LinkedIn", "Twitter", "Twitter", "Google",
                   "Instagram", "On Site", "On Site", "Other", "Other"]


def test_browser_class_folds_bots_any_case(spark):
    df = spark.createDataFrame([("Googlebot",), ("bingbot",), ("ROBOT-scan",), ("Chrome",),
                                (None,)], "b STRING")
    got = [x[0] for x in df.select(browser_class(F.col("b"))).collect()]
    assert got == ["Bot", "Bot", "Bot", "Chrome", None]


def test_events_with_devices_neither_multiplies_nor_drops(spark):
    events = spark.createDataFrame(
        [(1, 10, None, "h", "/", "2023-01-01 00:00:00"), (1, 10, None, "h", "/", "2023-01-01 00:00:00"),
         (2, 99, "x", "h", "/", "2023-01-02 00:00:00"), (3, None, "", "h", "/", "2023-01-02 00:00:00")],
        "user_id BIGINT, device_id BIGINT, referrer STRING, host STRING, url STRING, event_time STRING")
    devices = spark.createDataFrame([(10, "Googlebot", "Linux", "PC")],
                                    "device_id BIGINT, browser_type STRING, os_type STRING, device_type STRING")
    got = traffic.events_with_devices(events, devices).collect()
    assert len(got) == 4
    assert sorted((r.browser_class or "", r.channel) for r in got) == \
        [("", "Other"), ("", "Other"), ("Bot", "Direct"), ("Bot", "Direct")]


def test_traffic_threshold_has_no_upper_bound(spark):
    df = spark.createDataFrame([("a",)] * 99 + [("b",)] * 100 + [("c",)] * 5000, "os_type STRING")
    got = dict(map(tuple, traffic.traffic_by(df, ["os_type"], 100).collect()))
    assert got == {"b": 100, "c": 5000}


def test_profile_counts_nulls_and_distincts(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "A"), (2, "a")], "n BIGINT, s STRING")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values)
           for r in quality.profile_columns(df).collect()}
    assert got == {"n": (4, 1, 2), "s": (4, 1, 2)}


def test_duplicate_keys_count_conflicting_payloads(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (2, None), (2, None), (3, "z"), (None, "q"), (None, "q")]
    df = spark.createDataFrame(rows, "k INT, v STRING")
    got = sorted(map(tuple, quality.duplicate_keys(df, ["k"]).collect()), key=repr)
    assert got == sorted([(1, 3, 2), (2, 2, 1), (None, 2, 1)], key=repr)
    dups = sorted(map(tuple, quality.duplicate_rows(df).collect()), key=repr)
    assert dups == sorted([(1, "x", 2), (2, None, 2), (None, "q", 2)], key=repr)


def test_failed_rules_listed_in_rule_order(spark):
    df = spark.createDataFrame([(None, -1.0), (1.0, 2.0), (-2.0, None)], "q DOUBLE, p DOUBLE")
    rules = [("null_q", F.col("q").isNull()), ("neg_q", F.col("q") < 0),
             ("null_p", F.col("p").isNull()), ("neg_p", F.col("p") < 0)]
    got = sorted(tuple(r.failed_rules) for r in quality.invalid_rows(df, rules).collect())
    assert got == [("neg_q", "null_p"), ("null_q", "neg_p")]
    assert quality.valid_rows(df, rules).count() == 1
