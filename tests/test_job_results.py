"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import experiments, matches, profit, traffic, web
from tessera.session import work_dir
from tessera.sources.schemas import SCHEMAS

D = dt.date

# user_id, device_id, referrer, host, url, event_time. Users 7 and 8 are in the treatment
# cell, 1 and 3 in the control cell.
HITS = [
    (1, 10, None, "a", "/courses/x", "2023-01-02 10:00:00"),
    (1, 10, "https://google.com", "a", "/courses/x", "2023-01-02 10:05:00.000000"),
    (1, 10, "https://google.com", "a", "/", "2023-01-02 10:10:00.500000"),
    (1, 10, None, "b", "/", "2023-01-30 00:00:00"),
    (7, 11, None, "a", "/Courses", "2023-01-03 00:00:00"),
    (7, 11, None, "a", "/", "2023-03-31 23:59:59"),
    (7, 11, None, "a", "/", "2023-03-25 00:00:00"),
    (3, 10, "https://google.com", "a", "/", "2023-03-04 00:00:00"),
    (8, 99, None, "b", "/courses", "2023-02-01 00:00:00"),
    (None, 10, None, "a", "/", "2023-03-31 00:00:00"),
    (3, 10, None, "b", "/", "2023-02-30 00:00:00"),
    (3, 10, None, "b", "/", None),
]
DEVICES = [(10, "Chrome", 1, "Linux", "PC"), (11, "Safari", 2, "iOS", "Phone")]

LINES = ("l_orderkey BIGINT, l_partkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
         "l_extendedprice DOUBLE, l_discount DOUBLE, l_shipdate TIMESTAMP_NTZ")


def _write(spark, root, table, rows, ddl=None):
    spark.createDataFrame(rows, ddl or SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")


@pytest.fixture(scope="module")
def site(spark):
    root = work_dir(spark, "site")
    _write(spark, root, "web_events", HITS)
    _write(spark, root, "devices", DEVICES)
    return root


@pytest.fixture(scope="module")
def shop(spark):
    """One good line in each of January, February and April, and one of every bad kind."""
    root = work_dir(spark, "shop")
    jan, feb, apr = (dt.datetime(2023, m, 5) for m in (1, 2, 4))
    _write(spark, root, "lineitem", [
        (1, 7, 1, 2.0, 100.0, 0.1, jan), (1, 7, 2, 1.0, 50.0, 0.0, feb),
        (2, 8, 1, 0.0, 30.0, 0.5, apr), (2, 7, 2, -1.0, 10.0, 0.0, jan),
        (2, 7, 3, 1.0, None, 1.5, jan), (3, 7, 1, 1.0, 10.0, None, jan),
        (3, 99, 2, 1.0, 10.0, 0.0, jan)], LINES)
    _write(spark, root, "part", [(7, "p", "b", "TIN", 1, 20.0), (8, "q", "b", "ZINC", 1, 5.0)])
    _write(spark, root, "orders", [(1, 1), (2, 7), (3, 7)], "o_orderkey BIGINT, o_custkey BIGINT")
    _write(spark, root, "customer", [(1,), (7,), (3,)], "c_custkey BIGINT")
    return root


@pytest.fixture(scope="module")
def arena(spark):
    root = work_dir(spark, "arena")

    def match(key, level, playlist):
        return (key, level, True, playlist, None, True, None, None, None, None)

    def result(key, player, kills):
        return (key, player, 1, 1, kills, 0, 0, 0, True, True, 0)

    def medal(key, name):
        return (key, None, 0, 0, 0, 0, 0, 0, None, None, name, 1)

    _write(spark, root, "matches", [match("m1", "x", "p"), match("m1", "x", "p"),
                                    match("m2", "y", "q"), match("m3", "y", "q"),
                                    match("m4", "z", None)])
    _write(spark, root, "match_details", [
        result("m1", "Ann", 9), result("m1", "Ann", 9), result("m2", "Ann", 4),
        result("m2", "Bo", 7), result("m3", "Bo", None), result("m3", "Al", 7)])
    _write(spark, root, "medals", [medal(1, "Killing Spree"), medal(2, "killing spree ")])
    _write(spark, root, "medals_matches_players", [
        ("m1", "Ann", 1, 3), ("m1", "Ann", 1, 3), ("m2", "Ann", 1, 2), ("m3", "Al", 1, 2),
        ("m1", "Ann", 2, 50), ("gone", "Ann", 1, 90)])
    _write(spark, root, "maps", [("x", "Cliff", None), ("y", "Dune", None)])
    return root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_profit_and_rejected_lines(spark, shop):
    assert _rows(profit.daily_profit(spark, shop)) == [
        (D(2023, 1, 5), "TIN", 100.0, 40.0, 60.0, 50.0, 2.0, 25.0),
        (D(2023, 2, 5), "TIN", 50.0, 20.0, 30.0, 30.0, 1.0, 30.0),
        (D(2023, 4, 5), "ZINC", 30.0, 0.0, 30.0, 15.0, 0.0, None)]
    rejected = {(r.l_orderkey, r.l_linenumber): r.failed_rules
                for r in profit.invalid_amount_rows(spark, shop).collect()}
    assert rejected == {(2, 2): ["negative_quantity"], (2, 3): ["null_price", "bad_discount"],
                        (3, 1): ["bad_discount"]}


def test_monthly_trend_skips_months_without_sales(spark, shop):
    assert _rows(profit.monthly_profit_trend(spark, shop)) == [
        (D(2023, 1, 1), 50.0, None, None, False), (D(2023, 2, 1), 30.0, 50.0, -20.0, True),
        (D(2023, 4, 1), 15.0, None, None, False)]


def test_profit_of_customers_with_and_without_orders(spark, shop):
    assert _rows(profit.customer_unit_profit(spark, shop)) == [
        (1, "control", 1, 80.0), (3, "control", 0, 0.0), (7, "treatment", 1, 15.0)]


def test_experiment_metrics_per_cell(spark, site):
    # User 1's first visit lasts 300 s: the next hit comes 300.5 s after the second one.
    assert _rows(experiments.session_length_by_cell(spark, site)) == [
        ("control", 2, 4, 75.0), ("treatment", 2, 4, 0.0)]
    assert _rows(experiments.retention_by_cell(spark, site)) == [
        ("control", 1, 1, 1.0), ("treatment", 1, 1, 1.0)]
    assert _rows(experiments.signups_by_period_cell(spark, site)) == [
        ("control", D(2023, 1, 1), 1), ("control", D(2023, 3, 1), 1),
        ("treatment", D(2023, 1, 1), 1), ("treatment", D(2023, 2, 1), 1)]
    usage = {(r.cell, r.week): (r.active_users, r.feature_users, r.feature_uses)
             for r in experiments.feature_usage_by_cell(spark, site).collect()}
    assert usage[("control", D(2023, 1, 2))] == (1, 1, 2)
    assert usage[("treatment", D(2023, 1, 2))] == (1, 0, 0)
    assert usage[("treatment", D(2023, 1, 30))] == (1, 1, 1)


def test_activity_bits_and_engagement_flags(spark, site):
    bits = {(r.user_id, r.day): r.bit_value
            for r in web.user_device_activity_bits(spark, site).collect() if r.bit_value}
    assert bits == {(7, D(2023, 3, 31)): 2**31, (7, D(2023, 3, 25)): 2**25,
                    (3, D(2023, 3, 4)): 2**4}
    # The 28 newest days begin on 2023-03-04. User 8's device is unknown.
    assert _rows(web.user_engagement_flags(spark, site)) == [
        (1, 0, 0, False, False, False), (3, 0, 1, False, False, True),
        (7, 2, 2, True, True, True)]


def test_missing_days_and_channel_shares(spark, site):
    missing = _rows(web.host_missing_days(spark, site))
    seen = {"a": {(1, 2), (1, 3), (3, 4), (3, 25), (3, 31)}, "b": {(1, 30), (2, 1)}}
    assert len(missing) == sum(90 - len(days) for days in seen.values())
    assert not any((day.month, day.day) in seen[host] for host, day in missing)
    shares = {(r.month, r.channel): r.share
              for r in traffic.channel_monthly_share(spark, site).collect()}
    assert shares == {(D(2023, 1, 1), "Direct"): pytest.approx(0.6),
                      (D(2023, 1, 1), "Google"): pytest.approx(0.4),
                      (D(2023, 2, 1), "Direct"): 1.0,
                      (D(2023, 3, 1), "Direct"): pytest.approx(0.75),
                      (D(2023, 3, 1), "Google"): pytest.approx(0.25)}


def test_unusable_times_are_quarantined_per_load(spark, site):
    base = work_dir(spark, "loads")
    for load in ("first", "second", "second"):
        web.ingest_hits(spark, site, f"{base}/hits", f"{base}/quarantine", load)
    bad = spark.read.parquet(f"{base}/quarantine").select("load", "event_time", "reason")
    assert _rows(bad) == sorted(
        [(load, *why) for load in ("first", "second")
         for why in ((None, "null_time"), ("2023-02-30 00:00:00", "unparsable_time"))], key=repr)
    assert spark.read.parquet(f"{base}/hits").count() == len(HITS) - 2


def test_match_leaders(spark, arena):
    # Ann's repeated result counts once (mean 6.5); Al and Bo tie at 7.
    assert _rows(matches.player_top_kills_per_game(spark, arena)) == [("Al", 7.0, 1)]
    assert _rows(matches.most_played_playlist(spark, arena)) == [("q", 2)]
    assert _rows(matches.map_most_matches(spark, arena)) == [("y", "Dune", 2)]
    assert _rows(matches.map_most_killing_spree(spark, arena)) == [("y", "Dune", 4)]
