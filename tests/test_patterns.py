"""Lifecycle states, growth accounting, grouping sets, leaders, rolling wins and streaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import patterns

D = dt.date


def _seasons(spark):
    rows = [("p", 1), ("p", 2), ("p", 4), ("p", 4), ("q", 3), ("r", 1), (None, 2)]
    return spark.createDataFrame(rows, "player_name STRING, season INT")


def test_lifecycle_all_five_states(spark):
    got = {(r.player_name, r.season): r.yearly_active_state for r in
           patterns.lifecycle_backfill(_seasons(spark), "player_name", "season", 5).collect()}
    assert got[("p", 1)] == "New" and got[("p", 2)] == "Continued Playing"
    assert got[("p", 3)] == "Retired" and got[("p", 4)] == "Returned from Retirement"
    assert got[("p", 5)] == "Retired"
    assert got[("r", 2)] == "Retired" and got[("r", 3)] == "Stayed Retired"
    assert ("q", 2) not in got and got[("q", 3)] == "New"
    assert not any(k[0] is None for k in got)


def test_lifecycle_step_equals_backfill(spark):
    seasons = _seasons(spark)
    prev = None
    steps = []
    for s in range(1, 6):
        prev = patterns.lifecycle_step(prev, seasons.filter(F.col("season") == s),
                                       "player_name", s)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
        steps += prev.collect()
    cols = ["player_name", "season", "first_active_season", "last_active_season",
            "yearly_active_state"]
    back = patterns.lifecycle_backfill(seasons, "player_name", "season", 5).select(*cols)
    assert sorted(tuple(r[c] for c in cols) for r in steps) == sorted(map(tuple, back.collect()))


def test_growth_accounting_equals_counting_daily_states(spark):
    days = [(1, D(2023, 1, 1)), (1, D(2023, 1, 2)), (1, D(2023, 1, 5)), (2, D(2023, 1, 3)),
            (3, D(2023, 1, 1)), (3, D(2023, 1, 9)), (1, D(2023, 1, 2))]
    act = spark.createDataFrame(days, "user_id BIGINT, day DATE")
    daily = patterns.lifecycle_backfill(act, "user_id", "day", "2023-01-10", daily=True,
                                        labels=patterns.DAILY_LABELS,
                                        names=("day", "f", "l", "state"))
    want = sorted(map(tuple, daily.groupBy("day", "state").count().collect()))
    got = patterns.growth_accounting(act, "user_id", "day", "2023-01-01", "2023-01-10")
    assert sorted(map(tuple, got.collect())) == want


def test_grouping_summary_keeps_real_nulls_apart(spark):
    rows = [("a", None, 1), ("a", "t", 2), ("b", "t", 3)]
    df = spark.createDataFrame(rows, "player STRING, team STRING, pts INT")
    got = patterns.grouping_summary(df, {"pt": ["player", "team"], "team": ["team"]},
                                    [F.sum("pts").alias("pts")])
    rows = sorted(((r.grouping_set, r.player, r.team, r.pts) for r in got.collect()), key=repr)
    assert ("pt", "a", None, 1) in rows and ("team", None, None, 1) in rows
    assert ("team", None, "t", 5) in rows and len(rows) == 5


def test_top_per_group_ties_go_to_smallest_nulls_last(spark):
    rows = [("g", None, 5), ("g", "b", 5), ("g", "a", 5), ("g", "z", 1), ("h", None, 2)]
    df = spark.createDataFrame(rows, "grp STRING, name STRING, v BIGINT")
    got = {r.grp: (r.name, r.v) for r in patterns.top_per_group(df, "grp", "v", ["name"]).collect()}
    assert got == {"g": ("a", 5), "h": (None, 2)}


def test_best_rolling_window_short_windows_and_ties(spark):
    games = spark.createDataFrame(
        [(1, D(2020, 1, 1), 10, 20, 1), (2, D(2020, 1, 2), 20, 10, 0),
         (3, D(2020, 1, 2), 10, 30, None), (4, D(2020, 1, 3), 30, 10, 1)],
        "game_id BIGINT, game_date_est DATE, home_team_id BIGINT, visitor_team_id BIGINT, "
        "home_team_wins INT")
    tg = patterns.team_games(games)
    got = patterns.best_rolling_window(tg, "team_id", ["game_date_est", "game_id"],
                                       F.col("won").cast("int"), n=2)
    assert sorted(map(tuple, got.collect())) == [(10, 2)]


def test_longest_streak_strictly_over_ten_and_nulls_break(spark):
    rows = [(1, 1, 11), (1, 2, 12), (1, 3, None), (1, 4, 20), (1, 5, 30), (1, 6, 40),
            (1, 7, 10), (2, 1, 10), (2, 2, None)]
    df = spark.createDataFrame(rows, "player_id INT, g INT, points INT")
    got = dict(map(tuple, patterns.longest_streak(df, "player_id", ["g"],
                                                  F.col("points") > 10).collect()))
    assert got == {1: 3, 2: 0}


def _brute_streak(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def test_chunked_streak_and_rolling_equal_plain_windows(spark):
    import random
    rng = random.Random(3)
    rows = []
    for key in range(4):
        size = rng.choice([1, 7, 50])
        for i in range(rng.randint(1, 300)):
            pts = None if rng.random() < 0.05 else rng.randint(0, 25)
            rows.append((key, i, i // size, pts))
    df = spark.createDataFrame(rows, "k INT, i INT, c INT, pts INT")
    q = F.col("pts") > 10
    plain = dict(map(tuple, patterns.longest_streak(df, "k", ["i"], q).collect()))
    chunked = dict(map(tuple, patterns.longest_streak(df, "k", ["i"], q, chunk=F.col("c"))
                       .collect()))
    brute = {}
    for k in range(4):
        flags = [r[3] is not None and r[3] > 10 for r in sorted(x for x in rows if x[0] == k)]
        if flags:
            brute[k] = _brute_streak(flags)
    assert plain == brute == chunked
    v = F.coalesce(q, F.lit(False)).cast("int")
    for n in (1, 5, 90):
        a = sorted(map(tuple, patterns.best_rolling_window(df, "k", ["i"], v, n).collect()))
        b = sorted(map(tuple, patterns.best_rolling_window(df, "k", ["i"], v, n,
                                                          chunk=F.col("c")).collect()))
        assert a == b


def test_team_games_home_only(spark):
    games = spark.createDataFrame(
        [(1, D(2020, 1, 1), 10, 20, 0), (2, D(2020, 1, 2), 20, 10, None)],
        "game_id BIGINT, game_date_est DATE, home_team_id BIGINT, visitor_team_id BIGINT, "
        "home_team_wins INT")
    assert sorted((r.team_id, r.won) for r in patterns.team_games(games).collect()) == \
        [(10, False), (20, True)]
    assert [(r.team_id, r.won) for r in patterns.team_games(games, home_only=True).collect()] == \
        [(10, False)]
