"""Tiers, cumulative snapshots and type-2 history on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.classify import classify_tier
from tessera.operators import dimensions as dim

FILMS = "actor STRING, actorid STRING, film STRING, year INT, votes INT, rating FLOAT, filmid STRING"


def _films(spark):
    # Made-up credits: a late debut, a gap year, two films in one year, a null
    # rating, an exact repeat, and two actors sharing one name.
    rows = [
        ("Ann", "a1", "F1", 2000, 10, 8.5, "f1"),
        ("Ann", "a1", "F2", 2000, 20, 7.0, "f2"),
        ("Ann", "a1", "F2", 2000, 20, 7.0, "f2"),
        ("Ann", "a1", "F3", 2002, 5, None, "f3"),
        ("Ann", "a1", "F4", 2003, 7, 6.0, "f4"),
        ("Bob", "b1", "G1", 2001, 1, 8.0, "g1"),
        ("Bob", "b2", "H1", 2003, 3, 9.0, "h1"),
    ]
    return spark.createDataFrame(rows, FILMS)


def test_tier_bounds_are_strict(spark):
    df = spark.createDataFrame([(8.0,), (8.01,), (7.0,), (6.0,), (6.5,), (None,)], "v DOUBLE")
    got = [r[0] for r in df.select(classify_tier(F.col("v"))).collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]


def test_yearly_tiers_count_repeats_once(spark):
    t = {(r.actorid, r.year): r for r in dim.yearly_tiers(_films(spark)).collect()}
    assert t[("a1", 2000)].films == 2
    assert abs(t[("a1", 2000)].avg_rating - 7.75) < 1e-9
    assert t[("a1", 2000)].quality_class == "good"
    assert t[("a1", 2002)].avg_rating is None and t[("a1", 2002)].quality_class == "bad"
    assert t[("b1", 2001)].quality_class == "good"


def _as_rows(df):
    return sorted((r.actorid, r.current_year, r.actor, tuple(f.filmid for f in r.films),
                   r.quality_class, r.is_active) for r in df.collect())


def test_steps_from_empty_equal_backfill(spark):
    facts = _films(spark)
    prev = None
    for year in range(1999, 2005):
        prev = dim.cumulate_step(prev, facts, year)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
    back = dim.cumulate_backfill(facts, 1999, 2004).filter(F.col("current_year") == 2004)
    assert _as_rows(prev) == _as_rows(back)


def test_backfill_carries_idle_years(spark):
    snaps = {(r.actorid, r.current_year): r for r in
             dim.cumulate_backfill(_films(spark), 1999, 2004).collect()}
    assert ("a1", 1999) not in snaps
    idle = snaps[("a1", 2001)]
    assert not idle.is_active and idle.quality_class == "good"
    assert [f.filmid for f in idle.films] == ["f1", "f2"]
    assert [f.filmid for f in snaps[("a1", 2004)].films] == ["f1", "f2", "f3", "f4"]
    assert snaps[("b2", 2004)].actor == "Bob"


HIST = "actor STRING, current_year BIGINT, quality_class STRING"


def test_single_attribute_history_of_gaps_and_nulls(spark):
    # Made-up tiers: one unrated from the start, one idle for years, one seen once.
    rows = [("north", 1990, None), ("north", 1991, "average"), ("south", 1984, "star"),
            ("south", 1987, "star"), ("south", 1988, "bad"), ("west", 2001, "good")]
    got = dim.scd2_backfill(spark.createDataFrame(rows, HIST), ["quality_class"], key="actor")
    runs = {(r.actor, r.start_year): (r.end_year, r.quality_class) for r in got.collect()}
    assert runs == {("north", 1990): (1990, None), ("north", 1991): (1991, "average"),
                    ("south", 1984): (1984, "star"), ("south", 1987): (1987, "star"),
                    ("south", 1988): (1988, "bad"), ("west", 2001): (2001, "good")}


def test_history_returning_value_and_nulls(spark):
    rows = [("A", 1, "x"), ("A", 2, "y"), ("A", 3, "x"), ("A", 4, None), ("A", 5, None),
            ("A", 6, "x"), ("A", 8, "x")]
    got = dim.scd2_backfill(spark.createDataFrame(rows, HIST), ["quality_class"], key="actor")
    runs = sorted((r.start_year, r.end_year, r.quality_class) for r in got.collect())
    assert runs == [(1, 1, "x"), (2, 2, "y"), (3, 3, "x"), (4, 5, None), (6, 6, "x"),
                    (8, 8, "x")]


def test_history_step_equals_backfill(spark):
    snaps = dim.cumulate_backfill(_films(spark), 1999, 2006)
    snaps = spark.createDataFrame(snaps.collect(), snaps.schema)
    tracked = ["quality_class", "is_active"]
    hist = dim.scd2_backfill(snaps, tracked, as_of=2004, carry=["actor"])
    for year in (2005, 2006):
        hist = dim.scd2_step(hist, snaps.filter(F.col("current_year") == year), tracked, year,
                             carry=["actor"])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    want = dim.scd2_backfill(snaps, tracked, as_of=2006, carry=["actor"])
    cols = ["actorid", "start_year", "actor", "quality_class", "is_active", "end_year",
            "current_year"]
    assert sorted(map(tuple, hist.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_history_step_new_changed_and_missing_keys(spark):
    hist = spark.createDataFrame(
        [("k1", 2018, "n", "a", True, 2019, 2020), ("k1", 2020, "n", "b", True, 2020, 2020),
         ("k2", 2019, "m", "a", True, 2020, 2020), ("k3", 2015, "o", "a", True, 2020, 2020)],
        "actorid STRING, start_year INT, actor STRING, quality_class STRING, is_active BOOLEAN, "
        "end_year INT, current_year INT")
    snap = spark.createDataFrame(
        [("k1", "n", "b", True), ("k2", "m", "c", True), ("k4", "p", "a", True)],
        "actorid STRING, actor STRING, quality_class STRING, is_active BOOLEAN")
    got = dim.scd2_step(hist, snap, ["quality_class", "is_active"], 2021, carry=["actor"])
    rows = sorted((r.actorid, r.start_year, r.quality_class, r.end_year) for r in got.collect())
    assert rows == [("k1", 2018, "a", 2019), ("k1", 2020, "b", 2021), ("k2", 2019, "a", 2020),
                    ("k2", 2021, "c", 2021), ("k3", 2015, "a", 2020), ("k4", 2021, "a", 2021)]
    assert {r.current_year for r in got.collect()} == {2021}
