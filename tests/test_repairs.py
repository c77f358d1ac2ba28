"""Repairs of past periods and tables of base rows and changes, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import facts, repairs
from tessera.operators.dimensions import cumulate_backfill, scd2_backfill
from tessera.plans import web
from tessera.plans.repairs import activity_snapshots, add_late_films, correct_activity_day
from tessera.plans.repairs import tier_history
from tessera.sources.changes import compact, read_current, write_base, write_changes
from tessera.sources.schemas import SCHEMAS
from tessera.sources.writers import write_partitioned

UBD = "user_id BIGINT, browser_type STRING, day DATE"
LAST = "2023-01-06"


def day(n):
    return dt.date(2023, 1, n)


def state(df):
    return {(r["user_id"], r["date"].day): {b: [d.day for d in days] for b, days in
                                            r["device_activity_datelist"].items()}
            for r in df.collect()}


@pytest.fixture
def activity(spark, tmp_path):
    """User 1 comes often, 2 only on the day that is wrong, 3 on later days."""
    rows = [(1, "a", day(1)), (1, "a", day(3)), (1, "b", day(5)), (2, "a", day(3)),
            (3, "b", day(5)), (4, "a", day(2))]
    active = spark.createDataFrame(rows, UBD)
    staged, path = f"{tmp_path}/staged", f"{tmp_path}/snapshots"
    write_partitioned(active, staged, "day")
    write_base(repairs.activity_map_snapshots(active, "2023-01-01", LAST), path, "date")
    return staged, path


def rebuilt(spark, staged):
    active = spark.read.schema(UBD).parquet(staged)
    return state(repairs.activity_map_snapshots(active, "2023-01-01", LAST))


def test_all_snapshots_at_once_equal_the_daily_steps(spark, activity):
    staged, path = activity
    active, step = spark.read.schema(UBD).parquet(staged), None
    for n in range(1, 7):
        step = facts.activity_map_step(step, active.filter(F.col("day") == day(n)),
                                       day(n).isoformat())
        expected = {k: v for k, v in rebuilt(spark, staged).items() if k[1] == n}
        assert state(step) == expected


@pytest.mark.parametrize("correct", [
    [(3, "b"), (3, "a"), (1, "b"), (1, "b")],  # new, moved and repeated activity
    [(1, "a"), (2, "a")],                      # nothing was wrong
    [],                                        # nobody came
])
def test_a_corrected_day_repairs_every_later_snapshot(spark, activity, correct):
    staged, path = activity
    before = rebuilt(spark, staged)
    true_day = spark.createDataFrame([(*r, day(3)) for r in correct], UBD)
    changed = state(correct_activity_day(spark, staged, path, "2023-01-03", true_day, 1, LAST))
    after = rebuilt(spark, staged)
    assert state(activity_snapshots(spark, path)) == after
    assert changed == {k: v for k, v in after.items() if before.get(k) != v}
    again = correct_activity_day(spark, staged, path, "2023-01-03", true_day, 2, LAST)
    assert again.count() == 0


def test_compaction_keeps_the_rows(spark, tmp_path):
    path, columns = f"{tmp_path}/t", "k INT, v STRING, p STRING"
    def of(rows, schema=columns):
        return spark.createDataFrame(rows, schema)

    write_base(of([(1, "a", "x"), (1, "b", "x"), (2, "c", "x"), (1, "d", "y")]), path, "p")
    write_changes(of([(1, "e", "x")]), path, "p", 1)
    write_changes(of([(2, None, "x", True), (3, "f", "x", False)], f"{columns}, deleted BOOLEAN"),
                  path, "p", 2)

    def rows(**options):
        return sorted(tuple(r) for r in
                      read_current(spark, path, columns, ["k"], "p", **options).collect())

    expected = [(1, "d", "y"), (1, "e", "x"), (3, "f", "x")]
    assert rows() == expected
    assert rows(before=2) == [(1, "d", "y"), (1, "e", "x"), (2, "c", "x")]
    compact(spark, path, columns, ["k"], "p", "x")
    assert rows() == expected == rows(before=1)
    with pytest.raises(ValueError):
        write_changes(of([(1, "e", "x")]), path, "p", 0)


def test_late_films_split_join_and_start_runs(spark, tmp_path):
    def films(*rows):
        return spark.createDataFrame(
            [(actor.upper(), actor, f"f{n}", year, 10, rating, f"{actor}{year}{n}")
             for n, (actor, year, rating) in enumerate(rows)], SCHEMAS["actor_films"])

    in_time = films(("a", 1990, 9.0), ("a", 1992, 9.0), ("b", 1990, 5.0), ("c", 1995, 7.5),
                    ("d", 1991, 9.0))
    late = films(("a", 1991, 9.0), ("b", 1994, 8.5), ("c", 1991, 6.5), ("d", 1991, 1.0),
                 ("e", 1993, None), ("e", 2001, 1.0))
    everything = in_time.unionByName(late)

    def history(rows):
        return scd2_backfill(cumulate_backfill(rows, 1970, 2000), ["quality_class", "is_active"],
                             as_of=2000, carry=["actor"])

    path = f"{tmp_path}/history"
    write_base(history(in_time), path, "current_year")
    columns = ["actorid", "start_year", "end_year", "actor", "quality_class", "is_active"]

    def rows(df):
        return sorted(tuple(r) for r in df.select(*columns).collect())

    repaired = add_late_films(spark, path, everything, late, 1, as_of=2000)
    assert rows(repaired) == rows(history(everything)) == rows(tier_history(spark, path))
    assert ("a", 1990, 1992, "A", "star", True) in rows(repaired)
    changed = {(r["actorid"], r["start_year"]) for r in repaired.filter("is_changed").collect()}
    assert ("a", 1990) in changed and ("a", 1993) not in changed
    again = add_late_films(spark, path, everything, late, 2, as_of=2000)
    assert again.filter("is_changed").count() == 0 and rows(again) == rows(repaired)


def test_a_day_writes_only_its_own_hosts(spark, tmp_path):
    path = f"{tmp_path}/reduced"

    def load(n, *hits):
        rows = [(host, user, day(n)) for host, user in hits]
        web.upsert_reduced_day(spark, spark.createDataFrame(rows, web.HOST_HITS_DDL), path,
                               day(n).isoformat())

    def state():
        return {r["host"]: (r["hit_array"][:4], r["unique_visitors_array"][:4])
                for r in web.reduced_fact_by_changes(spark, path).collect()}

    load(1, ("a", 1), ("a", 1), ("b", 2), (None, 3))
    load(2, ("b", 2), ("b", 3))
    load(4, ("c", None))
    written = spark.read.parquet(path).groupBy("change").count().collect()
    assert {r["change"]: r["count"] for r in written} == {1: 2, 2: 1, 3: 1}
    load(1, ("a", 1))  # the first day again, without b
    expected = {"a": ([1, 0, 0, 0], [1, 0, 0, 0]), "b": ([0, 2, 0, 0], [0, 2, 0, 0]),
                "c": ([0, 0, 0, 1], [0, 0, 0, 0])}
    assert state() == expected
    web.compact_reduced_month(spark, path, "2023-01-01")
    assert state() == expected
    load(3, ("c", 5))
    assert state() == expected | {"c": ([0, 0, 1, 1], [0, 0, 1, 0])}


def test_rows_of_many_periods_are_written_by_their_own_tasks(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(8, numPartitions=4).select(
        "id", F.explode(F.array(F.lit(1), F.lit(2))).alias("period"))
    write_base(rows, f"{tmp_path}/t", "period", periods_at_once=2)
    files = list((tmp_path / "t/period=1/change=0").glob("*.parquet"))
    assert len(files) == 4
    assert spark.read.parquet(f"{tmp_path}/t").count() == 16
    assert spark.conf.get(setting) == before
