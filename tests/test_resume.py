"""Step loops: resuming an interrupted run, and re-running one period with changed input."""

from __future__ import annotations

import datetime as dt

from tessera.plans import actors, web
from tessera.session import work_dir
from tests.conftest import data_root


def _rows(df):
    return sorted((r.host, tuple(r.host_activity_datelist), r.date) for r in df.collect())


def test_host_datelist_resumes_from_last_written_day(spark, monkeypatch):
    root = data_root("sf0.001")
    path = work_dir(spark, "resume_test")
    all_days = web.days
    monkeypatch.setattr(web, "days", lambda a, b: all_days(a, b)[:20])
    web.host_activity_datelist(spark, root, path=path)
    monkeypatch.setattr(web, "days", all_days)
    resumed = web.host_activity_datelist(spark, root, path=path, resume=True)
    fresh = web.host_activity_datelist(spark, root)
    assert _rows(resumed) == _rows(fresh)


def _snapshots(spark, path):
    rows = spark.read.schema(actors.SNAPSHOT_DDL).parquet(path).collect()
    return {(r.actorid, r.current_year): (tuple(f.filmid for f in r.films), r.is_active)
            for r in rows}


def test_a_year_run_again_replaces_only_that_year(spark):
    path, films_path = work_dir(spark, "years"), work_dir(spark, "films")

    def load(*rows):
        films = spark.createDataFrame(rows, actors.SCHEMAS["actor_films"])
        actors.write_partitioned(films, films_path, "year")

    load(("P", "p", "One", 2000, 5, 7.5, "f1"), ("P", "p", "Two", 2001, 5, 5.0, "f2"))
    for year in (2000, 2001):
        actors.advance_year(spark, films_path, path, year)
    load(("Q", "q", "Late credit", 2001, 1, 9.0, "f3"))
    actors.advance_year(spark, films_path, path, 2001)
    assert _snapshots(spark, path) == {("p", 2000): (("f1",), True), ("p", 2001): (("f1",), False),
                                       ("q", 2001): (("f3",), True)}


def test_a_device_day_run_again_replaces_only_that_day(spark):
    path, staged = work_dir(spark, "device_days"), work_dir(spark, "staged_days")

    def load(*rows):
        web.write_partitioned(spark.createDataFrame(rows, web.UBD_DDL), staged, "day")

    first, second = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    load((1, "Opera", first), (1, "Opera", second))
    for day in ("2023-01-01", "2023-01-02"):
        web.load_user_device_day(spark, staged, path, day)
    load((2, "Lynx", second))
    web.load_user_device_day(spark, staged, path, "2023-01-02")
    rows = spark.read.schema(web.ACTIVITY_DDL).parquet(path).collect()
    assert {(r.user_id, r.date): r.device_activity_datelist for r in rows} == {
        (1, first): {"Opera": [first]}, (1, second): {"Opera": [first]},
        (2, second): {"Lynx": [second]}}


def test_reconciliation_notices_a_damaged_month(spark):
    root = data_root("sf0.001")
    path = work_dir(spark, "reduced")
    web.host_activity_reduced_monthly(spark, root, path=path)
    assert all(r.agree for r in web.reconcile_reduced_hits(spark, root, path=path).collect())
    none = spark.createDataFrame([], web.HOST_HITS_DDL)
    web.load_reduced_day(spark, none, path, "2023-02-10")
    got = {r.month.month: r.agree for r in web.reconcile_reduced_hits(spark, root, path).collect()}
    assert got == {1: True, 2: False, 3: True}
