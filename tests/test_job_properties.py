"""Jobs whose result is not fixed row for row: checked against their stated properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.times import utc_date
from tessera.operators import star
from tessera.plans.catalog import JOBS
from tessera.sources.tables import read_table
from tests.compare import duckdb_rows
from tests.conftest import data_root


def test_approximate_visitors_within_five_percent(spark, sf001):
    got = {(r.host, r.month): (r.est_visitors, r.hits)
           for r in JOBS["host_monthly_visitors_approx"](spark, sf001).collect()}
    exact = duckdb_rows(sf001, """
        WITH h AS (SELECT host, user_id, CAST(date_trunc('month', CAST(coalesce(
            try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
            try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE)) AS DATE) AS month
          FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL)
        SELECT host, month, count(DISTINCT user_id), count(*) FROM h
        WHERE month IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for host, month, distinct, hits in exact:
        est, n = got[(host, month)]
        assert n == hits
        assert abs(est - distinct) <= 0.05 * distinct


def test_dedup_returns_one_input_row_per_key(spark, sf001):
    out = JOBS["game_details_dedup"](spark, sf001)
    raw = read_table(spark, sf001, "game_details")
    keys = ["game_id", "team_id", "player_id"]
    assert out.count() == raw.select(*keys).distinct().count()
    assert out.select(*keys).distinct().count() == out.count()
    same = None
    for c in out.columns:
        eq = F.col(f"o.{c}").eqNullSafe(F.col(f"r.{c}"))
        same = eq if same is None else (same & eq)
    assert out.alias("o").join(raw.alias("r"), same, "left_anti").count() == 0


def test_layout_report_counts_every_row(spark, sf001):
    report = {r.layout: r for r in JOBS["layout_size_report"](spark, sf001).collect()}
    joined = JOBS["match_player_medals_join"](spark, sf001).count()
    assert set(report) == {"unsorted", "sorted_player", "sorted_player_match"}
    assert all(r.rows == joined and r.files >= 1 and r.total_bytes > 0 for r in report.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_combined_layout_lets_every_filter_skip_files(spark, scale):
    root = data_root(scale)
    report = {(r.layout, r.filter_column): r for r in
              JOBS["match_filter_layouts"](spark, root).collect()}
    columns = {"completion_date", "player_gamertag", "playlist_id", "mapid"}
    assert set(report) == {(layout, c) for layout in ("unsorted", "playlist_map", "combined")
                           for c in columns}
    joined = JOBS["match_player_medals_join"](spark, root)
    for column in columns:
        value = utc_date(F.col(column)) if column == "completion_date" else F.col(column)
        distinct = joined.select(value.alias("v")).dropna().distinct().count()
        rows = [report[layout, column] for layout in ("unsorted", "playlist_map", "combined")]
        assert all(r.filter_values == distinct and r.bytes > 0 for r in rows)
        assert all(1 <= r.avg_files_read <= r.files for r in rows)
        assert rows[2].avg_files_read < 0.8 * rows[0].avg_files_read


def test_filters_read_the_files_whose_range_holds_the_value(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"v{i % 10}") for i in range(40)] + [(40, None)],
                                 "n INT, v STRING")
    name = f"layout_{tmp_path.name}"
    (rows.repartitionByRange(4, "n").sortWithinPartitions("n")
     .write.option("path", str(tmp_path / "t")).saveAsTable(name))
    by_column = {r.filter_column: r for r in star.filter_cost(
        spark, {"x": name}, {"n": F.lpad(F.col("n"), 3, "0"), "v": F.col("v")}).collect()}
    assert (by_column["n"].filter_values, by_column["n"].avg_files_read) == (41, 1.0)
    assert by_column["v"].filter_values == 10 and by_column["v"].avg_files_read > 3
