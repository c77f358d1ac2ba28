"""CSV loading with broken records, table reconciliation and visitors of any range of days."""

from __future__ import annotations

import datetime as dt
import os

from tessera.operators import facts, reconcile
from tessera.plans.loads import compare_hit_tables
from tessera.sources.csv_load import load_csv, write_csv
from tessera.sources.schemas import SCHEMAS

SCHEMA = "name STRING, n INT, ok BOOLEAN, note STRING"
# Texts that are easily damaged on the way through a file.
NOTES = ["", " ", " lead", "trail ", 'a "quoted" word', '"', '""', "a,b", "back\\slash", "\\", '\\"',
         "two\nlines", "dos\r\nlines", "\r", "\n", "tab\t", "É漢字🙂", "null", "n/a", "#x", "'", None]


def test_csv_gives_back_every_intact_record(spark, tmp_path):
    rows = [(f"r{i}", i if i % 3 else None, None if i % 4 == 0 else i % 2 == 0, note)
            for i, note in enumerate(NOTES * 2)]
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/files")
    # Made-up broken records: a word for a number, too few and too many values.
    broken = ["x,many,true,", "y,1", "z,1,true,a,b", 'w,1,maybe,"two\nlines"']
    with open(f"{tmp_path}/files/broken.csv", "w") as file:
        file.write("name,n,ok,note\n" + "\n".join(broken) + "\n")
    loaded = load_csv(spark, f"{tmp_path}/files", SCHEMA, f"{tmp_path}/table", f"{tmp_path}/bad")
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, rows))
    bad = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert sorted(r["record"].strip() for r in bad) == sorted(broken)
    assert {os.path.basename(r["source_file"]) for r in bad} == {"broken.csv"}


def hit(user, host="h", referrer=None, time="2023-01-05 10:00:00.000000"):
    return (user, 1, referrer, host, "/", time)


def test_comparison_names_the_rows_that_differ(spark, tmp_path):
    same = [hit(i, host=f"h{i % 5}", time=f"2023-0{1 + i % 3}-05 10:00:00") for i in range(60)]
    lost, null_host = hit(7, referrer=""), hit(8, host=None, time="no time")
    source = [*same, lost, lost, null_host, hit(9, "É")]
    copy = [*same, lost, hit(7), hit(9, "é"), null_host]
    tables = [spark.createDataFrame(rows, SCHEMAS["web_events"]) for rows in (source, copy)]
    found = compare_hit_tables(*tables, str(tmp_path / "a")).collect()
    assert {tuple(r) for r in found} == {(*lost, 2, 1), (*hit(7), 0, 1), (*hit(9, "É"), 1, 0),
                                         (*hit(9, "é"), 0, 1)}
    days = spark.read.parquet(f"{tmp_path}/a/by_day")
    assert {r["host"] for r in days.filter("NOT agree").collect()} == {"h", "É", "é"}
    months = {r["month"]: r["agree"] for r in spark.read.parquet(f"{tmp_path}/a/by_month").collect()}
    assert months == {dt.date(2023, 1, 1): False, dt.date(2023, 2, 1): True,
                      dt.date(2023, 3, 1): True, None: True}
    assert compare_hit_tables(tables[0], tables[0], str(tmp_path / "b")).count() == 0


def test_checksums_tell_nulls_and_columns_apart(spark):
    def sums(*rows):
        df = spark.createDataFrame(rows, "a STRING, b STRING")
        return tuple(reconcile.checksums(df, ["a", "b"], []).first())

    assert sums(("x", None)) != sums((None, "x"))
    assert sums(("x", "y"), ("z", None)) == sums(("z", None), ("x", "y"))


def test_visitors_of_any_range_come_from_stored_days(spark):
    visits = [("h", u, dt.date(2023, 1, d)) for u, d in
              [(1, 1), (1, 3), (2, 3), (1, 8), (3, 9), (2, 12)]] + [("g", 1, dt.date(2023, 1, 12))]
    stored = spark.createDataFrame(visits, "host STRING, user_id BIGINT, day DATE")

    def between(first, last):
        return {r["host"]: r["visitors"] for r in facts.visitors_between(
            stored, f"2023-01-{first:02}", f"2023-01-{last:02}").collect()}

    assert between(1, 3) == {"h": 2} and between(8, 12) == {"h": 3, "g": 1}
    rolling = facts.rolling_visitors(stored, [1, 3, 7]).collect()
    assert len(rolling) == 13
    for r in rolling:
        for span in (1, 3, 7):
            first = max(1, r["day"].day - span + 1)
            expected = len({u for h, u, d in visits if h == r["host"] and first <= d.day <= r["day"].day})
            assert r[f"visitors_{span}d"] == expected


def test_rows_are_dealt_out_before_they_are_counted(spark):
    source = spark.createDataFrame([("h", 1), ("h", 1), ("h", None)], "host STRING, n INT")
    copy = spark.createDataFrame([("h", 1), ("h", None)], "host STRING, n INT")
    agreed = spark.createDataFrame([("h", False)], "host STRING, agree BOOLEAN")
    found = reconcile.row_differences(source, copy, ["host", "n"], ["host"], agreed)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan[plan.rindex("HashAggregate"):], plan
    assert [tuple(row) for row in found.collect()] == [("h", 1, 2, 1)]
