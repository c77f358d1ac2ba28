"""Readers and writers: CSV typing, declared tables, period overwrites and upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tessera.session import table_name, work_dir
from tessera.sources.tables import read_csv, read_partition
from tessera.sources.writers import (
    declare_table,
    overwrite_table,
    upsert_partition,
    write_snapshot,
)


def _csv(tmp: str) -> str:
    path = os.path.join(tmp, "t.csv")
    with open(path, "w") as f:
        f.write("id,name,score\n1,a,2.5\n2,,3\n")
    return path


def test_csv_strings_inferred_and_declared(spark):
    path = _csv(tempfile.mkdtemp(prefix="tessera-csv-"))
    assert dict(read_csv(spark, path).dtypes) == {"id": "string", "name": "string",
                                                 "score": "string"}
    assert dict(read_csv(spark, path, infer=True).dtypes)["score"] == "double"
    typed = read_csv(spark, path, schema="id BIGINT, name STRING, score DOUBLE")
    assert [tuple(r) for r in typed.collect()] == [(1, "a", 2.5), (2, None, 3.0)]


def test_period_overwrite_replaces_only_that_period(spark):
    path = work_dir(spark, "snapshot_test")
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "v INT, year INT")
    write_snapshot(df, path, "year")
    write_snapshot(spark.createDataFrame([(3, 2021)], "v INT, year INT"), path, "year")
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == [(1, 2020), (3, 2021)]
    one = read_partition(spark, path, "year", 2021, "v INT, year INT")
    assert [tuple(r) for r in one.collect()] == [(3, 2021)]


def test_upsert_replaces_keys_and_is_idempotent(spark):
    path = work_dir(spark, "upsert_test")
    m = dt.date(2023, 1, 1)
    first = spark.createDataFrame([("a", m, 1), ("b", m, 2)], "host STRING, month DATE, n INT")
    upsert_partition(first, path, ["host", "month"], "month", None)
    for _ in range(2):
        existing = read_partition(spark, path, "month", m, "host STRING, n INT, month DATE")
        update = spark.createDataFrame([("b", m, 5), ("c", m, 7)], "host STRING, month DATE, n INT")
        upsert_partition(update, path, ["host", "month"], "month", existing)
    got = sorted((r.host, r.n) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b", 5), ("c", 7)]


def test_declared_table_keeps_types_on_overwrite(spark):
    name = table_name("declared")
    declare_table(spark, name, "k STRING, v INT, p INT", work_dir(spark, "declared"),
                  partition_by=["p"])
    overwrite_table(spark.createDataFrame([(1, "x", 9)], "p BIGINT, k STRING, v BIGINT"), name)
    t = spark.table(name)
    assert dict(t.dtypes) == {"k": "string", "v": "int", "p": "int"}
    assert [tuple(r) for r in t.collect()] == [("x", 9, 1)]
    assert t.filter(F.col("p") == 1).count() == 1
