"""Each job with expected SQL equals that independent DuckDB formulation.

Run on the sf0.01 tables and on the small odd-rows copy (nulls, repeated rows
and repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from tessera.plans.catalog import JOBS
from tessera.plans.expected_sql import EXPECTED_SQL
from tests.compare import diff, duckdb_rows, rows_of, same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    got = rows_of(JOBS[name](spark, sf001).collect())
    want = duckdb_rows(sf001, EXPECTED_SQL[name])
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql_on_odd_rows(spark, name):
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    got = rows_of(JOBS[name](spark, root).collect())
    want = duckdb_rows(root, EXPECTED_SQL[name])
    assert same_rows(got, want), diff(got, want)
