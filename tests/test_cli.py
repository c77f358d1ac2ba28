"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tessera.__main__ import main
from tessera.plans.catalog import JOBS
from tests.conftest import data_root


def test_list_prints_every_job(spark, capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(JOBS)
    assert any(line.startswith("traffic_by_channel: ") for line in out)


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="tessera-cli-") + "/result"
    assert main(["run", "traffic_by_channel", data_root("sf0.001"), out]) == 0
    got = {r.channel: r.events for r in spark.read.parquet(out).collect()}
    want = {r.channel: r.events
            for r in JOBS["traffic_by_channel"](spark, data_root("sf0.001")).collect()}
    assert got == want and sum(got.values()) > 0
