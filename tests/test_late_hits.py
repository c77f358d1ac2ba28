"""What the session stream drops, closes and keeps open, on a made-up topic of three hours."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import streams
from tests.test_streaming import RAW, _msg

HOUR = 3600


def arriving(offset, seconds, after=0, **fields):
    """A hit that comes in ``after`` seconds late; times count from 08:00."""
    number, partition, at, text = _msg(offset, seconds, **fields)
    return number, partition, at + dt.timedelta(seconds=after), text


# The stream reads an hour at a time, so the hits of 09:xx meet a watermark of 08:59:35.
TOPIC = [
    arriving(0, 10), arriving(1, 200), arriving(2, HOUR - 10), arriving(3, HOUR + 60),
    arriving(4, HOUR - 900, after=1000),            # alone and late: dropped
    arriving(5, HOUR - 1200, after=1500, ip="a"),   # two late ones, one after the other
    arriving(6, HOUR - 1000, after=1300, ip="a"),
    arriving(7, HOUR - 400, after=600, ip="b"),     # dropped too, though the next hit is not
    arriving(8, HOUR - 150, after=400, ip="b"),
    arriving(9, HOUR - 900, after=1000, host=None, ip=None),
    arriving(10, 2 * HOUR + 5), arriving(11, 2 * HOUR + 5), arriving(12, 2 * HOUR + 100, ip="c"),
    (13, 0, dt.datetime(2023, 3, 1, 9, 30), "{"),
    arriving(14, 3 * HOUR - 20), arriving(15, 3 * HOUR + 30),
]
DROPPED = {4, 5, 6, 7, 9}


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("topic"))
    spark.createDataFrame(TOPIC, RAW).repartition(2).write.parquet(f"{root}/hit_stream.parquet")
    return root


def test_counted_and_reported_hits_are_all_hits(spark, topic, tmp_path):
    base = streams.run_session_steps(spark, topic, str(tmp_path), hours=1)
    late = {r["msg_offset"]: r for r in streams.stream_late_hits(spark, topic, base).collect()}
    assert set(late) == DROPPED
    assert late[4]["watermark"] == dt.datetime(2023, 3, 1, 8, 59, 35)
    assert late[4]["seconds_behind"] == 875
    closed = spark.read.parquet(f"{base}/sessions").agg(F.sum("num_hits")).first()[0]
    still_open = streams.open_sessions(spark, base).agg(F.sum("num_hits")).first()[0]
    assert closed + still_open + len(late) == len(TOPIC) - 1


def test_audit_accounts_for_every_message_and_the_stream_resumes(spark, topic, tmp_path):
    base = streams.run_session_steps(spark, topic, str(tmp_path), "2023-03-01 10:50:00", hours=1)
    audit = {r["ingest_hour"].hour: tuple(r)[1:] for r in streams.stream_stop_audit(
        spark, topic, base, "2023-03-01 10:50:00").collect()}
    # messages, rejected, dropped, in closed sessions, in open sessions
    assert audit == {8: (3, 0, 0, 3, 0), 9: (8, 1, 5, 2, 0), 10: (3, 0, 0, 0, 3)}
    kept = spark.read.parquet(f"{base}/open_sessions").collect()
    assert {(r["ip"], r["num_hits"]) for r in kept} == {("10.0.0.1", 2), ("c", 1)}
    streams.run_session_steps(spark, topic, base, hours=1)
    sessions = spark.read.parquet(f"{base}/sessions").select("num_hits").unionByName(
        streams.open_sessions(spark, base).select("num_hits"))
    assert sessions.agg(F.sum("num_hits")).first()[0] == len(TOPIC) - 1 - len(DROPPED)


def test_the_state_has_no_more_partitions_than_there_are_cores(spark, topic, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        streams.run_session_steps(spark, topic, str(tmp_path), hours=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) <= spark.sparkContext.defaultParallelism


def test_an_empty_topic(spark, tmp_path):
    spark.createDataFrame([], RAW).write.parquet(f"{tmp_path}/hit_stream.parquet")
    assert streams.stream_late_hits(spark, str(tmp_path), f"{tmp_path}/a").count() == 0
    assert streams.stream_stop_audit(spark, str(tmp_path), f"{tmp_path}/b").count() == 0
