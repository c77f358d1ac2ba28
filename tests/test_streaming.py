"""Streaming hits: parsing and rejects, sessions equal to batch, restart and late data."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.operators.sessions import sessionize
from tessera.plans import streams
from tessera.session import work_dir
from tessera.streaming import hits as sh

RAW = "msg_offset BIGINT, kafka_partition INT, ingest_time TIMESTAMP, value STRING"
T0 = dt.datetime(2023, 3, 1, 8, 0, 0)


def _msg(offset, seconds, host="h1", ip="10.0.0.1", fmt="%Y-%m-%dT%H:%M:%S.%fZ", **extra):
    t = T0 + dt.timedelta(seconds=seconds)
    text = t.strftime(fmt)
    if fmt.endswith(".%fZ"):
        text = text[:-4] + "Z"
    body = {"ip": ip, "event_time": text, "referrer": None, "host": host, "url": "/",
            "geodata": json.dumps({"country": "XX"})}
    body.update(extra)
    return (offset, 0, t, json.dumps(body))


def test_parse_routes_bad_messages_to_rejects(spark):
    # Made-up topic messages, some deliberately broken.
    rows = [_msg(0, 0), _msg(1, 1, fmt="%Y-%m-%dT%H:%M:%SZ"), _msg(2, 2, host=None),
            _msg(3, 3, extra_field="x"), (4, 0, T0, '{"ip": "1.2.3.4", "event_time": "2023-03'),
            _msg(5, 5, fmt="%m/%d/%Y %H:%M"), (6, 0, T0, "[1, 2]"), (7, 0, T0, None)]
    parsed = sh.parse_hits(spark.createDataFrame(rows, RAW))
    good = {r.msg_offset: r for r in sh.usable(parsed).collect()}
    bad = {r.msg_offset: r.reject_reason for r in sh.rejected(parsed).collect()}
    assert sorted(good) == [0, 1, 2, 3]
    assert good[1].event_time == T0 + dt.timedelta(seconds=1)
    assert good[2].host is None and good[0].geodata == '{"country": "XX"}'
    assert bad == {4: "bad_json", 5: "bad_event_time", 6: "bad_json", 7: "bad_json"}


def _write_topic(spark, folder, rows, name):
    """Add one Parquet file of messages to the topic folder."""
    table = pa.Table.from_pylist(
        [dict(zip(("msg_offset", "kafka_partition", "ingest_time", "value"), r)) for r in rows],
        schema=pa.schema([("msg_offset", pa.int64()), ("kafka_partition", pa.int32()),
                          ("ingest_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())]))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _batch_sessions(spark, rows):
    parsed = sh.usable(sh.parse_hits(spark.createDataFrame(rows, RAW)))
    s = sessionize(parsed, ["host", "ip"], "event_time", 300)
    return sorted(((r.session_start, r.host, r.ip, r.num_hits) for r in s.collect()), key=repr)


def _by_host_ip(stream):
    return sh.session_counts(stream, ("host", "ip"))


def test_sessions_survive_restart_without_loss_or_repeat(spark):
    root = tempfile.mkdtemp(prefix="tessera-topic-")
    topic = os.path.join(root, "hit_stream.parquet")
    os.makedirs(topic)
    first = [_msg(i, s) for i, s in enumerate([0, 100, 400, 701, 1000])]
    first += [_msg(10 + i, s, host=None, ip="10.0.0.2") for i, s in enumerate([0, 300, 601])]
    second = [_msg(20 + i, s) for i, s in enumerate([1200, 1300, 5000])]
    _write_topic(spark, topic, first, "a")
    base = work_dir(spark, "restart_test")
    streams.run_windowed(spark, root, "sessions", _by_host_ip, finish=False, base=base)
    _write_topic(spark, topic, second, "b")
    sink = streams.run_windowed(spark, root, "sessions", _by_host_ip, finish=True, base=base)
    got = spark.read.parquet(sink)
    rows = sorted(((r.session_start, r.host, r.ip, r.num_hits) for r in got.collect()), key=repr)
    assert rows == _batch_sessions(spark, first + second)
    ends = {(r.session_start, r.host): r.session_end for r in got.collect()}
    assert ends[(T0, None)] == T0 + dt.timedelta(seconds=300 + 300)


def test_late_hit_is_dropped_by_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="tessera-topic-")
    topic = os.path.join(root, "hit_stream.parquet")
    os.makedirs(topic)
    _write_topic(spark, topic, [_msg(0, 0), _msg(1, 3600)], "a")
    base = work_dir(spark, "late_test")
    streams.run_windowed(spark, root, "sessions", _by_host_ip, finish=False, base=base)
    # Far behind the watermark (3600 s - 15 s): its session would end long before it.
    _write_topic(spark, topic, [_msg(2, 10)], "b")
    sink = streams.run_windowed(spark, root, "sessions", _by_host_ip, finish=True, base=base)
    got = sorted((r.session_start, r.num_hits) for r in spark.read.parquet(sink).collect())
    assert got == [(T0, 1), (T0 + dt.timedelta(seconds=3600), 1)]


def test_tumbling_counts_per_host_and_window(spark):
    rows = [_msg(i, s, host=h) for i, (s, h) in enumerate(
        [(0, "a"), (299, "a"), (300, "a"), (10, None), (900, "b")])]
    parsed = sh.usable(sh.parse_hits(spark.createDataFrame(rows, RAW)))
    got = {(int((r.window_start - T0).total_seconds()), r.host): r.num_hits
           for r in sh.tumbling_counts(parsed).collect()}
    assert got == {(0, "a"): 2, (300, "a"): 1, (0, None): 1, (900, "b"): 1}


def test_a_failing_writer_raises(spark):
    topic = tempfile.mkdtemp(prefix="tessera-topic-")
    _write_topic(spark, topic, [_msg(0, 0)], "a")

    def write(df, batch_id):
        raise OSError("disk full")

    with pytest.raises(Exception, match="disk full"):
        sh.run_available(sh.file_topic(spark, topic), write, work_dir(spark, "failing"))


# Deliberately broken messages, made up for the test.
@pytest.mark.parametrize(("value", "reason"), [
    ('{"ip": "i", "event_time": "2023-03-01T08:15:07.1234567Z"}', None),
    ('{"ip": "i", "event_time": "2023-03-01T08:15:07.123456789Z"}', None),
    ('{"ip": "i", "event_time": "2023-03-01T08:15:07Z", "more": {"a": [1]}}', None),
    ("{'ip': 'i', 'event_time': '2023-03-01T08:15:07Z'}", "bad_json"),
    ('{"ip": "i", "event_time": "2023-03-01T08:15:07Z"} trailing', "bad_json"),
    ('{"ip": "i", "event_time": "2023-03-01T08:15:07Z"}, {"ip": "j"}', "bad_json"),
    ('{"ip": "i", "event_time": "2023-03-01T08:15', "bad_json"),
    ('[{"ip": "i"}]', "bad_json"), ("null", "bad_json"), ("", "bad_json"), (None, "bad_json"),
    ('{"ip": "i", "event_time": "03/01/2023 08:15"}', "bad_event_time"), ("{}", "bad_event_time"),
])
def test_only_whole_json_objects_with_a_time_are_hits(spark, value, reason):
    row = sh.parse_hits(spark.createDataFrame([(1, value)], "msg_offset LONG, value STRING")).first()
    assert row.reject_reason == reason
    assert reason or row.event_time.replace(microsecond=0) == dt.datetime(2023, 3, 1, 8, 15, 7)
