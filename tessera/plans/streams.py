"""Streaming jobs over the page-hit topic, run to completion on a bounded replay.

Each job reads the topic as a stream, checkpoints offsets and state, and
appends every micro-batch to its own sink partition. To close the sessions and
windows still open when the replay ends, a final end-of-input marker is fed
through the same checkpointed query; its watermark closes everything before it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classify import OWN_SITE_NAMES
from tessera.operators.patterns import grouping_summary
from tessera.session import table_name, work_dir
from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import (
    path_exists,
    read_partition_or_none,
    read_table,
    table_path,
)
from tessera.sources.writers import write_partitioned
from tessera.streaming import hits as sh

_log = logging.getLogger(__name__)
END_OF_INPUT = "9000-01-01 00:00:00"
SESSION_GAP_SECONDS = 300
# Hours of messages that arrive at the session stream together.
STEP_HOURS = 3
STOP_TIME = "2023-03-02 00:00:00"


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _hits_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return sh.usable(sh.parse_hits(sh.file_topic(spark, table_path(root, "hit_stream"),
                                                 max_files_per_trigger=max_files)))


def run_windowed(spark: SparkSession, root: str, name: str,
                 build: Callable[[DataFrame], DataFrame], finish: bool = True,
                 base: str | None = None) -> str:
    """Run a stateful hit query to the end of the available input; returns the sink path.

    With ``finish`` the input is declared complete afterwards, so every open
    session or window is emitted too. Re-running with the same ``base`` resumes
    from the checkpoint.
    """
    base = base or work_dir(spark, name)
    sink, markers, ckpt = f"{base}/sink", f"{base}/markers", f"{base}/checkpoint"
    _mkdirs(spark, sink)
    _mkdirs(spark, markers)
    stream = build(sh.with_end_of_input(_hits_stream(spark, root),
                                        sh.marker_stream(spark, markers)))
    writer = sh.batch_partition_writer(sink)
    sh.run_available(stream, writer, ckpt)
    if finish:
        sh.write_end_of_input(spark, markers, END_OF_INPUT)
        sh.run_available(stream, writer, ckpt)
    return sink


def parse_hit_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed hits from the raw topic; unusable messages go to a rejects partition.

    Rejects keep their offset, text and reason. Given the ``base`` folder of an
    earlier run, only new messages are read.
    """
    base = base or work_dir(spark, "parsed_hits")
    sink = f"{base}/parsed"
    _mkdirs(spark, sink)

    def write(df: DataFrame, batch_id: int) -> None:
        # One write parses each message once and parts hits from rejects.
        (df.withColumn("rejected", F.col("reject_reason").isNotNull())
         .write.mode("overwrite").partitionBy("rejected").parquet(f"{sink}/batch_id={batch_id}"))

    parsed = sh.parse_hits(sh.file_topic(spark, table_path(root, "hit_stream")))
    sh.run_available(parsed, write, f"{base}/checkpoint")
    parsed = spark.read.schema(f"{sh.PARSED_DDL}, value STRING, reject_reason STRING, "
                               "batch_id BIGINT, rejected BOOLEAN").parquet(sink)
    return parsed.filter(~F.col("rejected")).select("msg_offset", *sh.HIT_FIELDS)


def hit_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the hit messages carry with which type, since when, and if that was agreed.

    Logs a warning for every unexpected field or type.
    """
    found = sh.field_types(read_table(spark, root, "hit_stream"))
    path = work_dir(spark, "hit_schema")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    for row in found.filter(~F.col("is_expected")).toLocalIterator():
        _log.warning("unexpected hit field %s: %s in %d messages since offset %d", row["field"],
                     row["found_type"], row["messages"], row["first_offset"])
    return found


def _read_sink(spark: SparkSession, sink: str, ddl: str, cols: Sequence[str]) -> DataFrame:
    """The sink as a catalog table (one partition per micro-batch), read by name."""
    name = table_name("stream_sink")
    spark.sql(f"CREATE TABLE {name} ({ddl}, batch_id BIGINT) USING parquet "
              f"PARTITIONED BY (batch_id) LOCATION '{sink}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*cols)


def stream_ip_sessions(spark: SparkSession, root: str, base: str | None = None,
                       finish: bool = True) -> DataFrame:
    """Sessions per (host, ip) with a five-minute gap and a 15-second watermark.

    ``base`` and ``finish`` are those of ``run_windowed``: with ``finish`` off, a
    later run over the same folder continues where this one stopped.
    """
    sink = run_windowed(spark, root, "ip_sessions",
                        lambda s: sh.session_counts(s, ("host", "ip")), finish, base)
    return _read_sink(spark, sink, "session_start TIMESTAMP, host STRING, ip STRING, "
                      "session_end TIMESTAMP, num_hits BIGINT",
                      ["session_start", "host", "ip", "session_end", "num_hits"])


def stream_host_tumbling_counts(spark: SparkSession, root: str, base: str | None = None,
                                finish: bool = True) -> DataFrame:
    """Hits per host in five-minute tumbling windows; resumes like ``stream_ip_sessions``."""
    sink = run_windowed(spark, root, "host_windows",
                        lambda s: sh.tumbling_counts(s, ("host",)), finish, base)
    return _read_sink(spark, sink, "window_start TIMESTAMP, host STRING, num_hits BIGINT",
                      ["window_start", "host", "num_hits"])


def stream_host_referrer_tumbling_counts(spark: SparkSession, root: str, base: str | None = None,
                                         finish: bool = True) -> DataFrame:
    """Hits per host and referrer in five-minute windows; resumes like ``stream_ip_sessions``."""
    sink = run_windowed(spark, root, "host_referrer_windows",
                        lambda s: sh.tumbling_counts(s, ("host", "referrer")),
                        finish, base)
    return _read_sink(spark, sink,
                      "window_start TIMESTAMP, host STRING, referrer STRING, num_hits BIGINT",
                      ["window_start", "host", "referrer", "num_hits"])


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean hits per session overall, per host and per session start, read from the sink."""
    sessions = stream_ip_sessions(spark, root)
    out = grouping_summary(sessions, {"overall": [], "host": ["host"],
                                      "session_start": ["session_start"]},
                           [F.count(F.lit(1)).alias("sessions"),
                            F.avg("num_hits").cast("double").alias("avg_hits")])
    return out.select(F.col("grouping_set").alias("dimension"), "host", "session_start",
                      "sessions", "avg_hits")


def own_site_session_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean hits per session on the site's own hosts: all of them together, then per host.

    Answers how many hits a visit to the site holds and how its hosts compare,
    from the streamed (host, ip) sessions.
    """
    sessions = stream_ip_sessions(spark, root)
    own = None
    for name in OWN_SITE_NAMES:
        c = F.col("host").contains(name)
        own = c if own is None else (own | c)
    out = grouping_summary(sessions.filter(own), {"site": [], "host": ["host"]},
                           [F.count(F.lit(1)).alias("sessions"),
                            F.avg("num_hits").cast("double").alias("avg_hits")])
    return out.select(F.col("grouping_set").alias("scope"), "host", "sessions", "avg_hits")


def run_session_steps(spark: SparkSession, root: str, base: str, until: str | None = None,
                      hours: int = STEP_HOURS) -> str:
    """Stream the topic into (host, ip) sessions as it comes in, some hours at a time.

    Each step adds the messages of its hours to the stream's input and runs the stream
    until it has read them, in the folder ``base``. ``until`` stops before the
    messages from that time on. A later call over the same folder goes on from
    there: no message is read twice, and open sessions continue. Beside each
    batch's sessions, the watermark it ran with is kept. Returns ``base``.
    """
    raw = read_table(spark, root, "hit_stream")
    for folder in ("topic", "sessions", "batches"):
        _mkdirs(spark, f"{base}/{folder}")
    arrived = F.unix_seconds("ingest_time")
    first, last = raw.agg(F.min(arrived), F.max(arrived)).first()
    if first is None:
        return base
    # A step is named by its end, in seconds. An interrupted one is run to its end first.
    begin = _streamed_topic(spark, base).agg(F.max("step")).first()[0]
    if begin is not None:
        _run_step(spark, base, begin)
    begin = begin or first
    stop = last + 1
    if until is not None:
        stop = int(dt.datetime.fromisoformat(f"{until}+00:00").timestamp())
    size = 3600 * hours
    # The topic is read once here, not once a step. Bounds on the column itself reach the scan.
    step = F.least((F.floor(arrived / size) + 1) * size, F.lit(stop)).cast("long")
    waiting = work_dir(spark, "waiting_messages")
    write_partitioned(
        raw.filter((F.col("ingest_time") >= F.timestamp_seconds(F.lit(begin)))
                   & (F.col("ingest_time") < F.timestamp_seconds(F.lit(stop))))
        .withColumn("step", step), waiting, "step")
    while begin < stop:
        end = min((begin // size + 1) * size, stop)
        messages = read_partition_or_none(spark, waiting, "step", end,
                                          f"{SCHEMAS['hit_stream']}, step BIGINT")
        if messages is not None:
            messages.drop("step").write.mode("overwrite").parquet(f"{base}/topic/step={end}")
            _run_step(spark, base, end)
        begin = end
    return base


def _streamed_topic(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['hit_stream']}, step BIGINT").parquet(f"{base}/topic")


def _run_step(spark: SparkSession, base: str, step: int) -> None:
    """Run the stream over one step's messages.

    Every batch opens and commits the state of every partition, however little it
    holds, and there are two batches a step. So there are no more partitions than cores.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(partitions)}
    checkpoint = f"{base}/checkpoint"
    write_sessions = sh.batch_partition_writer(f"{base}/sessions")

    def write(df: DataFrame, batch_id: int) -> None:
        write_sessions(df, batch_id)
        watermark = sh.batch_watermark(spark, checkpoint, batch_id)
        (spark.createDataFrame([(step, watermark)], "step BIGINT, watermark_ms BIGINT")
         .write.mode("overwrite").parquet(f"{base}/batches/batch_id={batch_id}"))

    hits = sh.usable(sh.parse_hits(sh.file_topic(spark, f"{base}/topic")))
    sh.run_available(sh.session_counts(hits), write, checkpoint, settings=settings)


def _streamed_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages that ``run_session_steps`` read, parsed, with the watermark they met."""
    # A step's messages are read in its first batch; the next one only moves the watermark.
    met = (spark.read.schema("step BIGINT, watermark_ms BIGINT").parquet(f"{base}/batches")
           .groupBy("step").agg(F.timestamp_millis(F.min("watermark_ms")).alias("watermark")))
    return sh.parse_hits(_streamed_topic(spark, base), keep=["ingest_time", "step"]).join(met, "step", "left")


def dropped_hits(messages: DataFrame) -> DataFrame:
    """The hits that the session stream dropped as late.

    A hit alone is a session that ends after the gap. The stream drops it if that
    is at or before the batch's watermark, whatever else the batch holds.
    """
    alone_until = F.col("event_time") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    return (sh.usable(messages, keep=["ingest_time", "watermark"])
            .filter(alone_until <= F.col("watermark")))


def stream_late_hits(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Hits that the session stream drops because they arrive behind its watermark.

    The topic is streamed some hours at a time, so hits that come late, just after
    a step has moved the watermark on, miss their sessions as they would live. Hits
    counted in sessions and hits reported here make up all hits.
    """
    base = run_session_steps(spark, root, base or work_dir(spark, "late_hits"))
    late = dropped_hits(_streamed_messages(spark, base))
    return late.select(
        "msg_offset", "ingest_time", "event_time", "host", "ip", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1e6))
        .alias("seconds_behind"))


def open_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The sessions that a stopped stream still holds in its state."""
    if not path_exists(spark, f"{base}/checkpoint/state"):  # no message has come yet
        return spark.createDataFrame([], "host STRING, ip STRING, start TIMESTAMP, "
                                         "end TIMESTAMP, num_hits BIGINT")
    state = spark.read.format("statestore").load(f"{base}/checkpoint")
    return state.select("value.host", "value.ip", F.col("value.session_window.start").alias("start"),
                        F.col("value.session_window.end").alias("end"),
                        F.col("value.count").alias("num_hits"))


def stream_stop_audit(spark: SparkSession, root: str, base: str | None = None,
                      until: str = STOP_TIME) -> DataFrame:
    """Where every message went when the session stream stopped, per hour of arrival.

    A message is rejected, dropped as late, in a closed session or in one still
    open. The open sessions are saved as ``<base>/open_sessions``. Streaming on in the
    same folder ``base`` resumes them.
    """
    base = run_session_steps(spark, root, base or work_dir(spark, "stop_audit"), until)
    open_sessions(spark, base).write.mode("overwrite").parquet(f"{base}/open_sessions")
    still_open = spark.read.parquet(f"{base}/open_sessions").select(
        F.col("host").alias("_host"), F.col("ip").alias("_ip"), "start", "end")
    messages = _streamed_messages(spark, base)
    late = dropped_hits(messages).select("msg_offset", F.lit(True).alias("is_dropped"))
    placed = (messages.join(late, "msg_offset", "left")
              .join(still_open, [F.col("host").eqNullSafe(F.col("_host")),
                                 F.col("ip").eqNullSafe(F.col("_ip")),
                                 F.col("event_time") >= F.col("start"),
                                 F.col("event_time") < F.col("end")], "left"))
    rejected, dropped = F.col("reject_reason").isNotNull(), F.col("is_dropped").isNotNull()
    counted = ~rejected & ~dropped
    return (placed.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("ingest_time") / 3600) * 3600)
                           .alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(rejected).alias("rejected"),
                 F.count_if(dropped).alias("dropped"),
                 F.count_if(counted & F.col("start").isNull()).alias("closed_hits"),
                 F.count_if(counted & F.col("start").isNotNull()).alias("open_hits")))


# Jobs of this module, by name.
JOBS = (
    "parse_hit_stream",
    "hit_schema_changes",
    "stream_ip_sessions",
    "stream_host_tumbling_counts",
    "stream_host_referrer_tumbling_counts",
    "session_stats",
    "own_site_session_comparison",
    "stream_late_hits",
    "stream_stop_audit",
)
