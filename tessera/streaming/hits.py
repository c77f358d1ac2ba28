"""Streaming page hits: source, parsing, sessions and tumbling windows.

Every stateful query keeps its offsets and state in a checkpoint folder and
writes each micro-batch to its own sink partition keyed by batch id, so a
restarted query neither loses nor repeats output. Errors propagate.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import parse_iso_utc
from tessera.sources.schemas import SCHEMAS

HIT_FIELDS = ("ip", "event_time", "referrer", "host", "url", "geodata")
_JSON_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{f}: STRING' for f in HIT_FIELDS)}>>"
# End-of-input rows carry this flag; they only advance event time and never reach a sink.
EOI = "_end_of_input"
PARSED_DDL = ("msg_offset BIGINT, ip STRING, event_time TIMESTAMP, referrer STRING, "
              "host STRING, url STRING, geodata STRING")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_topic(spark: SparkSession, path: str, schema: str = SCHEMAS["hit_stream"],
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or one file) of topic messages as a stream, in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic from the latest offsets, as (msg_offset, kafka_partition, ingest_time, value).

    Needs the Spark Kafka connector on the classpath; security settings go in
    ``options`` as ``kafka.*`` keys (for example SASL_SSL with PLAIN).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("kafka_partition"),
                      F.col("timestamp").alias("ingest_time"),
                      F.col("value").cast("string").alias("value"))


def parse_hits(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse JSON messages; adds ``reject_reason`` (null for a usable hit).

    A message is usable when it is exactly one JSON object and its event_time reads as
    ISO UTC time with a literal Z. Missing fields are null, extra ones ignored,
    and geodata stays as text. ``keep`` names message columns to carry along.
    """
    # Inside brackets, text behind an object and a second object show up as well.
    array = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), _JSON_SCHEMA,
                        {"allowSingleQuotes": "false"})
    one = F.when(F.size(array) == 1, F.get(array, F.lit(0)))
    parsed = raw.select("msg_offset", *keep, "value", one.alias("_j"))
    ts = parse_iso_utc(F.col("_j.event_time"))
    reason = (F.when(F.col("_j").isNull(), F.lit("bad_json"))
              .when(ts.isNull(), F.lit("bad_event_time")))
    return parsed.select("msg_offset", *keep,
                         *[(ts if f == "event_time" else F.col(f"_j.{f}")).alias(f)
                           for f in HIT_FIELDS],
                         "value", reason.alias("reject_reason"))


# Spark's names of JSON value types, and those used in reports.
_VALUE_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array",
                "VOID": "null"}


def field_types(raw: DataFrame, declared: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """One row per top-level field and value type found in the JSON messages.

    Declared fields are text or null; one that a message lacks counts as ``missing``.
    Messages that are not one JSON object are ignored.
    """
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "ARRAY<MAP<STRING, VARIANT>>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    messages = (raw.select("msg_offset", objects.alias("_objects"))
                .filter(F.size("_objects") == 1)
                .select("msg_offset", F.get("_objects", F.lit(0)).alias("_object"))
                .filter(F.col("_object").isNotNull()))
    names = F.array_distinct(F.map_keys("_object"))
    spark_type = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    found_type = F.when(F.col("value").isNull(), "missing")
    for name, reported in _VALUE_TYPES.items():
        found_type = found_type.when(spark_type == name, reported)
    fields = F.explode(F.array_union(names, F.array(*[F.lit(f) for f in declared])))
    return (messages.select("msg_offset", "_object", fields.alias("field"))
            .select("msg_offset", "field",
                    F.try_element_at("_object", F.col("field")).alias("value"))
            .select("msg_offset", "field", found_type.otherwise("number").alias("found_type"))
            .groupBy("field", "found_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"))
            .withColumn("is_expected", F.col("field").isin(*declared)
                        & F.col("found_type").isin("string", "null")))


def usable(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()) \
        .select("msg_offset", *keep, *HIT_FIELDS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()) \
        .select("msg_offset", "value", "reject_reason")


def with_end_of_input(hits: DataFrame, markers: DataFrame | None) -> DataFrame:
    """Tag real hits and, if given, union a stream of end-of-input markers."""
    tagged = hits.withColumn(EOI, F.lit(False))
    if markers is None:
        return tagged
    return tagged.unionByName(markers.withColumn(EOI, F.lit(True)), allowMissingColumns=True)


def session_counts(hits: DataFrame, keys: Sequence[str] = ("host", "ip"),
                   gap: str = "5 minutes", delay: str = "15 seconds") -> DataFrame:
    """Sessions per key with event-time watermark; closed sessions are final (append mode).

    Hits at most ``gap`` apart share a session. session_end is the last hit plus
    the gap. Null keys are values of their own.
    """
    extra = [EOI] if EOI in hits.columns else []
    grouped = (hits.withWatermark("event_time", delay)
               .groupBy(F.session_window("event_time", gap).alias("w"), *keys, *extra)
               .agg(F.count(F.lit(1)).alias("num_hits")))
    return grouped.select(F.col("w.start").alias("session_start"), *keys,
                          F.col("w.end").alias("session_end"), "num_hits", *extra)


def tumbling_counts(hits: DataFrame, keys: Sequence[str] = ("host",), size: str = "5 minutes",
                    delay: str = "15 seconds") -> DataFrame:
    """Hits per key in tumbling windows aligned to the epoch; windows close at the watermark."""
    extra = [EOI] if EOI in hits.columns else []
    grouped = (hits.withWatermark("event_time", delay)
               .groupBy(F.window("event_time", size).alias("w"), *keys, *extra)
               .agg(F.count(F.lit(1)).alias("num_hits")))
    return grouped.select(F.col("w.start").alias("window_start"), *keys, "num_hits", *extra)


def batch_partition_writer(sink: str, drop_markers: bool = True):
    """A ``foreachBatch`` function writing each batch to ``sink/batch_id=<id>``.

    Re-running a batch after a failure overwrites that batch's folder, so the
    sink holds each batch exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if drop_markers and EOI in df.columns:
            df = df.filter(~F.col(EOI)).drop(EOI)
        df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str]):
    """A ``foreachBatch`` function appending each batch to a database table with its batch id.

    Delivery is at least once; readers de-duplicate on ``batch_id``. Needs the
    database's JDBC driver on the classpath.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if EOI in df.columns:
            df = df.filter(~F.col(EOI)).drop(EOI)
        df.withColumn("batch_id", F.lit(batch_id)).write.jdbc(url, table, "append", properties)
    return write


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold inside the block only; a stream started there keeps them."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append",
                  settings: dict[str, str] | None = None):
    """Process everything available now through ``writer`` and stop; errors propagate.

    ``settings`` are session settings for this stream alone.
    """
    with _settings(stream.sparkSession, settings or {}):
        q = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(writer)
             .trigger(availableNow=True)
             .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The watermark, in milliseconds, with which a micro-batch runs.

    The checkpoint notes it before the batch starts, so it can be read from within.
    """
    noted = spark.read.text(f"{checkpoint}/offsets/{batch_id}").select(
        F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("ms"))
    return noted.filter(F.col("ms").isNotNull()).first()["ms"]


def write_end_of_input(spark: SparkSession, marker_dir: str, after: Column | str,
                       schema_ddl: str = PARSED_DDL) -> None:
    """Drop one end-of-input marker a day after ``after`` into the marker folder.

    Read as part of the stream, it moves the watermark past every open session
    or window, so the next run emits them all. Nothing may follow it: the input
    is finished.
    """
    ts = F.lit(after).cast("timestamp") if isinstance(after, str) else after
    marker = spark.range(1).select(
        F.lit(-1).cast("long").alias("msg_offset"),
        *[(ts + F.expr("INTERVAL 1 DAY")).alias(f) if f == "event_time"
          else F.lit(None).cast("string").alias(f) for f in HIT_FIELDS])
    marker.select(*[c.split()[0] for c in schema_ddl.split(", ")]) \
        .write.mode("append").parquet(marker_dir)


def marker_stream(spark: SparkSession, marker_dir: str) -> DataFrame:
    return spark.readStream.schema(PARSED_DDL).parquet(marker_dir)
