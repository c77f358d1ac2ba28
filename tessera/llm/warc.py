"""Content-addressed web archive: payload bytes once, exact record headers apart.

``write_archive`` stores two tables. ``payloads`` holds each distinct payload
once under its SHA-256 address. ``records`` holds the exact WARC/1.1 header
block of every capture and the address of its payload. ``read_archive`` joins
them again, checks every payload against its address and parses the headers;
``record_bytes`` gives each record as it would stand in a WARC file.

A null payload is an empty one. Repeated pages give repeated records. Extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

# Shorter payloads are stored as full responses even when repeated.
REVISIT_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def _payload(html: str) -> Column:
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", captured_at: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` as an archive under ``folder``.

    Of equal payloads of at least ``revisit_bytes``, the capture with the largest
    page id is the response and the others are revisits that refer to it.
    Grouping by address and payload compares the bytes behind equal addresses,
    and combines copies before the shuffle.
    """
    spark = pages.sparkSession
    captures = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                            _payload(html).alias("payload"))
    addressed = captures.withColumn("address", F.sha2("payload", 256))
    (addressed.groupBy("address", "payload").agg(F.max("page_id").alias("first_id"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    owners = spark.read.parquet(f"{folder}/payloads").select("address", "first_id")
    known = addressed.select(
        "page_id", "url", "address", F.octet_length("payload").alias("length"),
        F.sha1("payload").alias("digest")).join(owners, "address")
    revisit = ((F.col("length") >= revisit_bytes)
               & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    http = F.when(revisit, F.lit("")).otherwise(F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"
              "Content-Length: "), F.col("length").cast("string"), F.lit(_CRLF * 2)))
    body = F.when(revisit, F.lit(0)).otherwise(F.col("length"))
    # A line break inside an address would end the header field.
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    header = F.concat(
        F.lit(f"WARC/1.1{_CRLF}WARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{_CRLF}WARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"{_CRLF}WARC-Date: {captured_at}{_CRLF}WARC-Target-URI: "), target,
        F.lit(f"{_CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{_CRLF}WARC-Profile: {_REVISIT_PROFILE}"
                                       f"{_CRLF}WARC-Refers-To: "), _record_id(F.col("first_id"))))
        .otherwise(F.lit("")),
        F.lit(f"{_CRLF}Content-Type: application/http; msgtype=response{_CRLF}Content-Length: "),
        (F.octet_length(http) + body).cast("string"), F.lit(_CRLF * 2), http)
    (known.select(header.alias("header"), "address")
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def _field(name: str) -> Column:
    """The value of a header field; null when the record has none."""
    value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)$", 1)
    return F.when(value != "", value)


def _page_of(name: str) -> Column:
    return F.regexp_extract(_field(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with its header fields and its full payload.

    Digest and length are taken from the stored bytes. ``intact`` is false when
    these bytes match neither their address nor the digest in the header. The
    payload is only shuffled when the caller selects it.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("_addressed"))
    records = spark.read.parquet(f"{folder}/records")
    return records.join(payloads, "address", "left").select(
        _page_of("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"),
        "payload_bytes", "payload_digest", _field("WARC-Type").alias("record_type"),
        _page_of("WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.col("_addressed") & (
            F.concat(F.lit("sha1:"), F.col("payload_digest")) == _field("WARC-Payload-Digest")),
            F.lit(False)).alias("intact"),
        "header", "payload")


def record_bytes(records: DataFrame) -> Column:
    """A record of ``read_archive`` as the bytes of a WARC file; revisits carry no payload."""
    payload = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), payload, F.lit((_CRLF * 2).encode()))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All web pages written to an archive and read back, one row per page."""
    folder = work_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to", "intact")
