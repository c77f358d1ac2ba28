"""Quality rules on words and lines, with the frequency of lines across documents.

Each document gets simple counts and a base verdict. Then lines that too many
documents of one host share are taken out as boilerplate, and a document that
keeps few words of its own is rejected.

Lines above the limit go, also from pages made of such lines alone. A host's
documents are counted by their texts, so exact copies count once. Near copies
share most of their lines, so a whole family of them counts once too, and stays
for the de-duplication steps. So do copies that were edited more: where a long
body is made of lines of like frequency, only far more frequent lines go.

A null text has no words and fails. A null host is a host of its own. Repeated
rows get equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, store, whole_rows
from tessera.llm.near_dedup import text_families

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# A line in more than this many distinct documents of a host is boilerplate.
LINE_LIMIT = 20
# Notices are shorter than this. Where more words are shared, a line goes only if it is this
# many times as frequent as the document's median line.
BODY_WORDS = 50
BODY_FACTOR = 4
# Near copies have at least this share of their words in lines of their family.
MIN_SHARED_PERCENT = 25
# A document that keeps neither this share of its words nor the minimum is depleted.
MIN_OWN_PERCENT = 25
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_DIGITS = str.maketrans("0123456789", "0" * 10)

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCANNED = ("doc_id BIGINT, row_key BIGINT, text_key BIGINT, "
            + ", ".join(f"{c} BIGINT" for c in _COUNTS)
            + ", lines ARRAY<STRUCT<line_key: BIGINT, line_no: INT, words: INT>>")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    starts: dict[tuple, int] = {}
    repeated = set()
    for i, gram in enumerate(zip(*(words[k:] for k in range(window)), strict=False)):
        first = starts.setdefault(gram, i)
        if first != i:
            repeated.add(first)
            repeated.add(i)
    total, covered = 0, 0
    for i in sorted(repeated):
        total += i + window - max(i, covered)
        covered = i + window
    return total


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _scan(text: bytes, host: str | None) -> tuple:
    words = text.split()
    n_code_points = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode())
    lines, seen = [], 0
    distinct = set()
    for number, line in enumerate(text.split(b"\n")):
        own = line.split()
        if not own:
            continue
        seen += 1
        distinct.add(line)
        plain = b" ".join(own).decode().lower().translate(_DIGITS)
        key = xxhash.xxh3_64_intdigest(f"{host}\n{plain}" if host is not None else f"\n\n{plain}")
        lines.append({"line_key": _signed(key), "line_no": number, "words": len(own)})
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (len(words), n_code_points, symbols, seen - len(distinct), repeated_words(words), lines)


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.list_(pa.struct([("line_key", pa.int64()), ("line_no", pa.int32()),
                                    ("words", pa.int32())]))
    for batch in batches:
        rows = [_scan(body or b"", host) for body, host in
                zip(batch["body"].to_pylist(), batch["host"].to_pylist(), strict=True)]
        columns = list(zip(*rows, strict=True)) if rows else [()] * (len(_COUNTS) + 1)
        arrays = [batch["doc_id"], batch["row_key"], batch["text_key"],
                  *[pa.array(c, pa.int64()) for c in columns[:-1]],
                  pa.array(columns[-1], line_type)]
        yield pa.RecordBatch.from_arrays(
            arrays, names=["doc_id", "row_key", "text_key", *_COUNTS, "lines"])


def _row_key(doc_id: str, text: str, host: str):
    # The hash passes over nulls, so it takes note of which columns are null.
    return F.xxhash64(doc_id, host, text, F.isnull(host), F.isnull(text), F.isnull(doc_id))


def _boilerplate(docs: DataFrame, text: str, scanned: DataFrame, line_limit: int) -> DataFrame:
    """(row_key, line_no, words, families) of every line above the limit on its host."""
    lines = scanned.select("row_key", "text_key", "n_words", F.inline("lines"))
    frequent = (lines.select("line_key", "text_key").distinct()
                .groupBy("line_key").agg(F.count(F.lit(1)).alias("texts"))
                .filter(F.col("texts") > line_limit).select("line_key"))
    met = store(lines.join(frequent, "line_key").distinct(), "quality-frequent")
    # Only texts with much in common with others can belong to a family. Stored, the list has a
    # known size, so Spark can send a short one to the texts instead of shuffling these.
    alike = store(
        met.select("text_key", "n_words", "line_no", "words").distinct()
        .groupBy("text_key", "n_words").agg(F.sum("words").alias("shared"))
        .filter(100 * F.col("shared") >= MIN_SHARED_PERCENT * F.col("n_words"))
        .select("text_key"), "quality-alike")
    body = F.col(text).cast("binary")
    families = text_families(store(
        docs.select(F.col(text).alias("text"), F.xxhash64(body).alias("text_key"))
        .join(alike, "text_key", "left_semi"), "quality-alike-texts"))
    above = (met.select("line_key", "text_key").distinct()
             .join(families.withColumnRenamed("node", "text_key"), "text_key", "left")
             .select("line_key", F.coalesce("component", "text_key").alias("family")).distinct()
             .groupBy("line_key").agg(F.count(F.lit(1)).alias("families"))
             .filter(F.col("families") > line_limit))
    return met.join(above, "line_key").select("row_key", "line_no", "words", "families")


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    host: str = "source", line_limit: int = LINE_LIMIT) -> DataFrame:
    """One row per document: counts, ``base_failed``, ``kept`` and ``boilerplate``.

    ``boilerplate`` lists the places (from 0) of the lines to take out.
    ``row_key`` identifies (id, host, text); equal rows share it.
    """
    body = F.col(text).cast("binary")
    scanned = store(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(host).alias("host"),
                    body.alias("body"), _row_key(doc_id, text, host).alias("row_key"),
                    F.xxhash64(body).alias("text_key"))
        .mapInArrow(_scan_batches, _SCANNED), "quality-lines")
    above = (_boilerplate(docs, text, scanned, line_limit).groupBy("row_key")
             .agg(F.sort_array(F.collect_list(F.struct("families", "line_no", "words")))
                  .alias("above"), F.sum("words").alias("shared_words")))
    # All lines below the limit come first in the order of frequency.
    middle = F.floor((F.size("lines") - 1) / 2).cast("int") - F.size("lines") + F.size("above")
    typical = F.when(middle < 0, F.lit(1)).otherwise(F.get("above", middle)["families"])
    least = F.when(F.col("shared_words") < BODY_WORDS, F.lit(0)).otherwise(typical * BODY_FACTOR)
    judged = (scanned.join(above, "row_key", "left").withColumn("least", least)
              .withColumn("taken", F.coalesce(
                  F.filter("above", lambda x: x["families"] > F.col("least")),
                  F.array().cast("array<struct<families:bigint,line_no:int,words:int>>")))
              .withColumn("own_words", F.col("n_words") - F.aggregate(
                  "taken", F.lit(0).cast("long"), lambda total, x: total + x["words"])))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    depleted = ((F.col("own_words") < MIN_WORDS)
                & (100 * F.col("own_words") < MIN_OWN_PERCENT * F.col("n_words")))
    return judged.select("doc_id", *_COUNTS, failed.alias("base_failed"),
                         (~failed & ~depleted).alias("kept"),
                         F.transform("taken", lambda x: x["line_no"]).alias("boilerplate"),
                         "row_key")


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines; all columns stay."""
    verdicts = (score_documents(docs, doc_id, text, host).filter("kept")
                .select("row_key", "boilerplate").dropDuplicates(["row_key"]))
    own_lines = F.filter(F.split("text", "\n", -1),
                         lambda _, i: ~F.array_contains("boilerplate", i))
    cleaned = (F.when(F.size("boilerplate") == 0, F.col("text"))
               .otherwise(F.array_join(own_lines, "\n")))
    return (whole_rows(docs, text=F.col(text), row_key=_row_key(doc_id, text, host))
            .join(verdicts, "row_key")
            .select(F.col("row").withField(f"`{text}`", cleaned).alias("row")).select("row.*"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and line rules for every document, with its verdict."""
    return score_documents(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.size("boilerplate").alias("n_boilerplate_lines"))
