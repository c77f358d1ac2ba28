"""Secret scan: patterns of credentials, and random strings found by token efficiency.

A tokenizer trained on ordinary text needs few tokens for words and many for
random characters. Long strings of letters and digits that get few characters
per token are therefore likely keys. Digests of known lengths, UUIDs and
identifiers made of several words and numbers are left out first.

A null text counts as empty. Repeated rows get equal results. An empty table gives an
empty result. Further columns may have any names.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents
from tessera.llm.tokens import vocabulary_file

VOCABULARY = "byte_bpe_50k.tiktoken"
# Strings with fewer characters per token than this count as random.
MIN_CHARS_PER_TOKEN = 2.0
REPLACEMENT = "[secret]"

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_ASSIGNED = 12
# From this length on, random letters stand out from long words of ordinary text.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{18,}")
# MD5, SHA-1, SHA-2 and UUIDs.
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                     r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}"
                     r"-[0-9a-fA-F]{12})")
_PART = "(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
_IDENTIFIER = re.compile(f"{_PART}(?:[+/_=-]+{_PART})+[+/_=-]*|[0-9]+")
# How the vocabulary's training text was split before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FOUND = ("doc_id BIGINT, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, n_random BIGINT, "
          "base_sha256 STRING, spans STRING")


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def _merged(found: list[tuple[int, int, int]]) -> list[list[int]]:
    """The stretches of text that the finds cover, as (start, end) in order."""
    stretches: list[list[int]] = []
    for start, _, end in sorted(found):
        if stretches and start < stretches[-1][1]:
            stretches[-1][1] = max(end, stretches[-1][1])
        else:
            stretches.append([start, end])
    return stretches


def find_secrets(text: str, ranks: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every find, in code points, in order; kind indexes ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= _MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = _merged(found)
    at = 0
    for m in _LONG.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        word = m.group()
        if (at < len(taken) and taken[at][0] < m.end()
                or _IDENTIFIER.fullmatch(word) or _DIGEST.fullmatch(word)):
            continue
        if len(word) < MIN_CHARS_PER_TOKEN * len(_encoding(ranks).encode_ordinary(word)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def redact(text: str, found: list[tuple[int, int, int]]) -> str:
    """``text`` with every find replaced; overlapping finds are replaced together."""
    parts, at = [], 0
    for start, _, end in found:
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = end
    return "".join([*parts, text[at:]])


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def _ranks(spark: SparkSession, vocabulary: str | None):
    with open(vocabulary or vocabulary_file(VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Finds per document: counts by kind and all spans as kind:start:end.

    base_sha256 is the digest of the pattern finds alone, listed in the same way.
    ``vocabulary`` is the path of a rank file on the driver.
    """
    shared = _ranks(docs.sparkSession, vocabulary)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch["body"].to_pylist():
                found = find_secrets(body or "", shared.value)
                kinds = [kind for _, kind, _ in found]
                base = _listed([f for f in found if f[1] < 3])
                rows.append((*(kinds.count(k) for k in range(4)),
                             hashlib.sha256(base.encode()).hexdigest(), _listed(found)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256",
                       "spans"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("body")).mapInArrow(scan, _FOUND)


def redact_secrets(docs: DataFrame, vocabulary: str | None = None,
                   text: str = "text") -> DataFrame:
    """All rows and columns, with every find in ``text`` replaced by a fixed mark."""
    shared = _ranks(docs.sparkSession, vocabulary)
    at = docs.columns.index(text)
    # Spark passes no column with a dot in its name to Python, so columns go by number.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [body and redact(body, find_secrets(body, shared.value))
                      for body in batch.column(at).to_pylist()]
            yield batch.set_column(at, str(at), pa.array(bodies, batch.schema.field(at).type))

    return numbered.mapInArrow(clean, numbered.schema).toDF(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    found = scan_secrets(documents(spark, root))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                        "n_random")
