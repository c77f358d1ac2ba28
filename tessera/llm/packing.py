"""Best-two-fit packing of tokenized documents into sequences of a fixed length.

A sequence is filled greedily with the longest pieces that fit. If a gap
remains, its smallest piece is replaced by two unpacked pieces that fill the
widened gap more tightly.

Pieces of equal length are interchangeable, so the plan is made on the number of
pieces per length: a few thousand numbers at any corpus size. Sequences of equal
composition are planned together. Each piece then finds its place from its rank
among all pieces in the order of their lengths. The token ids stay with their piece;
only lengths are sorted.

A null text is an empty one: only the separator remains. Repeated rows are packed
like any others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, number_rows, store
from tessera.llm.tokens import vocabulary_file, word_encoder

SEQUENCE_TOKENS = 2048
SEPARATOR = (0).to_bytes(4, "little")
VOCABULARY = "word_bpe_49k.json"
_PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def _fill(counts: np.ndarray, size: int) -> dict[int, int]:
    """Pieces per length of the next sequence, given the unpacked pieces per length."""
    left = counts.copy()
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    used: dict[int, int] = {}
    gap, bound = size, size
    while gap and (length := int(longest[min(gap, bound)])):
        n = min(int(left[length]), gap // length)
        used[length] = n
        left[length] -= n
        gap -= n * length
        bound = length - 1
    if not gap:
        return used
    smallest = min(used)
    room = gap + smallest
    # The best partner of each length a is the longest unpacked b < a with a + b <= room.
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    a = np.flatnonzero(left[:room] > 0)
    b = longest[np.minimum(room - a, a - 1)]
    pairs = np.where(b > 0, a + b, 0)
    twice = np.where((left[a] > 1) & (2 * a <= room), 2 * a, 0)
    if len(a) and max(pairs.max(), twice.max()) > smallest:
        best = int(np.argmax(np.maximum(pairs, twice)))
        first = int(a[best])
        second = first if twice[best] >= pairs[best] else int(b[best])
        used[smallest] -= 1
        for length in (first, second):
            used[length] = used.get(length, 0) + 1
    return {length: n for length, n in used.items() if n}


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Where the pieces of each length go, from the number of pieces per length.

    Each row (first, pieces, length, sequence, per_sequence, offset) places
    ``pieces`` pieces from rank ``first`` on, ``per_sequence`` in each sequence
    from ``sequence`` on, the first at ``offset``. Ranks count all pieces in the
    order of their lengths.
    """
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    rank = np.concatenate([[0], np.cumsum(left)[:-1]])
    rows, sequence = [], 0
    while left.any():
        used = _fill(left, size)
        times = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((int(rank[length]), n * times, length, sequence, n, offset))
            rank[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return sorted(rows)


def tokenize(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text",
             size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: its ids and a separator, cut only when over ``size``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            texts = [body or b"" for body in batch["body"].to_pylist()]
            rows = []
            for key, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                ids += SEPARATOR
                for piece, at in enumerate(range(0, len(ids), size * 4)):
                    own = ids[at:at + size * 4]
                    rows.append((key, piece, at // 4, len(own) // 4, own))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.col(text).cast("binary").alias("body")).mapInArrow(pieces, _PIECES))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens (column ``length``)."""
    rows = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing-pieces")
    ranked = number_rows(rows.select("_row", "length"), ["length"], "packing-ranks")
    # One count per length: at most ``size`` rows.
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = np.asarray(plan_sequences(counts, size), dtype=np.int64).reshape(-1, 6)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["row_number"].to_numpy()
            own = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1]
            step, copy = np.divmod(rank - own[:, 0], own[:, 4])
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(own[:, 3] + step), pa.array(own[:, 5] + copy * own[:, 2])],
                names=["_row", "sequence_id", "offset"])

    places = ranked.select("_row", "row_number").mapInArrow(
        place, "_row BIGINT, sequence_id BIGINT, offset BIGINT")
    return rows.join(places, "_row").drop("_row")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id",
                   text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack: one row per piece with its ids, its sequence and its place there.

    ``vocabulary`` is the path of a tokenizer file on the driver.
    """
    with open(vocabulary or vocabulary_file(VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    return pack(tokenize(docs, definition, doc_id, text, size), size)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of at most 2048 tokens, with a checksum of the ids."""
    return pack_documents(documents(spark, root)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
        "offset")
