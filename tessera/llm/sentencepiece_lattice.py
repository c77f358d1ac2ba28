"""SentencePiece encoding and decoding over a lattice of all pieces in each word.

All substrings of the new words of a batch, up to the longest piece, are hashed
and joined with the piece table. The matches form the lattice: for every
position and length, the piece that covers it. The words are then merged
together, step by step: in each word, the two neighbours whose joint piece has
the best score become one, until none fits. Characters outside the vocabulary
become byte pieces.

This gives the ids of the library for models that merge pairs, keep white space
as it is and put a space in front of the text. A null text counts as empty and
has no ids.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents
from tessera.llm.tokens import WordStore, vocabulary_file

VOCABULARY = "piece_bpe_32k.model"
_SPACE = "▁"
_NONE = np.int32(2**31 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# No piece crosses a line break, and within a piece spaces only come first.
_WORDS = re.compile(rb"\n| *[^ \n]+| +")
_WORDS_AT_ONCE = 10_000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


class PieceTable:
    """The pieces of a model, by length and hash, ranked by score."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.texts = [sp.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(size)]
        self.bytes_from = sp.piece_to_id("<0x00>")
        for i in range(size):
            if sp.is_byte(i):
                self.texts[i] = bytes([i - self.bytes_from])
            elif sp.is_control(i) or sp.is_unknown(i):
                self.texts[i] = b""
        normal = [i for i in range(size)
                  if self.texts[i] and not sp.is_byte(i) and not sp.is_unused(i)]
        self.by_rank = np.array(sorted(normal, key=lambda i: (-sp.get_score(i), i)), dtype=np.int32)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for rank, i in enumerate(self.by_rank.tolist()):
            points = _code_points(self.texts[i].decode())
            hashed = np.zeros(1, dtype=np.uint64)
            for point in points:
                hashed = (hashed + np.uint64(point)) * _STEP
            by_length.setdefault(len(points), []).append((int(hashed[0]), rank))
        self.longest = max(by_length)
        self._tables = {length: (np.array([h for h, _ in sorted(rows)], dtype=np.uint64),
                                 np.array([r for _, r in sorted(rows)], dtype=np.int32))
                        for length, rows in by_length.items()}

    def lattice(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rank of the piece at every position (row) and length (column), if there is one.

        ``ends`` holds the end of the word around each position.
        """
        found = np.full((len(points), self.longest + 1), _NONE, dtype=np.int32)
        inside = np.arange(len(points))
        hashes = np.zeros(len(points), dtype=np.uint64)
        for length in range(1, self.longest + 1):
            fits = inside + length <= ends[inside]
            inside, hashes = inside[fits], hashes[fits]
            hashes = (hashes + points[inside + length - 1]) * _STEP
            if length in self._tables:
                keys, ranks = self._tables[length]
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                found[inside, length] = np.where(keys[at] == hashes, ranks[at], _NONE)
        return found


def merge_words(lattice: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every position where a piece starts once all words are merged."""
    starts_piece = np.ones(len(lattice), dtype=bool)
    longest = lattice.shape[1] - 1
    begin = np.arange(len(lattice))
    while len(begin):
        after = np.append(begin[1:], len(lattice))
        after_next = np.minimum(np.append(after[1:], len(lattice)), ends[begin])
        length = after_next - begin
        joined = (after < ends[begin]) & (length <= longest)
        rank = np.where(joined, lattice[begin, np.where(joined, length, 0)], _NONE)
        word = firsts[begin]
        new_word = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, new_word),
                         np.diff(np.append(new_word, len(begin))))
        chosen = np.flatnonzero((rank == best) & (rank != _NONE))
        # Of equal pairs in a word, the first is merged.
        chosen = chosen[np.append(True, word[chosen][1:] != word[chosen][:-1])[:len(chosen)]]
        starts_piece[after[chosen]] = False
        active = best != _NONE
        active[chosen + 1] = False
        begin = begin[active]
    return starts_piece


class PieceEncoder(WordStore):
    """Encodes texts with the ids of a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.table = PieceTable(model)

    def split(self, text: bytes) -> list[bytes]:
        return _WORDS.findall(b" " + text) if text else []

    def learn(self, words: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(words), _WORDS_AT_ONCE):
            yield from self._merge([word.decode() for word in words[at:at + _WORDS_AT_ONCE]])

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        points = _code_points("".join(words))
        sizes = np.array([len(word) for word in words])
        stops = np.cumsum(sizes)
        firsts, ends = np.repeat(stops - sizes, sizes), np.repeat(stops, sizes)
        lattice = self.table.lattice(points, ends)
        begin = np.flatnonzero(merge_words(lattice, firsts, ends))
        length = np.append(begin[1:], len(points)) - begin
        rank = lattice[begin, length]
        ids = np.where(rank == _NONE, -1, self.table.by_rank[np.where(rank == _NONE, 0, rank)])
        counts = np.ones(len(ids), dtype=np.int64)
        # Characters without a piece become their bytes.
        missing = np.flatnonzero(ids < 0)
        if len(missing):
            spelled = [chr(points[begin[i]]).encode() for i in missing]
            counts[missing] = [len(s) for s in spelled]
            spread = np.repeat(ids, counts)
            spread[spread < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(
                np.int64) + self.table.bytes_from
            ids = spread
        until = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begin, stops)] * 4
        joined = ids.astype("<u4").tobytes()
        start = 0
        for stop in until.tolist():
            yield joined[start:stop]
            start = stop

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id sequence; bytes that are no UTF-8 become replacement characters."""
        texts = self.table.texts
        return b"".join([texts[i] for i in ids.tolist()]).decode(errors="replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, shared by all tasks of a Python worker."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str | None = None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per document: its piece ids, their number, and whether decoding gives the text again.

    ``model`` is the path of a model file on the driver.
    """
    with open(model or vocabulary_file(VOCABULARY), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            texts = [body or b"" for body in batch["body"].to_pylist()]
            offsets, parts, same = [0], [], []
            for body, ids in zip(texts, encoder.encode(texts), strict=True):
                parts.append(ids)
                offsets.append(offsets[-1] + len(ids) // 4)
                same.append(encoder.decode(np.frombuffer(ids, "<u4")).encode() == body)
            ids = np.frombuffer(b"".join(parts), "<i4")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                 pa.array(same, pa.bool_())],
                names=["doc_id", "n_ids", "ids", "decodes_to_text"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).cast("binary").alias("body")).mapInArrow(
        encode, "doc_id BIGINT, n_ids BIGINT, ids ARRAY<INT>, decodes_to_text BOOLEAN")


def decode_pieces(encoded: DataFrame, model: str | None = None, key: str = "doc_id",
                  ids: str = "ids") -> DataFrame:
    """(key, text) of every row's ids; null ids give an empty text."""
    with open(model or vocabulary_file(VOCABULARY), "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            texts = [encoder.decode(np.array(own or [], dtype=np.int64))
                     for own in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string())],
                                             names=[key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(
        decode, f"`{key}` {kind}, text STRING")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    return encode_pieces(documents(spark, root))
