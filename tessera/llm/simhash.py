"""Near-duplicate texts by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has 64 bits: a bit is 1 if it is set in over half the hashes of the
text's three-word shingles. Texts link when their fingerprints differ in at most
two bits, and linked texts form a component.

A vantage-point tree splits fingerprints by their Hamming distance from a chosen
one. Two fingerprints within reach of each other have distances from it that
differ by no more than that reach, so only fingerprints near a split are also
looked up on its other side. The top of the tree, built on a small sample, deals
all fingerprints to shards; each shard goes on splitting its own. No link is lost:
the sample decides only where the splits are.

Equal texts share a fingerprint and are linked as one. A null text counts as empty;
a text without a word has fingerprint zero, which links like any other. Repeated
rows and ids are allowed. An empty table gives an empty result. Only the named id
and text columns are read, so further columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, store
from tessera.llm.components import connected_components

SHINGLE = 3
SEED = 42
REACH = 2
# Distinct fingerprints that a shard owns, about.
SHARD_PRINTS = 8192
# Fingerprints of the sample per shard, and in all; the sample is what the driver sees.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 18
# Comparisons done at once, without a further split.
PAIRS_AT_ONCE = 1 << 20
# A split must save this share of the comparisons.
MIN_SAVING = 0.2
_WORDS_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for at in range(0, total, _WORDS_AT_ONCE):
        part = words[at:at + _WORDS_AT_ONCE + size - 1]
        joined = b" ".join(part)
        ends = [end - 1 for end in accumulate(len(word) + 1 for word in part)]
        starts = [0, *(end + 1 for end in ends)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in
                           zip(starts, ends[size - 1:], strict=False)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _print_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([text_fingerprint(body or b"") for body in batch["body"].to_pylist()],
                          dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                         names=["doc_id", "print"])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, print) per row; ``print`` holds the 64 bits as a signed integer."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.col(text).cast("binary").alias("body"))
            .mapInArrow(_print_batches, "doc_id BIGINT, print BIGINT"))


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage)


def _sides(distances: np.ndarray, own: np.ndarray, radius: int) -> tuple:
    """The prints for each side of a split, and which of them the side owns.

    Owned prints go to one side. The outer ones near the split also visit the
    inner side, and visitors go wherever an owned print may be within reach.
    """
    near = distances <= radius
    inner = distances <= radius + REACH
    outer = np.where(own, ~near, distances > radius - REACH)
    return (inner, (own & near)[inner]), (outer, own[outer])


def _best_split(prints: np.ndarray, own: np.ndarray) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the fewest comparisons, if they save enough."""
    owned, most = prints[own], own.sum() * len(prints)
    best, least = None, (1 - MIN_SAVING) * most
    for vantage in owned[np.linspace(0, len(owned) - 1, 5).astype(int)]:
        distances = _distances(prints, vantage)
        everyone = np.bincount(distances, minlength=70).cumsum()
        mine = np.bincount(distances[own], minlength=70).cumsum()
        guests = everyone - mine
        radius = np.arange(65)
        inner = mine[:65] * everyone[radius + REACH]
        outer_own = mine[-1] - mine[:65]
        left = inner + outer_own * (outer_own + guests[-1]
                                    - np.where(radius >= REACH, guests[radius - REACH], 0))
        at = int(left.argmin())
        if left[at] < least:
            best, least = (vantage, at), left[at]
    return best


def build_tree(sample: np.ndarray, leaf: int = SAMPLE_PER_SHARD) -> tuple | int:
    """The top of the tree: (vantage, radius, inner, outer), or the number of a shard."""
    shards = 0

    def grow(prints: np.ndarray, own: np.ndarray) -> tuple | int:
        nonlocal shards
        split = _best_split(prints, own) if own.sum() > leaf else None
        if split is None:
            shards += 1
            return shards - 1
        vantage, radius = split
        (inner, inner_own), (outer, outer_own) = _sides(_distances(prints, vantage), own, radius)
        return (vantage, radius, grow(prints[inner], inner_own), grow(prints[outer], outer_own))

    return grow(sample, np.ones(len(sample), dtype=bool))


def _deal(node: tuple | int, prints: np.ndarray, own: np.ndarray) -> Iterator[tuple]:
    """(shard, prints, owned) for every shard that some of ``prints`` belong to or visit."""
    if not len(prints):
        return
    if isinstance(node, int):
        yield node, prints, own
        return
    vantage, radius, *below = node
    sides = _sides(_distances(prints, vantage), own, radius)
    for child, (side, side_own) in zip(below, sides, strict=True):
        yield from _deal(child, prints[side], side_own)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of every a and b; ``root`` leads each member to the first of its set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def link_prints(prints: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each print the place of the first one it is linked to by way of owned prints."""
    root = np.arange(len(prints))
    open_parts = [(root.copy(), own)]
    while open_parts:
        members, mine = open_parts.pop()
        if not mine.any():
            continue
        here = prints[members]
        split = _best_split(here, mine) if mine.sum() * len(here) > PAIRS_AT_ONCE else None
        if split:
            for side, side_own in _sides(_distances(here, split[0]), mine, split[1]):
                open_parts.append((members[side], side_own))
            continue
        owned = members[mine]
        step = max(1, PAIRS_AT_ONCE // len(here))
        for at in range(0, len(owned), step):
            block = owned[at:at + step]
            close = np.bitwise_count(prints[block][:, None] ^ here[None, :]) <= REACH
            a, b = np.nonzero(close)
            _unite(root, block[a], members[b])
    return root


def _link_shard(shard: pa.Table) -> pa.Table:
    prints = shard["print"].to_numpy().view(np.uint64)
    root = link_prints(prints, shard["own"].to_numpy())
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the distinct ``print`` within reach of each other.

    Each shard returns a spanning forest, so there are no more links than prints.
    """
    n = prints.count()
    share = min(SAMPLE_PER_SHARD / SHARD_PRINTS, MAX_SAMPLE / max(n, 1))
    sample = (prints.filter(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select("print").toArrow()["print"].to_numpy().view(np.uint64))
    tree = build_tree(np.sort(sample)) if len(sample) else 0

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.ones(batch.num_rows, dtype=bool)
            for shard, dealt, owned in _deal(tree, batch["print"].to_numpy().view(np.uint64), own):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(dealt), shard)), pa.array(dealt.view(np.int64)),
                     pa.array(owned)], names=["shard", "print", "own"])

    return (prints.select("print").mapInArrow(deal, "shard BIGINT, print BIGINT, own BOOLEAN")
            .groupBy("shard").applyInArrow(_link_shard, "a BIGINT, b BIGINT"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    """
    rows = store(fingerprints(docs, doc_id, text), "simhash-prints")
    prints = store(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    component = connected_components(fingerprint_links(prints))
    grouped = (prints.join(component, F.col("print") == F.col("node"), "left")
               .select("print", "least", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(found, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the component of similar texts."""
    return similar_documents(documents(spark, root))
