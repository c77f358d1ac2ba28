"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is a sequence of five-word windows, each labelled with its occurrence
number. One sketch takes the few windows with the smallest hashes and keeps
their order in the text, so two texts share it when they agree in content and
order. Texts that share a sketch are candidates.

The similarity of two texts is the number of distinct windows that an alignment
matches in order, divided by the number of distinct windows in either text.
Pairs of at least 0.8 are links, and linked texts form a class.

Families of copies are not paired member by member. Within each sketch, every
text is compared with a central one. Texts that stay apart are then compared with
several closer members of the larger classes they share sketches with.

Texts that still share a sketch with another class, such as pages built on one
template, are told apart by their rare windows. Two texts of enough similarity
have a window in common among the rarest of both, so comparing the texts that
meet there leaves no link out.

A null text counts as empty. Equal texts, empty ones too, share a class. Texts
under five words have one window. Repeated rows and ids are allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, likely_matches, store, whole_rows
from tessera.llm.components import connected_components

WINDOW = 5
MIN_SIMILARITY = 0.8
# Texts of similarity 0.8 share one of the sketches with a probability over 0.9999.
SKETCHES = 16
SKETCH_WINDOWS = 3
# Neighbouring sketches joined into one bucket for the second comparison.
WIDTHS = (1, 2, 3, 4)
# Texts whose windows are listed together; bounds the memory in use.
TEXTS_AT_ONCE = 500
# Texts whose weights differ by less than this share take turns as the central one.
RANK_SPREAD = 0.25

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.cumprod(np.full(WINDOW, 0xD6E8FEB86659FD93, dtype=np.uint64))
_SEEDS = np.array([xxhash.xxh3_64_intdigest(b"sketch", seed) for seed in range(SKETCHES)],
                  dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def text_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's five-word windows, in order, and which of them are new there."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], dtype=np.uint64)
    if not len(words):
        return words, words.astype(bool)
    size = min(WINDOW, len(words))
    n = len(words) - size + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        hashes += words[k:k + n] * _STEPS[k]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    new = first
    if not first.all():
        place = np.arange(n)
        occurrence = np.empty(n, dtype=np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
        new = occurrence == 0
        hashes = np.where(new, hashes, hashes + _mix(occurrence))
    return hashes, new


def distinct_windows(text: bytes) -> np.ndarray:
    """Hashes of the text's distinct windows in the order of their first occurrence."""
    windows, new = text_windows(text)
    return windows[new]


def order_sketches(windows: np.ndarray) -> np.ndarray:
    """One hash per sketch: its smallest windows in the order of the text."""
    ranks = _mix(windows[None, :] ^ _SEEDS[:, None])
    taken = min(SKETCH_WINDOWS, len(windows))
    smallest = np.sort(np.argpartition(ranks, taken - 1, axis=1)[:, :taken], axis=1)
    sketches = _SEEDS.copy()
    for k in range(taken):
        sketches = _mix(sketches) + windows[smallest[:, k]]
    return _mix(sketches).view(np.int64)


def _longest_rising(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if (places[1:] > places[:-1]).all():
        return len(places)
    import bisect

    ends: list[int] = []
    for place in places.tolist():
        at = bisect.bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def aligned_similarity(a: np.ndarray, b: np.ndarray,
                       at_least: float = MIN_SIMILARITY) -> float:
    """Windows matched in order over windows in either text; 0 when below ``at_least``.

    A similarity of ``at_least`` leaves few windows unmatched, and no match can
    be further off the diagonal than that. Matches outside this band are skipped.
    """
    needed = math.ceil(at_least * (len(a) + len(b)) / (1 + at_least) - 1e-9)
    band = max(len(a), len(b)) - needed
    if band < abs(len(a) - len(b)) or not len(a) or not len(b):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    if near.sum() < needed:
        return 0.0
    in_a, in_b = in_a[near], in_b[near]
    matched = _longest_rising(in_b[np.argsort(in_a)])
    return matched / (len(a) + len(b) - matched) if matched >= needed else 0.0


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sketches = [], []
        for body in batch["body"].to_pylist():
            windows, new = text_windows(body)
            sizes.append(int(new.sum()))
            sketches.append(order_sketches(windows) if len(windows) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array(sizes, pa.int32()),
             pa.array(sketches, pa.list_(pa.int64()))], names=["node", "windows", "sketches"])


def _window_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            own = [distinct_windows(body).view(np.int64) for body in batch["body"].to_pylist()]
            nodes = np.repeat(batch["node"].to_numpy(), [len(windows) for windows in own])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(own))],
                                             names=["node", "window"])


def _verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    center, center_windows = None, None
    for batch in batches:
        similar = []
        for text_a, b, text_b in zip(batch["text_a"].to_pylist(), batch["b"].to_pylist(),
                                     batch["text_b"].to_pylist(), strict=True):
            if b != center:
                center, center_windows = b, distinct_windows(text_b)
            similar.append(aligned_similarity(distinct_windows(text_a), center_windows))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.float64())],
                                         names=["a", "b", "similarity"])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among ``pairs`` (a, b)."""
    first = texts.select(F.col("node").alias("a"), F.col("body").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("body").alias("text_b"))
    rows = pairs.join(first, "a").join(second, "b").select("a", "text_a", "b", "text_b")
    return (rows.mapInArrow(_verify_batches, "a BIGINT, b BIGINT, similarity DOUBLE")
            .filter(F.col("similarity") > 0))


def _buckets(sketched: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Each text once per sketch and width, under a hash of that many neighbouring sketches.

    A bucket with a null sketch is left out: no other text can be in it.
    """
    joint = []
    for width in widths:
        for i in range(SKETCHES):
            own = [F.get("sketches", F.lit((i + k) % SKETCHES)) for k in range(width)]
            whole = reduce(and_, [sketch.isNotNull() for sketch in own])
            joint.append(F.when(whole, F.xxhash64(F.lit(i), *own)))
    return sketched.select(*[c for c in sketched.columns if c != "sketches"],
                           F.explode(F.array_compact(F.array(*joint))).alias("bucket"))


def _candidates(sketched: DataFrame) -> DataFrame:
    """The texts that share a sketch with another one, with their ``weight``.

    Sketches that no other text has become null, so that only shared ones are compared.
    """
    places = sketched.select("node", F.posexplode("sketches").alias("place", "sketch"))
    shared = (places.groupBy("place", "sketch").agg(F.count(F.lit(1)).alias("size"))
              .filter("size > 1"))
    # The text that shares most sketches with others is the likely origin of its family.
    central = (places.join(shared, ["place", "sketch"]).groupBy("node")
               .agg(F.sum("size").alias("weight"), F.collect_list("place").alias("shared")))
    met = F.transform("sketches", lambda sketch, i: F.when(F.array_contains("shared", i), sketch))
    return (sketched.join(central, "node").withColumn("sketches", met)
            .select("node", "windows", "sketches", "weight"))


def _central_pairs(classes: DataFrame) -> DataFrame:
    """In each bucket, the ``top`` text of every class with that of the largest class.

    ``classes`` has one row per bucket and class: component, n texts, and top.
    """
    centers = (classes.groupBy("bucket")
               .agg(F.max(F.struct("n", "top", "component")).alias("center"),
                    F.count(F.lit(1)).alias("classes")).filter("classes > 1"))
    pairs = classes.join(centers, "bucket").filter(F.col("component") != F.col("center.component"))
    shorter = F.least("top.windows", "center.top.windows")
    longer = F.greatest("top.windows", "center.top.windows")
    return (pairs.filter(shorter >= MIN_SIMILARITY * longer - 1e-9)
            .select(F.col("top.node").alias("a"), F.col("center.top.node").alias("b")).distinct())


def _undecided(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component, size) of the texts that share a sketch with a text of another class."""
    texts = sketched.join(classes, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        F.col("windows").alias("size"), "sketches")
    buckets = _buckets(texts, [1])
    mixed = (buckets.groupBy("bucket").agg(F.min("component").alias("first"),
                                           F.max("component").alias("last"))
             .filter("first <> last").select("bucket"))
    return buckets.join(mixed, "bucket").select("node", "component", "size").distinct()


def _rare_windows(undecided: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest windows of each text, with their places (from 0) in the order of rarity.

    A text that shares none of them with another one is not similar enough to it.
    """
    windows = store(texts.join(undecided.select("node"), "node", "left_semi")
                    .mapInArrow(_window_batches, "node BIGINT, window BIGINT"), "near-windows")
    shared = (windows.groupBy("window").agg(F.count(F.lit(1)).alias("texts"))
              .filter("texts > 1"))
    # Windows of one text only come first in its order and meet no other text.
    ordered = (windows.join(shared, "window").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "window"))).alias("shared")))
    own = F.col("size") - F.size("shared")
    return (undecided.join(ordered, "node")
            .select("node", "component", "size", own.alias("own"), F.posexplode("shared"))
            .select("node", "component", "size", (F.col("own") + F.col("pos")).alias("place"),
                    F.col("col.window").alias("window"))
            .filter(F.col("place") <= (1 - MIN_SIMILARITY) * F.col("size") + 1e-9))


def _rare_pairs(rare: DataFrame) -> DataFrame:
    """All pairs of texts from two classes that can be similar by the rare windows they share."""
    classes = rare.groupBy("window", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (classes.groupBy("window").agg(F.max(F.struct("n", "component")).alias("largest"),
                                             F.count(F.lit(1)).alias("classes"))
               .filter("classes > 1").select("window", F.col("largest.component").alias("largest")))
    met = store(rare.join(largest, "window"), "near-rare")
    # One side leaves out the largest class, so its members do not meet each other.
    a = met.filter("component <> largest").alias("a")
    b = met.alias("b")
    # The first window in common bounds how many more there can be.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    needed = MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (F.col("a.size") + F.col("b.size"))
    return (a.join(b, (F.col("a.window") == F.col("b.window"))
                   & (F.col("a.component") != F.col("b.component")) & (most >= needed - 1e-9))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .distinct())


def _central_links(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches and bodies of the candidates, and the links found through central texts."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select(F.xxhash64(body).alias("node"), body.alias("body"))
    sketched = store(keyed.mapInArrow(
        _sketch_batches, "node BIGINT, windows INT, sketches ARRAY<BIGINT>")
        .dropDuplicates(["node"]), "near-sketches")
    sketched = store(_candidates(sketched), "near-candidates")
    # Texts that meet no other stay out of the shuffle, and copies are combined before it.
    texts = store(likely_matches(keyed, sketched, "node")
                  .groupBy("node").agg(F.first("body").alias("body"))
                  .join(sketched.select("node"), "node", "left_semi"), "near-texts")

    alone = _buckets(sketched, [1]).select(
        "bucket", F.col("node").alias("component"), F.lit(1).cast("long").alias("n"),
        F.struct(F.col("weight").cast("double").alias("rank"), "node", "windows").alias("top"))
    links = store(_verified(_central_pairs(alone), texts), "near-links")
    classes = connected_components(links)

    # Wider buckets hold only the closest texts, so a text meets its best partners there. Each
    # bucket has its own order of the central texts, so a text meets several of them.
    chance = F.pmod(F.xxhash64("bucket", "node"), F.lit(1024)) / 1024
    grouped = (_buckets(sketched.join(classes, "node", "left"), WIDTHS)
               .withColumn("rank", F.col("weight") * (1 - chance * RANK_SPREAD))
               .groupBy("bucket", F.coalesce("component", "node").alias("component"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max(F.struct("rank", "node", "windows")).alias("top")))
    more = store(_verified(_central_pairs(grouped), texts), "near-links")
    return sketched, texts, links.unionByName(more)


def text_families(docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, component) of the texts that are close to a central text of their family.

    The comparisons grow with the number of texts only. A text that is near to a
    few others of its family, but not to a central one, may be missing.
    """
    return connected_components(_central_links(docs, text)[2])


def similar_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, component) of every text with a near duplicate; node is the text's hash."""
    sketched, texts, links = _central_links(docs, text)
    classes = connected_components(links)
    undecided = store(_undecided(sketched, classes), "near-undecided")
    rest = store(_verified(_rare_pairs(_rare_windows(undecided, texts)), texts), "near-links")
    return connected_components(links.unionByName(rest))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its class: doc_id, class_id (its smallest doc_id), class_size, kept."""
    components = similar_texts(docs, text)
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = store(docs.select(F.col(doc_id).alias("doc_id"), node.alias("node"))
                 .join(components, "node", "left")
                 .select("doc_id", "node", F.coalesce("component", "node").alias("component")),
                 "near-rows")
    # Stored on both sides, the join below can split a class with very many rows.
    classes = store(rows.groupBy("component").agg(F.min("doc_id").alias("class_id"),
                                                  F.count(F.lit(1)).alias("class_size")),
                    "near-classes")
    return rows.join(classes, "component").select(
        "doc_id", "class_id", "class_size",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "node", "component")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest doc_id."""
    kept = (near_duplicates(docs, doc_id, text).filter("kept").groupBy("component")
            .agg(F.min("node").alias("node"), F.first("class_id").alias("class_id"),
                 F.first("class_size").alias("class_size")))
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = (whole_rows(docs, doc_id=F.col(doc_id), node=node).join(kept, "node")
            .filter(F.col("doc_id").eqNullSafe(F.col("class_id"))))
    single = rows.filter("class_size = 1").select("row.*")
    # Only a class of several rows can hold one row twice.
    repeated = rows.filter("class_size > 1").dropDuplicates(["node"]).select("row.*")
    return single.unionByName(repeated)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate texts among all documents."""
    return near_duplicates(documents(spark, root)).drop("node", "component")
