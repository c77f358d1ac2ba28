"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are its best-scoring rows of the same label. For each positive,
the hard negatives are the best-scoring rows of other labels that score nearly, but not
over, as high as the positive does. A score is the integer inner product of two vectors
whose components are ``floor(256 * x)``; equal scores are ordered by id.

Rows are dealt into blocks, and every block meets every group of anchors. A block keeps
one list of its rows per dimension, sorted by value. An anchor reads all lists side by
side from the end that its own sign favours and scores each row it meets. What the next
entries could score at most is the threshold: once it is below the last score that each
window needs, no unseen row of the block matters. The blocks' winners are then ranked.

Rows without a label or vector, or with a null or non-finite component, take no part.
A shorter vector counts as zero beyond its end. Repeated rows are rows of their own.
An empty table gives an empty result, and so do anchors without positives. Only the
named columns are read, so further columns may have any names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import number_rows

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive's score.
MIN_PERCENT = 80
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
FIRST_DEPTH = 8
MAX_TASKS = 10_000

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_FOUND = ("anchor BIGINT, place INT, positive_id BIGINT, positive_score BIGINT, "
          "row BIGINT, id BIGINT, score BIGINT")


class SortedLists:
    """The rows of a block (sorted by id) with one list per dimension, sorted by value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of the first ``k`` fitting rows with a score in each (low, high)."""
        n = len(self.vectors)
        rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(n, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        done, depth = 0, FIRST_DEPTH
        while done < n:
            depth = min(depth, n)
            met = np.zeros(n, dtype=bool)
            met[self.order[n - depth:n - done, rising]] = True
            met[self.order[done:depth, falling]] = True
            if not len(rising) and not len(falling):  # every row scores zero
                met[:], depth = True, n
            met &= ~seen
            seen |= met
            new = np.flatnonzero(met & fits)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ anchor])
            threshold = (self.values[n - depth, rising] @ anchor[rising]
                         + self.values[depth - 1, falling] @ anchor[falling])
            if seen.all() or all(threshold < _last_needed(scores, *window, k)
                                 for window in windows):
                break
            done, depth = depth, 2 * depth
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((rows[inside], -scores[inside]))[:k]]
            yield rows[first], scores[first]


def _last_needed(scores: np.ndarray, low: int, high: int, k: int) -> int:
    """The k-th best score in the window, or its lower end while there are fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    column = vectors.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _search_block(same_label: bool, k: int, min_percent: int):
    """The function that looks up a group of anchors in a block of rows."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("row")
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max())
                        for t in (anchors, rows))
            lists = SortedLists(_matrix(rows["vector"], width))
            places, ids = rows["row"].to_numpy(), rows["id"].to_pylist()
            labels = np.array(rows["label"].to_pylist(), dtype=object)
            for vector, anchor in zip(_matrix(anchors["vector"], width),
                                      anchors.drop(["vector"]).to_pylist(), strict=True):
                fits = ((labels == anchor["label"]) == same_label) & (places != anchor["row"])
                positives = anchor["positives"]
                windows = [(-(-min_percent * p["score"] // 100), p["score"])
                           for p in positives] or [(_LOWEST, _HIGHEST)]
                best = lists.best(vector, fits.astype(bool), windows, k)
                for place, (which, scores) in enumerate(best):
                    positive = positives[place] if positives else {"id": None, "score": None}
                    found += [(anchor["row"], place, positive["id"], positive["score"],
                               int(places[at]), ids[at], int(score))
                              for at, score in zip(which, scores, strict=True)]
        names = [field.split()[0] for field in _FOUND.split(", ")]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int,
               same_label: bool, k: int, min_percent: int) -> DataFrame:
    """The first ``k`` rows of every anchor and window, with their ``rank``."""
    blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
    groups = max(1, math.ceil(n_anchors / BLOCK_ANCHORS))
    tasks = min(blocks * groups, MAX_TASKS)

    def cells(df: DataFrame, **keys: Column) -> DataFrame:
        for name, key in keys.items():
            df = df.withColumn(name, key)
        return df.repartition(tasks, "group", "block").groupBy("group", "block")

    met = (cells(anchors, group=F.floor(F.col("anchor_no") / BLOCK_ANCHORS),
                 block=F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
           .cogroup(cells(rows, group=F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.lit(groups - 1).cast("long"))),
                          block=F.floor(F.col("row") / BLOCK_ROWS)))
           .applyInArrow(_search_block(same_label, k, min_percent), _FOUND))
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "row")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, row_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Hard negatives of each positive of the rows for which the condition ``anchors`` holds.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = rows.filter(F.col(label).isNotNull() & finite).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"),
        scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    numbered = number_rows(usable, ["id"], "vectors").withColumnRenamed("row_number", "row")
    chosen = (number_rows(numbered.filter("is_anchor").drop("is_anchor"), ["row"], "anchors")
              .withColumnRenamed("row_number", "anchor_no"))
    numbered = numbered.drop("is_anchor")
    sizes = chosen.count(), numbered.count()

    none = F.array().cast("array<struct<id:bigint,score:bigint>>")
    best = _best_rows(chosen.withColumn("positives", none), numbered, *sizes,
                      same_label=True, k=positives, min_percent=min_percent)
    by_anchor = best.groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("ranked"))
    with_positives = (chosen.join(by_anchor, chosen["row"] == by_anchor["anchor"])
                      .withColumn("positives", F.transform(
                          "ranked", lambda p: F.struct(p["id"].alias("id"),
                                                       p["score"].alias("score"))))
                      .drop("anchor", "ranked"))
    found = _best_rows(with_positives, numbered, *sizes, same_label=False, k=negatives,
                       min_percent=min_percent)
    ids = chosen.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return found.join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
