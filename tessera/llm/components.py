"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store


def _edges(*pairs: tuple[str, str]) -> Column:
    """Rows (a, b), one for each pair of columns."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
                              for a, b in pairs]))


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest b of each a, as ``least``."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Large stars link the larger neighbours of every node to its smallest
    neighbour, small stars link the smaller ones. The edges end as one star per
    component after about log(n) rounds. Only edge lists are shuffled, and the
    smallest neighbour is combined before the shuffle.
    """
    # In every edge, a is larger than b.
    edges = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"),
                          F.bit_xor(F.xxhash64("a", "b")).alias("sum")).first()
        if state == before:
            break
        before = state
        least = _smallest(edges.select(_edges(("a", "b"), ("b", "a"))))
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        small = large.join(_smallest(large), "a")
        edges = store(small.select(_edges(("b", "least"), ("a", "least")))
                      .filter("a <> b").distinct(), "links")
    return edges.select(_edges(("a", "b"), ("b", "b"))).toDF("node", "component").distinct()
