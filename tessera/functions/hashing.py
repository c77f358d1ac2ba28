"""Deterministic experiment cells from a salted hash of the unit id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(unit: Column, salt: str, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<salt>:<unit>') as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), unit.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")


def assign_cell(bucket: Column, cells: Sequence[tuple[str, int]]) -> Column:
    """Map a bucket to a cell by cumulative weights, e.g. (('treatment', 25), ('control', 75))."""
    expr = None
    upper = 0
    for name, weight in cells:
        upper += weight
        cond = bucket < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
