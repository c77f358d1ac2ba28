"""Activity bit lists: days packed into an integer, newest day as the top bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pow2(n: Column) -> Column:
    """2 to the power ``n`` as a long, for 0 <= n <= 62."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), n)


def datelist_int(dates: Column, as_of: Column, width: int = 32) -> Column:
    """Pack active dates into a long: bit (width-1-age) is set for each age 0..width-1.

    Dates outside the window are ignored and repeated dates count once, so the
    result is the plain sum of distinct bits and never negative for width <= 62.
    """
    ages = F.transform(F.array_distinct(dates), lambda d: F.datediff(as_of, d))
    in_window = F.filter(ages, lambda a: (a >= 0) & (a < width))
    return F.aggregate(in_window, F.lit(0).cast("long"),
                       lambda acc, a: acc.bitwiseOR(pow2(F.lit(width - 1) - a)))


def bits_string(value: Column, width: int = 32) -> Column:
    """The value as exactly ``width`` binary digits, most significant first."""
    return F.lpad(F.bin(value), width, "0")


def bit_count_top(value: Column, top: int, width: int = 32) -> Column:
    """Number of set bits among the ``top`` most significant of ``width`` bits."""
    mask = ((1 << top) - 1) << (width - top)
    return F.bit_count(value.bitwiseAND(F.lit(mask).cast("long"))).cast("int")
