"""Run-book business metrics: profit by day and category, monthly trend, outliers.

Amount rules decide which sales lines are usable; failing lines are reported
and kept out of every profit figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def amount_rules() -> list[tuple[str, Column]]:
    """Rules on a sales line, in reporting order: (name, condition that fails)."""
    q, p, d = F.col("l_quantity"), F.col("l_extendedprice"), F.col("l_discount")
    return [
        ("null_quantity", q.isNull()),
        ("negative_quantity", q < 0),
        ("null_price", p.isNull()),
        ("negative_price", p < 0),
        ("bad_discount", d.isNull() | (d < 0) | (d > 1)),
    ]


def sales_lines(lines: DataFrame, parts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One sales row per usable order line: date, category, units and amounts.

    ``keep`` names further columns of the lines to carry along, nulls included.
    """
    joined = lines.join(parts.select("p_partkey", "p_type", "p_retailprice"),
                        lines["l_partkey"] == parts["p_partkey"])
    out = joined.select(
        *keep, F.to_date("l_shipdate").alias("sale_date"),
        F.col("p_type").alias("category"),
        F.col("l_quantity").alias("units"),
        F.col("l_extendedprice").alias("revenue"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_revenue"),
        (F.col("l_quantity") * F.col("p_retailprice")).alias("cost"))
    # Only nulls are missing inputs; NaN is a value.
    return out.filter(" AND ".join(f"{c} IS NOT NULL" for c in out.columns if c not in keep))


def daily_profit(sales: DataFrame) -> DataFrame:
    """Revenue, cost, gross and net profit, units and profit per unit per day and category."""
    agg = sales.groupBy("sale_date", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.sum("net_revenue").alias("_net_revenue"), F.sum("units").alias("units"))
    net = F.col("_net_revenue") - F.col("cost")
    return agg.select(
        "sale_date", "category", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).alias("gross_profit"),
        net.alias("net_profit"),
        F.col("units").cast("double").alias("units"),
        F.when(F.col("units") != 0, net / F.col("units")).alias("profit_per_unit"))


def monthly_trend(daily: DataFrame) -> DataFrame:
    """Monthly net profit, the previous calendar month's value and whether it dropped."""
    monthly = daily.groupBy(F.trunc("sale_date", "month").alias("month")) \
        .agg(F.sum("net_profit").alias("net_profit"))
    # One row per calendar month, so this window stays small.
    before = Window.orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    out = monthly.withColumn("prev_net_profit", F.when(follows, F.lag("net_profit").over(before)))
    return out.select(
        "month", "net_profit", "prev_net_profit",
        (F.col("net_profit") - F.col("prev_net_profit")).alias("change"),
        F.coalesce(F.col("net_profit") < F.col("prev_net_profit"), F.lit(False)).alias("is_drop"))


def trend_outliers(daily_totals: DataFrame, day: str = "sale_date", value: str = "net_profit",
                   lookback_days: int = 28, min_days: int = 7, threshold: float = 3.0
                   ) -> DataFrame:
    """z-score of each day against the trailing ``lookback_days`` days that have data.

    The window runs over one row per calendar day, so its size is bounded by the
    calendar, not by the data volume.
    """
    dn = F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy("_dn").rangeBetween(-lookback_days, -1)
    stats = (daily_totals.withColumn("_dn", dn)
             .withColumn("_cnt", F.count(value).over(w))
             .withColumn("_mean", F.avg(value).over(w))
             .withColumn("_sd", F.stddev_samp(value).over(w)))
    enough = F.col("_cnt") >= min_days
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    z = F.when(sd.isNotNull() & (sd != 0) & mean.isNotNull(), (F.col(value) - mean) / sd)
    return stats.select(day, value, mean.alias("trailing_mean"), sd.alias("trailing_stddev"),
                        z.alias("z"), F.coalesce(F.abs(z) > threshold, F.lit(False))
                        .alias("is_outlier"))
