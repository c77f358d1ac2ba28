"""Run-book jobs over sales lines (order lines priced by part): profit and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.facts import dedup_by_key
from tessera.operators.quality import failed_rules, invalid_rows, valid_rows
from tessera.plans.experiments import cell_of
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    lines = valid_rows(read_table(spark, root, "lineitem"), metrics.amount_rules())
    return metrics.sales_lines(lines, read_table(spark, root, "part"))


def customer_unit_profit(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's test cell, orders and net profit, also without orders."""
    lines = valid_rows(read_table(spark, root, "lineitem"), metrics.amount_rules())
    sales = metrics.sales_lines(lines, read_table(spark, root, "part"), keep=["l_orderkey"])
    per_order = (sales.groupBy(F.col("l_orderkey").alias("o_orderkey"))
                 .agg(F.sum(F.col("net_revenue") - F.col("cost")).alias("net_profit")))
    owners = dedup_by_key(read_table(spark, root, "orders").select("o_orderkey", "o_custkey"),
                          ["o_orderkey"])
    per_customer = (per_order.join(owners, "o_orderkey")
                    .groupBy(F.col("o_custkey").alias("c_custkey"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_profit").alias("net_profit")))
    customers = read_table(spark, root, "customer").select("c_custkey").distinct()
    return customers.join(per_customer, "c_custkey", "left").select(
        "c_custkey", cell_of(F.col("c_custkey")).alias("cell"),
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("net_profit", F.lit(0.0)).alias("net_profit"))


def monthly_profit_close(spark: SparkSession, root: str) -> DataFrame:
    """Close the books: each month's profit with its repeats, rejects and missing days.

    Rejected lines go to a quarantine with their reasons; the daily profit per
    category and the monthly result are stored beside it.
    """
    base = work_dir(spark, "profit_close")
    raw = read_table(spark, root, "lineitem")
    inputs = ["l_orderkey", "l_linenumber", "l_partkey", "l_shipdate", "l_quantity",
              "l_extendedprice", "l_discount"]
    # Equal rows have equal inputs and an equal hash of all columns.
    whole = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in raw.columns]).alias("_row")
    lines = raw.select(*inputs, whole).groupBy(*inputs, "_row").agg(F.count(F.lit(1)).alias("_n"))
    parts = dedup_by_key(read_table(spark, root, "part").select("p_partkey", "p_type",
                                                                "p_retailprice"), ["p_partkey"])
    known = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
    rules = [*metrics.amount_rules(), ("null_date", F.col("l_shipdate").isNull()),
             ("unknown_part", F.col("p_partkey").isNull()),
             ("null_part_data", F.col("p_partkey").isNotNull()
              & (F.col("p_type").isNull() | F.col("p_retailprice").isNull()))]
    known.withColumn("reasons", failed_rules(rules)).write.parquet(f"{base}/lines")
    judged = spark.read.parquet(f"{base}/lines")
    rejected = F.size("reasons") > 0
    (judged.filter(rejected).select(*inputs, "reasons", F.col("_n").alias("copies"))
     .write.parquet(f"{base}/quarantine"))

    sales = metrics.sales_lines(judged.filter(~rejected).select(*inputs), parts)
    metrics.daily_profit(sales).write.parquet(f"{base}/daily_profit")
    daily = spark.read.parquet(f"{base}/daily_profit")
    profit = daily.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("net_profit").alias("net_profit"),
        F.count_distinct("sale_date").alias("days"))
    counts = (judged.filter(F.col("l_shipdate").isNotNull())
              .groupBy(F.trunc(F.to_date("l_shipdate"), "month").alias("month"))
              .agg(F.sum("_n").alias("rows_read"), F.sum(F.col("_n") - 1).alias("duplicates"),
                   F.count_if(rejected).alias("rejected"), F.count_if(~rejected).alias("accepted")))
    months = counts.join(profit, "month", "left").withColumns({
        "revenue": F.coalesce("revenue", F.lit(0.0)),
        "net_profit": F.coalesce("net_profit", F.lit(0.0)),
        "missing_days": (F.dayofmonth(F.last_day("month"))
                         - F.coalesce("days", F.lit(0))).cast("int")})
    before = Window.orderBy("month")  # one row per calendar month
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    drop = follows & (F.col("net_profit") < F.lag("net_profit").over(before))
    closed = months.select(
        "month", "rows_read", "duplicates", "rejected", "accepted", "revenue", "net_profit",
        "missing_days", F.coalesce(drop, F.lit(False)).alias("is_drop"),
        ((F.col("rejected") == 0) & (F.col("missing_days") == 0)).alias("is_complete"))
    closed.write.parquet(f"{base}/monthly_profit")
    return spark.read.parquet(f"{base}/monthly_profit")


def daily_profit(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net profit, units and profit per unit per day and product category."""
    return metrics.daily_profit(_sales(spark, root))


def monthly_profit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net profit against the previous month, with a drop flag."""
    return metrics.monthly_trend(daily_profit(spark, root))


def invalid_amount_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with missing or impossible amounts and the rules each fails."""
    lines = read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount")
    return invalid_rows(lines, metrics.amount_rules())


def profit_trend_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Days whose net profit departs strongly from the trailing four weeks."""
    totals = daily_profit(spark, root).groupBy("sale_date") \
        .agg(F.sum("net_profit").alias("net_profit"))
    return metrics.trend_outliers(totals)


# Jobs of this module, by name.
JOBS = (
    "daily_profit",
    "monthly_profit_trend",
    "invalid_amount_rows",
    "profit_trend_outliers",
    "customer_unit_profit",
    "monthly_profit_close",
)
