"""Cumulative dimensions and type-2 history.

A *snapshot* holds one row per key and period with everything known so far;
a *history* collapses consecutive periods with equal tracked values into
(start, end) runs. Each has a loop-free backfill and a one-period step, and the
two agree: running the step period by period from an empty state gives the
backfill's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.classify import DEFAULT_TIERS, classify_tier

FILM_FIELDS = ("film", "votes", "rating", "filmid")
# Order of films inside a snapshot: by year, then these fields, ascending, nulls first.
FILM_ORDER = ("filmid", "film", "votes", "rating")


def yearly_tiers(facts: DataFrame, key: str = "actorid", period: str = "year",
                 value: str = "rating", name: str = "actor",
                 bounds=DEFAULT_TIERS, default: str = "bad") -> DataFrame:
    """Per key and period: the smallest name, row count, mean value and its tier.

    Identical fact rows count once; the mean ignores nulls and an all-null mean
    gives the default tier.
    """
    return (facts.dropDuplicates()
            .groupBy(key, period)
            .agg(F.min(name).alias(name),
                 F.count(F.lit(1)).alias("films"),
                 F.avg(F.col(value).cast("double")).alias("avg_rating"))
            .withColumn("quality_class", classify_tier(F.col("avg_rating"), bounds, default)))


def _year_films(facts: DataFrame, key: str, period: str, name: str) -> DataFrame:
    """One row per key and active period: tier inputs plus that period's films, sorted."""
    sort_struct = F.struct(F.col(period).alias("_p"),
                           *[F.col(c) for c in FILM_ORDER],
                           F.struct(*[F.col(c) for c in FILM_FIELDS]).alias("_film"))
    yearly = (facts.dropDuplicates()
              .groupBy(key, period)
              .agg(F.min(name).alias(name),
                   F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                   F.sort_array(F.collect_list(sort_struct)).alias("_sorted")))
    return (yearly
            .withColumn("quality_class", classify_tier(F.col("avg_rating")))
            .withColumn("_films", F.transform("_sorted", lambda s: s["_film"]))
            .drop("_sorted", "avg_rating"))


FILMS_TYPE = "array<struct<film:string,votes:int,rating:float,filmid:string>>"


def _empty_films() -> Column:
    return F.array().cast(FILMS_TYPE)


def cumulate_backfill(facts: DataFrame, first: int, last: int, key: str = "actorid",
                      period: str = "year", name: str = "actor") -> DataFrame:
    """Every snapshot from ``first`` to ``last`` at once, without a loop over periods.

    Per key, the active periods carry a running concatenation of film arrays;
    each active period then fills the idle periods up to the next active one.
    Work is partitioned by key; a key's window holds one row per active period.
    """
    facts = facts.filter(F.col(period).between(first, last))
    yearly = _year_films(facts, key, period, name)
    w = Window.partitionBy(key).orderBy(period)
    running = (yearly
               .withColumn("films", F.flatten(F.collect_list("_films").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
               .withColumn("_next", F.lead(period).over(w)))
    filled = running.withColumn(
        "current_year",
        F.explode(F.sequence(F.col(period),
                             F.coalesce(F.col("_next") - 1, F.lit(last)))))
    return filled.select(
        key,
        F.col("current_year").cast("int").alias("current_year"),
        name, "films", "quality_class",
        (F.col("current_year") == F.col(period)).alias("is_active"))


def cumulate_step(prev: DataFrame | None, facts: DataFrame, year: int, key: str = "actorid",
                  period: str = "year", name: str = "actor") -> DataFrame:
    """Advance a snapshot by one period.

    Appends this period's films to the key's array, starts an array for a new
    key, and carries an absent key with its array and tier, inactive. The
    period's fact rows and the previous snapshot meet in one aggregation by
    key: a set of whole rows drops identical repeats, and the tier, name and
    sorted films are derived from that set, so each step shuffles once.
    """
    row = F.struct(*[F.col(c) for c in FILM_ORDER], F.col(name).alias("_name"))
    today = facts.filter(F.col(period) == year).select(
        key, row.alias("_row"), F.lit(None).cast(FILMS_TYPE).alias("_films"),
        F.lit(None).cast("string").alias("_tier"),
        F.lit(None).cast("string").alias("_pname"))
    if prev is not None:
        today = today.unionByName(prev.select(
            key, F.lit(None).cast(today.schema["_row"].dataType).alias("_row"),
            F.col("films").alias("_films"), F.col("quality_class").alias("_tier"),
            F.col(name).alias("_pname")))
    merged = today.groupBy(key).agg(
        F.array_sort(F.collect_set("_row")).alias("_rows"),
        F.first("_films", ignorenulls=True).alias("_films"),
        F.first("_tier", ignorenulls=True).alias("_tier"),
        F.first("_pname", ignorenulls=True).alias("_pname"))
    rated = F.filter("_rows", lambda r: r["rating"].isNotNull())
    mean = F.when(F.size(rated) > 0, F.aggregate(
        rated, F.lit(0.0), lambda acc, r: acc + r["rating"].cast("double")) / F.size(rated))
    active = F.size("_rows") > 0
    films = F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in FILM_FIELDS]))
    return merged.select(
        key,
        F.lit(year).cast("int").alias("current_year"),
        F.when(active, F.array_min(F.transform("_rows", lambda r: r["_name"])))
         .otherwise(F.col("_pname")).alias(name),
        F.concat(F.coalesce("_films", _empty_films()), films).alias("films"),
        F.when(active, classify_tier(mean)).otherwise(F.col("_tier")).alias("quality_class"),
        active.alias("is_active"))


def _changed(tracked: Sequence[str]) -> Column:
    """True when any tracked column differs from the previous row, null-safely."""
    cond = None
    for c in tracked:
        diff = ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        cond = diff if cond is None else (cond | diff)
    return cond


def scd2_backfill(snapshots: DataFrame, tracked: Sequence[str], key: str = "actorid",
                  period: str = "current_year", as_of: int | None = None,
                  carry: Sequence[str] = (), split_on_gap: bool = True) -> DataFrame:
    """Collapse snapshots into runs of equal tracked values per key.

    A run breaks when a tracked value changes (null-safe) or, with
    ``split_on_gap``, when a period is missing. ``carry`` columns take their
    value from the key's latest snapshot. With ``as_of``, snapshots after it
    are ignored and every row is stamped ``current_year = as_of``.
    """
    snaps = snapshots if as_of is None else snapshots.filter(F.col(period) <= as_of)
    w = Window.partitionBy(key).orderBy(period)
    lagged = snaps
    for c in tracked:
        lagged = lagged.withColumn(f"_prev_{c}", F.lag(c).over(w))
    lagged = lagged.withColumn("_prev_period", F.lag(period).over(w))
    brk = F.col("_prev_period").isNull() | _changed(tracked)
    if split_on_gap:
        brk = brk | (F.col(period) != F.col("_prev_period") + 1)
    runs = lagged.withColumn(
        "_run", F.sum(F.when(brk, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for c in carry:
        runs = runs.withColumn(c, F.last(c).over(
            Window.partitionBy(key).orderBy(period)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    out = (runs.groupBy(key, "_run", *carry, *tracked)
           .agg(F.min(period).alias("start_year"), F.max(period).alias("end_year")))
    cols = [key, "start_year", *carry, *tracked, "end_year"]
    out = out.select(*cols)
    if as_of is not None:
        out = out.withColumn("current_year", F.lit(as_of).cast("int"))
    return out


def scd2_step(history: DataFrame, snapshot: DataFrame, tracked: Sequence[str],
              period_value: int, key: str = "actorid", carry: Sequence[str] = ()) -> DataFrame:
    """Extend a history stamped at the previous period with one new snapshot.

    One full join of the history with the snapshot: closed runs pass through,
    an unchanged open run is extended, a changed key closes its run and opens a
    new one, a new key (or one with no open run) opens a run, and a key missing
    from the snapshot keeps its rows. ``carry`` columns take the snapshot's
    value wherever the key is in it.
    """
    prev_period = period_value - 1
    h = history.alias("h")
    s = snapshot.select(key, *carry, *tracked, F.lit(True).alias("_snap")).alias("s")
    joined = h.join(s, key, "full")
    in_hist = F.col("h.start_year").isNotNull()
    in_snap = F.coalesce(F.col("s._snap"), F.lit(False))
    is_open = F.coalesce(F.col("h.end_year") == F.lit(prev_period), F.lit(False))
    by_key = Window.partitionBy(key)
    joined = (joined
              .withColumn("_has_open", F.max(is_open).over(by_key))
              .withColumn("_latest", F.col("h.start_year") == F.max("h.start_year").over(by_key)))
    same = None
    for c in tracked:
        eq = F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = eq if same is None else (same & eq)
    carried = [F.when(in_snap, F.col(f"s.{c}")).otherwise(F.col(f"h.{c}")).alias(c)
               for c in carry]
    old_row = F.struct(
        F.col("h.start_year").alias("start_year"),
        *carried,
        *[F.col(f"h.{c}").alias(c) for c in tracked],
        F.when(in_snap & is_open & same, F.lit(period_value))
         .otherwise(F.col("h.end_year")).alias("end_year"))
    new_row = F.struct(
        F.lit(period_value).alias("start_year"),
        *[F.col(f"s.{c}").alias(c) for c in carry],
        *[F.col(f"s.{c}").alias(c) for c in tracked],
        F.lit(period_value).alias("end_year"))
    opens_new = in_snap & ((is_open & ~same) | (~F.col("_has_open") & F.col("_latest")))
    rows = (F.when(~in_hist, F.array(new_row))
            .when(opens_new, F.array(old_row, new_row))
            .otherwise(F.array(old_row)))
    return (joined.select(key, F.inline(rows))
            .withColumn("start_year", F.col("start_year").cast("int"))
            .withColumn("end_year", F.col("end_year").cast("int"))
            .withColumn("current_year", F.lit(period_value).cast("int")))
