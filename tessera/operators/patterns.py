"""Analytical patterns: lifecycle states, grouping-set summaries and leaders,
rolling windows and streaks.

Windows are always partitioned by an entity key, and facts are reduced to
one row per entity and period before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lifecycle labels: (new, continued, returned, retired, stayed retired).
SEASON_LABELS = ("New", "Continued Playing", "Returned from Retirement", "Retired",
                 "Stayed Retired")
DAILY_LABELS = ("New", "Continued", "Returned", "Churned", "Stayed Churned")


def lifecycle_backfill(activity: DataFrame, key: str, period: str, last, *,
                       labels: Sequence[str] = SEASON_LABELS, daily: bool = False,
                       names: tuple[str, str, str, str] = (
                           "season", "first_active_season", "last_active_season",
                           "yearly_active_state")) -> DataFrame:
    """Every key's state in every period from its first active period to ``last``.

    ``activity`` holds (key, period) pairs; repeats do not matter. Periods are
    integers, or dates with ``daily``. Each active period emits itself and the
    idle periods up to the next active one, so no per-period loop is needed and
    a key's window holds one row per active period.
    """
    out_period, first_name, last_name, state_name = names
    act = activity.select(key, period).filter(F.col(key).isNotNull() & F.col(period).isNotNull())
    act = act.distinct()
    w = Window.partitionBy(key).orderBy(period)
    if daily:
        last_lit = F.lit(last).cast("date")
        nxt = F.coalesce(F.date_sub(F.lead(period).over(w), 1), last_lit)
    else:
        last_lit = F.lit(last)
        nxt = F.coalesce(F.lead(period).over(w) - 1, last_lit)
    act = act.filter(F.col(period) <= last_lit)
    runs = (act.withColumn("_first", F.min(period).over(Window.partitionBy(key)))
               .withColumn("_prev_active", F.lag(period).over(w))
               .withColumn("_until", nxt))
    rows = runs.select(key, "_first", "_prev_active", F.col(period).alias("_active_at"),
                       F.explode(F.sequence(F.col(period), F.col("_until"))).alias("_p"))
    p = F.col("_p")
    active_at = F.col("_active_at")
    is_active = p == active_at
    prev_p = F.date_sub(p, 1) if daily else p - 1
    new, cont, ret, gone, stayed = labels
    state = (F.when(p == F.col("_first"), F.lit(new))
             .when(is_active & (F.col("_prev_active") == prev_p), F.lit(cont))
             .when(is_active, F.lit(ret))
             .when(active_at == prev_p, F.lit(gone))
             .otherwise(F.lit(stayed)))
    return rows.select(key, p.alias(out_period), F.col("_first").alias(first_name),
                       active_at.alias(last_name), state.alias(state_name))


def lifecycle_step(prev: DataFrame | None, active_keys: DataFrame, key: str, period_value: int,
                   labels: Sequence[str] = SEASON_LABELS) -> DataFrame:
    """One season of the lifecycle: previous season's states plus this season's active keys."""
    new, cont, ret, gone, stayed = labels
    today = (active_keys.select(key).filter(F.col(key).isNotNull()).distinct()
             .withColumn("_active", F.lit(True)))
    p = F.lit(period_value)
    if prev is None:
        return today.select(key, p.alias("season"), p.alias("first_active_season"),
                            p.alias("last_active_season"), F.lit(new).alias("yearly_active_state"))
    merged = prev.select(key, "first_active_season", "last_active_season").join(today, key, "full")
    active = F.coalesce(F.col("_active"), F.lit(False))
    last_prev = F.col("last_active_season")
    state = (F.when(last_prev.isNull(), F.lit(new))
             .when(active & (last_prev == p - 1), F.lit(cont))
             .when(active, F.lit(ret))
             .when(last_prev == p - 1, F.lit(gone))
             .otherwise(F.lit(stayed)))
    return merged.select(
        key, p.alias("season"),
        F.coalesce(F.col("first_active_season"), p).alias("first_active_season"),
        F.when(active, p).otherwise(last_prev).alias("last_active_season"),
        state.alias("yearly_active_state"))


def grouping_summary(df: DataFrame, sets: dict[str, Sequence[str]],
                     measures: Sequence[Column]) -> DataFrame:
    """Aggregate several grouping sets in one pass, labelled by set name.

    Columns outside a row's set are null; the set is told by ``grouping_id``,
    never by nulls, so a real null in a grouping column is kept apart.
    """
    cols: list[str] = []
    for s in sets.values():
        for c in s:
            if c not in cols:
                cols.append(c)
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets.values()], *cols)
    out = grouped.agg(*measures, F.grouping_id(*cols).alias("_gid"))
    label = None
    for name, s in sets.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return out.withColumn("grouping_set", label).drop("_gid")


def top_per_group(df: DataFrame, group: str, measure: str, tie_cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``measure`` in each group; ties to the smallest
    ``tie_cols`` in order, nulls last.

    A ``min`` over a struct per group: partial aggregation keeps one candidate
    per group and task, so a group of any size never lands in one sort.
    """
    fields = [(-F.col(measure)).alias("_neg")]
    for i, c in enumerate(tie_cols):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    others = [c for c in df.columns if c not in (group, measure, *tie_cols)]
    fields += [F.col(measure).alias(measure)] + [F.col(c).alias(c) for c in others]
    best = df.filter(F.col(measure).isNotNull()).groupBy(group).agg(
        F.min(F.struct(*fields)).alias("_b"))
    return best.select(group, *[F.col("_b")[c].alias(c) for c in (*tie_cols, measure, *others)])


def team_games(games: DataFrame, home_only: bool = False) -> DataFrame:
    """Two rows per decided game, one per team, with whether that team won.

    ``home_only`` keeps only the home team's row of each game.
    """
    decided = games.filter(F.col("home_team_wins").isNotNull())
    home = F.struct(F.col("home_team_id").alias("team_id"),
                    (F.col("home_team_wins") == 1).alias("won"))
    away = F.struct(F.col("visitor_team_id").alias("team_id"),
                    (F.col("home_team_wins") == 0).alias("won"))
    sides = F.array(home) if home_only else F.array(home, away)
    return decided.select("game_id", "game_date_est", F.inline(sides))


def _positions(rows: DataFrame, key: str, order: Sequence[str], chunk: Column,
               value: Column | None = None) -> DataFrame:
    """Number each key's rows 1..n in ``order`` (``_pos``), with a running sum of
    ``value`` (``_cum``), without putting all of a key's rows in one window.

    Rows are numbered inside (key, chunk) partitions, where ``chunk`` must be
    non-decreasing along ``order``; the offsets of earlier chunks come from a
    running sum over per-chunk counts, a pass bounded by the number of chunks.
    """
    v = F.lit(0) if value is None else value
    base = rows.withColumn("_chunk", chunk).withColumn("_v", v.cast("long"))
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = (base.withColumn("_lpos", F.row_number().over(w))
             .withColumn("_lcum", F.sum("_v").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sizes = base.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"),
                                            F.sum("_v").alias("_s"))
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_chunk",
                           F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_off_n"),
                           F.coalesce(F.sum("_s").over(wc), F.lit(0)).alias("_off_s"))
    return (local.join(offsets, [key, "_chunk"])
            .withColumn("_pos", F.col("_off_n") + F.col("_lpos"))
            .withColumn("_cum", F.col("_off_s") + F.col("_lcum")))


def best_rolling_window(team_rows: DataFrame, key: str, order: Sequence[str], value: Column,
                        n: int = 90, chunk: Column | None = None) -> DataFrame:
    """Per key, the largest sum of ``value`` over any n consecutive rows (short windows count);
    then every key tied at the overall maximum.

    The sum over rows (i-n, i] is the running sum at i minus the running sum at
    i-n, joined on (key, position). With ``chunk`` (non-decreasing along
    ``order``, e.g. the season) the running sums are built per chunk, so a key
    holding most rows is still spread over many tasks.
    """
    if chunk is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(1 - n, 0)
        rolled = team_rows.withColumn("_roll", F.sum(value.cast("long")).over(w))
    else:
        pos = _positions(team_rows, key, order, chunk, value).select(key, "_pos", "_cum")
        earlier = pos.select(key, (F.col("_pos") + n).alias("_pos"), F.col("_cum").alias("_prev"))
        rolled = pos.join(earlier, [key, "_pos"], "left").withColumn(
            "_roll", F.col("_cum") - F.coalesce("_prev", F.lit(0)))
    per_key = rolled.groupBy(key).agg(F.max("_roll").alias("best"))
    overall = per_key.agg(F.max("best").alias("_top"))
    return per_key.join(F.broadcast(overall), F.col("best") == F.col("_top")).drop("_top")


def longest_streak(rows: DataFrame, key: str, order: Sequence[str], qualifies: Column,
                   chunk: Column | None = None, label: str | None = None) -> DataFrame:
    """Per key, the longest run of consecutive qualifying rows in ``order`` (0 if none).

    ``label`` names a column whose smallest value per key is returned as well.

    Without ``chunk``: a running count of non-qualifying rows numbers the runs.
    With ``chunk`` (non-decreasing along ``order``): each (key, chunk) reports
    its longest inner run, its qualifying prefix and suffix and whether all of
    it qualifies; runs that cross chunks are stitched by a per-key pass over
    those summaries, which is bounded by the number of chunks.
    """
    q = F.coalesce(qualifies, F.lit(False))
    labels = [F.min(label).alias(label)] if label else []
    if chunk is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
        runs = rows.withColumn("_q", q).withColumn(
            "_run", F.sum(F.when(F.col("_q"), 0).otherwise(1)).over(w))
        per_run = runs.groupBy(key, "_run").agg(F.count_if("_q").alias("_len"), *labels)
        return per_run.groupBy(key).agg(F.max("_len").alias("longest_streak"), *labels)
    base = rows.withColumn("_q", q).withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    marked = (base.withColumn("_rn", F.row_number().over(w))
              .withColumn("_brk", F.sum(F.when(F.col("_q"), 0).otherwise(1)).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    inner = (marked.groupBy(key, "_chunk", "_brk")
             .agg(F.count_if("_q").alias("_len"), F.min("_rn").alias("_first"),
                  F.max("_rn").alias("_last"), *labels))
    chunks = inner.groupBy(key, "_chunk").agg(
        F.max("_len").alias("_inner"),
        F.max(F.when(F.col("_brk") == 0, F.col("_len"))).alias("_prefix"),
        F.max_by("_len", "_brk").alias("_tail"),
        F.max("_last").alias("_size"),
        F.max("_brk").alias("_breaks"), *labels)
    # A run ending a chunk holds the rows after its last break: the tail group's
    # length (its leading non-qualifying row is not counted).
    wc = Window.partitionBy(key).orderBy("_chunk")
    upto = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allq = F.col("_breaks") == 0
    stitched = (chunks
                .withColumn("_prefix", F.coalesce("_prefix", F.lit(0)))
                .withColumn("_cumlen", F.sum("_size").over(upto))
                .withColumn("_last_tail", F.last(F.when(~allq, F.col("_tail")), True).over(upto))
                .withColumn("_last_cum", F.last(F.when(~allq, F.col("_cumlen")), True).over(upto)))
    end_run = (F.coalesce("_last_tail", F.lit(0)) + F.col("_cumlen")
               - F.coalesce("_last_cum", F.lit(0)))
    stitched = stitched.withColumn("_end", end_run).withColumn(
        "_cross", F.coalesce(F.lag("_end").over(wc), F.lit(0)) + F.col("_prefix"))
    return stitched.groupBy(key).agg(
        F.greatest(F.max("_inner"), F.max("_end"), F.max("_cross")).alias("longest_streak"),
        *labels)


def growth_accounting(activity: DataFrame, key: str, day: str, first: str, last: str,
                      labels: Sequence[str] = DAILY_LABELS) -> DataFrame:
    """Users per day and lifecycle state, without expanding every user-day.

    Each active day adds one point to its state, the day after a run adds one
    churn, and the idle stretch after that adds a +1/-1 pair whose running sum
    over the calendar gives the stayed-churned counts. Work is linear in active
    days, not in users times days.
    """
    new, cont, ret, gone, stayed = labels
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    act = (activity.select(key, day).filter(F.col(key).isNotNull() & F.col(day).isNotNull())
           .filter(F.col(day) <= hi).distinct())
    w = Window.partitionBy(key).orderBy(day)
    d = F.col(day)
    marked = (act.withColumn("_first", F.min(day).over(Window.partitionBy(key)))
                 .withColumn("_prev", F.lag(day).over(w))
                 .withColumn("_next", F.lead(day).over(w)))
    point_state = (F.when(d == F.col("_first"), F.lit(new))
                   .when(F.col("_prev") == F.date_sub(d, 1), F.lit(cont))
                   .otherwise(F.lit(ret)))
    idle_end = F.coalesce(F.date_sub(F.col("_next"), 1), hi)
    events = F.array(
        F.struct(d.alias("d"), point_state.alias("s"), F.lit(1).alias("n")),
        F.struct(F.date_add(d, 1).alias("d"), F.lit(gone).alias("s"),
                 F.when(F.date_add(d, 1) <= idle_end, 1).otherwise(0).alias("n")),
        F.struct(F.date_add(d, 2).alias("d"), F.lit(stayed).alias("s"),
                 F.when(F.date_add(d, 2) <= idle_end, 1).otherwise(0).alias("n")),
        F.struct(F.date_add(idle_end, 1).alias("d"), F.lit(stayed).alias("s"),
                 F.when(F.date_add(d, 2) <= idle_end, -1).otherwise(0).alias("n")))
    deltas = (marked.select(F.inline(events)).filter(F.col("n") != 0)
              .groupBy("d", "s").agg(F.sum("n").alias("n")))
    points = deltas.filter(F.col("s") != stayed)
    ranged = (deltas.filter(F.col("s") == stayed)
              .withColumn("n", F.sum("n").over(
                  Window.partitionBy("s").orderBy("d")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # Running sums change only at delta days; each value holds until the next change.
    spans = ranged.withColumn("_upto", F.coalesce(
        F.date_sub(F.lead("d").over(Window.partitionBy("s").orderBy("d")), 1), hi))
    ranged_days = spans.select(F.explode(F.sequence("d", F.greatest("d", "_upto"))).alias("d"),
                               "s", "n")
    out = points.unionByName(ranged_days)
    return (out.filter((F.col("d") >= lo) & (F.col("d") <= hi) & (F.col("n") > 0))
            .select(F.col("d").alias("day"), F.col("s").alias("state"),
                    F.col("n").cast("long").alias("users")))


def monthly_growth(active: DataFrame) -> DataFrame:
    """New, retained, returned and lost users of each calendar month, idle months included.

    ``active`` holds distinct (user_id, day). A month is complete when some user was
    active on each of its days.
    """
    months = active.select("user_id", F.trunc("day", "month").alias("month")).distinct()
    own = Window.partitionBy("user_id").orderBy("month")
    previous = F.lag("month").over(own)
    stays = previous == F.add_months("month", -1)
    goes = ~F.coalesce(F.lead("month").over(own) == F.add_months("month", 1), F.lit(False))
    here, gone = (F.struct(month.alias("month"), *[F.when(condition, 1).otherwise(0).alias(name)
                                                  for name, condition in flags])
                  for month, flags in (
        (F.col("month"), [("active_users", F.lit(True)), ("new_users", previous.isNull()),
                          ("retained_users", stays), ("lost_users", F.lit(False))]),
        (F.add_months("month", 1), [("active_users", F.lit(False)), ("new_users", F.lit(False)),
                                    ("retained_users", F.lit(False)), ("lost_users", goes)])))
    names = ["active_users", "new_users", "retained_users", "lost_users"]
    counts = (months.select(F.array(here, gone).alias("states")).select(F.inline("states"))
              .groupBy("month").agg(*[F.sum(n).alias(n) for n in names]))
    days = active.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count_distinct("day").alias("days"))
    calendar = (months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
                .filter("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
                        .alias("month")))
    filled = (calendar.join(counts, "month", "left").join(days, "month", "left")
              .na.fill(0, [*names, "days"]))
    so_far = (Window.orderBy("month")  # one row per calendar month
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    missing = F.dayofmonth(F.last_day("month")) - F.col("days")
    return filled.select(
        "month", "active_users", "new_users", "retained_users",
        (F.col("active_users") - F.col("new_users") - F.col("retained_users"))
        .alias("returned_users"), "lost_users", F.sum("new_users").over(so_far).alias("total_users"),
        missing.cast("int").alias("missing_days"), (missing == 0).alias("is_complete"))
