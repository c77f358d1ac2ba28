"""Basketball jobs: box-score de-duplication, grouping-set leaders, rolling wins,
scoring streaks and player lifecycle states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import patterns
from tessera.operators.facts import dedup_by_key
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.sources.writers import write_snapshot

DETAIL_KEYS = ["game_id", "team_id", "player_id"]
LIFECYCLE_DDL = ("player_name STRING, first_active_season INT, last_active_season INT, "
                 "yearly_active_state STRING, season INT")


def _month(day):
    """Chunk of a game date for per-team and per-player passes: its calendar month."""
    return F.year(day) * 100 + F.month(day)


def _games(spark: SparkSession, root: str) -> DataFrame:
    """One row per game: rows with equal game_id are copies."""
    return dedup_by_key(read_table(spark, root, "games"), ["game_id"])


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole box-score row per (game, team, player); re-loaded rows collapse."""
    details = read_table(spark, root, "game_details")
    rest = [c for c in details.columns if c not in DETAIL_KEYS]
    return dedup_by_key(details, DETAIL_KEYS).select(*DETAIL_KEYS, *rest)


def _with_games(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score rows with their game. Both tables grow and pack well: small files hold many rows,
    so Spark must not judge by file size that one of them could be broadcast."""
    return details.join(games.hint("merge"), "game_id")


def _details_with_games(spark: SparkSession, root: str) -> DataFrame:
    details = read_table(spark, root, "game_details").dropDuplicates()
    games = _games(spark, root).select("game_id", "season", "game_date_est", "home_team_id",
                                       "visitor_team_id", "home_team_wins")
    return _with_games(details, games)


def game_grouping_summary(spark: SparkSession, root: str) -> DataFrame:
    """Points and wins by (player, team), (player, season) and team, in one pass."""
    rows = _details_with_games(spark, root)
    won = F.coalesce(
        ((F.col("team_id") == F.col("home_team_id")) & (F.col("home_team_wins") == 1))
        | ((F.col("team_id") == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)),
        F.lit(False))
    rows = rows.withColumn("_won_game", F.when(won, F.col("game_id")))
    out = patterns.grouping_summary(
        rows,
        {"player_team": ["player_name", "team_abbreviation"],
         "player_season": ["player_name", "season"],
         "team": ["team_abbreviation"]},
        [F.coalesce(F.sum("pts"), F.lit(0)).cast("long").alias("total_points"),
         F.count_distinct("_won_game").alias("total_wins")])
    return out.select("grouping_set", "player_name", "team_abbreviation", "season",
                      "total_points", "total_wins")


QUESTIONS = {"player_team": "player_team_points", "player_season": "player_season_points",
             "team": "team_wins"}


def game_grouping_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top scorer for a team, top scorer in a season and the team with most wins."""
    summary = game_grouping_summary(spark, root).withColumn(
        "value", F.when(F.col("grouping_set") == "team", F.col("total_wins"))
        .otherwise(F.col("total_points")))
    best = patterns.top_per_group(
        summary.select("grouping_set", "player_name", "team_abbreviation", "season", "value"),
        "grouping_set", "value", ["player_name", "team_abbreviation", "season"])
    question = F.create_map(*[F.lit(x) for kv in QUESTIONS.items() for x in kv])
    return best.select(question[F.col("grouping_set")].alias("question"),
                       "player_name", "team_abbreviation", "season", "value")


def team_best_90_game_wins(spark: SparkSession, root: str) -> DataFrame:
    """Most wins in any 90 consecutive games of a team; every team tied at the maximum."""
    tg = patterns.team_games(_games(spark, root))
    best = patterns.best_rolling_window(tg, "team_id", ["game_date_est", "game_id"],
                                        F.col("won").cast("int"), n=90,
                                        chunk=_month(F.col("game_date_est")))
    return best.select("team_id", F.col("best").alias("max_wins_90"))


def player_longest_scoring_streak(spark: SparkSession, root: str) -> DataFrame:
    """Each player's longest run of consecutive games scoring over 10 points."""
    details = read_table(spark, root, "game_details").select("game_id", "player_id",
                                                             "player_name", "pts")
    games = _games(spark, root).select("game_id", "game_date_est")
    per_game = (_with_games(details, games)
                .groupBy("player_id", "game_id", "game_date_est")
                .agg(F.max("pts").alias("points"), F.min("player_name").alias("player_name")))
    streaks = patterns.longest_streak(per_game, "player_id", ["game_date_est", "game_id"],
                                      F.col("points") > 10, chunk=_month(F.col("game_date_est")),
                                      label="player_name")
    return streaks.select(
        "player_id", "player_name", F.col("longest_streak").cast("long").alias("longest_streak"))


def player_lifecycle_states(spark: SparkSession, root: str) -> DataFrame:
    """Every player's lifecycle state in every season from first season to the latest,
    written one partition per season."""
    seasons = read_table(spark, root, "player_seasons").select("player_name", "season")
    last = seasons.agg(F.max("season")).first()[0]
    states = patterns.lifecycle_backfill(seasons, "player_name", "season", last)
    path = work_dir(spark, "player_states")
    write_snapshot(states, path, "season", rebalance=True)
    return spark.read.schema(LIFECYCLE_DDL).parquet(path).select(
        "player_name", "season", "first_active_season", "last_active_season",
        "yearly_active_state")


# Jobs of this module, by name.
JOBS = (
    "game_details_dedup",
    "game_grouping_summary",
    "game_grouping_leaders",
    "team_best_90_game_wins",
    "player_longest_scoring_streak",
    "player_lifecycle_states",
)
