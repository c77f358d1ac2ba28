"""Actor dimension jobs: yearly tiers, cumulative snapshots and tier history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dimensions as dim
from tessera.session import table_name, work_dir
from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import partition_exists, read_partition_or_none, read_table
from tessera.sources.writers import (
    declare_table,
    overwrite_table,
    write_partitioned,
    write_snapshot,
)

FIRST_YEAR = 1970
LAST_YEAR = 2021

SNAPSHOT_DDL = ("actorid STRING, actor STRING, "
                "films ARRAY<STRUCT<film: STRING, votes: INT, rating: FLOAT, filmid: STRING>>, "
                "quality_class STRING, is_active BOOLEAN, current_year INT")
SNAPSHOT_COLUMNS = ["actorid", "current_year", "actor", "films", "quality_class", "is_active"]
HISTORY_COLUMNS = ["actorid", "start_year", "actor", "quality_class", "is_active", "end_year",
                   "current_year"]


def _films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_films")


def _read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_DDL).parquet(path)


def actor_year_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's year rated by the mean rating of that year's films, with its tier."""
    t = dim.yearly_tiers(_films(spark, root))
    return t.select("actorid", "year", "actor", "films", "avg_rating", "quality_class")


def build_snapshots(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                    last: int = LAST_YEAR) -> str:
    """Write every yearly snapshot in one pass, one partition per year; returns the path."""
    path = work_dir(spark, "actor_snapshots")
    snaps = dim.cumulate_backfill(_films(spark, root), first, last)
    write_snapshot(snaps.select(*SNAPSHOT_COLUMNS), path, "current_year", rebalance=True)
    return path


def actor_snapshots_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly cumulative snapshot 1970-2021, built without a loop over years."""
    path = build_snapshots(spark, root)
    return _read_snapshots(spark, path).select(*SNAPSHOT_COLUMNS)


def advance_year(spark: SparkSession, films_path: str, path: str, year: int) -> None:
    """Write one year's snapshot, replacing that year's partition and no other.

    ``films_path`` holds the films partitioned by year, so only that year's are read.
    """
    films = read_partition_or_none(spark, films_path, "year", year, SCHEMAS["actor_films"])
    if films is None:
        films = spark.createDataFrame([], SCHEMAS["actor_films"])
    prev = read_partition_or_none(spark, path, "current_year", year - 1, SNAPSHOT_DDL)
    snap = dim.cumulate_step(prev, films, year).select(*SNAPSHOT_COLUMNS)
    write_snapshot(snap, path, "current_year")


def actor_yearly_cumulate(spark: SparkSession, root: str, path: str | None = None,
                          resume: bool = False) -> DataFrame:
    """Advance the snapshot one year at a time, 1970-2021; returns the 2021 snapshot.

    A run over an existing table ``path`` replaces every year. With ``resume``,
    years that an interrupted run has written are kept.
    """
    path = path or work_dir(spark, "actor_yearly")
    films_path = work_dir(spark, "films_by_year")
    write_partitioned(_films(spark, root), films_path, "year")
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        if not (resume and partition_exists(spark, path, "current_year", year)):
            advance_year(spark, films_path, path, year)
    last = read_partition_or_none(spark, path, "current_year", LAST_YEAR, SNAPSHOT_DDL)
    if last is None:
        last = spark.createDataFrame([], SNAPSHOT_DDL)
    return last.select(*SNAPSHOT_COLUMNS)


def _tiers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly snapshot without its films, which no history needs."""
    return dim.cumulate_backfill(_films(spark, root), FIRST_YEAR, LAST_YEAR).select(
        "actorid", "current_year", "actor", "quality_class", "is_active")


def _history(snaps: DataFrame, as_of: int) -> DataFrame:
    return dim.scd2_backfill(snaps, ["quality_class", "is_active"], as_of=as_of,
                             carry=["actor"]).select(*HISTORY_COLUMNS)


def actor_tier_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of (tier, activity) from the yearly snapshots, as of 2021."""
    return _history(_tiers_by_year(spark, root), LAST_YEAR)


def actor_tier_history_single(spark: SparkSession, root: str, snapshots: str | None = None,
                              history: str = "actor_quality_history") -> DataFrame:
    """Type-2 history of the tier alone, read from the snapshot table by name.

    ``snapshots`` names an existing snapshot table; without it, one is built. The
    ``history`` table is declared by the first run and overwritten by later ones.
    """
    if snapshots is None:
        snapshots = table_name("actors")
        spark.catalog.createTable(snapshots, path=build_snapshots(spark, root), source="parquet")
        spark.catalog.recoverPartitions(snapshots)
    if not spark.catalog.tableExists(history):
        declare_table(spark, history,
                      "actorid STRING, start_year INT, quality_class STRING, end_year INT",
                      work_dir(spark, "actors_history"))
    overwrite_table(dim.scd2_backfill(spark.table(snapshots), ["quality_class"]), history)
    return spark.table(history)


def actor_tier_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Extend the 2020 history to 2021 from last year's history and the 2021 snapshot only."""
    snaps = _tiers_by_year(spark, root)
    prev_path = work_dir(spark, "actors_history_2020")
    _history(snaps, LAST_YEAR - 1).write.parquet(prev_path)
    prev = spark.read.parquet(prev_path)
    this_year = snaps.filter(F.col("current_year") == LAST_YEAR)
    out = dim.scd2_step(prev, this_year, ["quality_class", "is_active"], LAST_YEAR,
                        carry=["actor"]).select(*HISTORY_COLUMNS)
    out_path = work_dir(spark, "actors_history_2021")
    out.write.parquet(out_path)
    return spark.read.parquet(out_path)


def film_cast_standing(spark: SparkSession, root: str) -> DataFrame:
    """How many of each film's cast were stars, good, average, bad or new the year before."""
    films = _films(spark, root)
    cast = films.filter(F.col("actorid").isNotNull()).select("filmid", "year", "actorid").distinct()
    history = actor_tier_history_backfill(spark, root).select("actorid", "quality_class",
                                                              "start_year", "end_year")
    # An actor has a few runs at most, and no two cover one year.
    standing = cast.join(history, (cast["actorid"] == history["actorid"])
                         & (F.col("year") - 1).between(F.col("start_year"), F.col("end_year")),
                         "left").select("filmid", "year", "quality_class")
    counts = standing.groupBy("filmid", "year").agg(
        F.count(F.lit(1)).alias("cast_size"),
        *[F.count_if(F.col("quality_class") == tier).alias(name) for tier, name in
          (("star", "stars"), ("good", "good"), ("average", "average"), ("bad", "bad"))],
        F.count_if(F.col("quality_class").isNull()).alias("newcomers"))
    titles = films.groupBy("filmid", "year").agg(F.min("film").alias("film"))
    return titles.join(counts, ["filmid", "year"]).select(
        "filmid", "year", "film", "cast_size", "stars", "good", "average", "bad", "newcomers")


# Jobs of this module, by name.
JOBS = (
    "actor_year_tiers",
    "actor_snapshots_backfill",
    "actor_yearly_cumulate",
    "actor_tier_history_backfill",
    "actor_tier_history_single",
    "actor_tier_history_incremental",
    "film_cast_standing",
)
