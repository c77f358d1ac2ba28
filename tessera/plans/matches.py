"""Multiplayer-match jobs: typed, partitioned and bucketed ingest, the co-located
player-medal join, broadcast medal enrichment, leader queries and sort layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_date
from tessera.operators import star
from tessera.operators.facts import dedup_by_key
from tessera.session import table_name, work_dir
from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import read_table
from tessera.sources.writers import declare_table, overwrite_table, write_bucketed

BUCKETS = 16
# (partition column, bucketed) of each loaded table; dimensions stay whole.
LAYOUT = {
    "matches": ("mapid", True),
    "match_details": ("team_id", True),
    "medals_matches_players": ("medal_id", True),
    "medals": (None, False),
    "maps": (None, False),
}
JOINED_COLUMNS = ["match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                  "is_team_game", "playlist_id", "completion_date", "mapid", "medal_id", "count"]
LAYOUTS = {
    "unsorted": [],
    "sorted_player": ["_date", "player_gamertag"],
    "sorted_player_match": ["_date", "player_gamertag", "match_id"],
}
# Columns that questions about matches filter by, and files in each layout made for them.
FILTER_COLUMNS = ["completion_date", "player_gamertag", "playlist_id", "mapid"]
LAYOUT_FILES = 64


def _partition_last(ddl: str, part: str | None) -> str:
    cols = [c.strip() for c in ddl.split(",")]
    if part:
        cols = [c for c in cols if c.split()[0] != part] + \
               [c for c in cols if c.split()[0] == part]
    return ", ".join(cols)


def ingest_match_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Declare and load the five match tables; returns their catalog names.

    Facts are partitioned as declared and hash-bucketed by match_id, so later
    joins on match_id read matching buckets without a shuffle.
    """
    base = work_dir(spark, "match_tables")
    names = {}
    for table, (part, bucketed) in LAYOUT.items():
        name = table_name(table)
        declare_table(spark, name, _partition_last(SCHEMAS[table], part), f"{base}/{table}",
                      partition_by=[part] if part else [],
                      bucket_by=["match_id"] if bucketed else [], buckets=BUCKETS)
        raw = read_table(spark, root, table)
        if bucketed:
            write_bucketed(raw, name, "match_id", BUCKETS, [part])
        else:
            overwrite_table(raw.coalesce(1), name)
        names[table] = name
    return names


def match_tables_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the match tables into declared typed tables; rows loaded per table."""
    names = ingest_match_tables(spark, root)
    out = None
    for table, name in names.items():
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows_loaded")) \
            .select(F.lit(table).alias("table_name"), "rows_loaded")
        out = part if out is None else out.unionByName(part)
    return out


def join_player_medals(details: DataFrame, matches: DataFrame, medals: DataFrame,
                       how: str = "inner") -> DataFrame:
    """Player results x match attributes x medals earned, at player-medal grain.

    With ``how='left'`` players without medals stay, with null medal columns.

    Identical rows count once in each input. On tables bucketed by match_id the
    de-duplications and both joins run inside the buckets, with no exchange.
    """
    d = details.dropDuplicates().select("match_id", "player_gamertag", "player_total_kills",
                                        "player_total_deaths")
    m = matches.dropDuplicates().select("match_id", "is_team_game", "playlist_id",
                                        "completion_date", "mapid")
    x = medals.dropDuplicates().select("match_id", "player_gamertag", "medal_id", "count")
    return d.join(m, "match_id").join(x, ["match_id", "player_gamertag"], how) \
        .select(*JOINED_COLUMNS)


def build_joined_table(spark: SparkSession, root: str) -> str:
    """Ingest, join the bucketed tables in place, and store the result; returns its name."""
    names = ingest_match_tables(spark, root)
    joined = join_player_medals(spark.table(names["match_details"]),
                                spark.table(names["matches"]),
                                spark.table(names["medals_matches_players"]))
    out = table_name("joined_matches")
    with star.co_partitioned_joins(spark):
        joined.write.mode("overwrite").option("path", work_dir(spark, "joined_matches")) \
            .saveAsTable(out)
    return out


def match_player_medals_join(spark: SparkSession, root: str) -> DataFrame:
    """Wide fact of player results, match attributes and medals, stored as a table."""
    return spark.table(build_joined_table(spark, root))


def medal_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every earned-medal row with its medal's name, classification and difficulty."""
    earned = read_table(spark, root, "medals_matches_players").dropDuplicates()
    medals = dedup_by_key(read_table(spark, root, "medals"), ["medal_id"]) \
        .select("medal_id", "name", "classification", "difficulty")
    return star.broadcast_enrich(earned, medals, "medal_id", prefix="medal_").select(
        "match_id", "player_gamertag", "medal_id", "count", "medal_name",
        "medal_classification", "medal_difficulty")


def match_performance_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every player's result with map and medal names, players without medals included."""
    def table(name: str) -> DataFrame:
        return read_table(spark, root, name)

    fact = join_player_medals(table("match_details"), table("matches"),
                              table("medals_matches_players"), how="left")
    maps = dedup_by_key(table("maps"), ["mapid"]).select("mapid", "name", "description")
    medals = dedup_by_key(table("medals"), ["medal_id"]).select("medal_id", "name",
                                                                "classification", "difficulty")
    named = star.broadcast_enrich(star.broadcast_enrich(fact, maps, "mapid", prefix="map_"),
                                  medals, "medal_id", prefix="medal_")
    name = table_name("match_performance")
    named.select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                 "is_team_game", "playlist_id", "completion_date", "mapid", "map_name",
                 "map_description", "medal_id", "count", "medal_name", "medal_classification",
                 "medal_difficulty") \
        .write.option("path", work_dir(spark, "match_performance")).saveAsTable(name)
    return spark.table(name)


def player_top_kills_per_game(spark: SparkSession, root: str) -> DataFrame:
    """The player with the highest average kills per game."""
    details = read_table(spark, root, "match_details").dropDuplicates()
    agg = (details.filter(F.col("player_total_kills").isNotNull())
           .groupBy("player_gamertag")
           .agg(F.avg("player_total_kills").alias("avg_kills"),
                F.count(F.lit(1)).alias("games")))
    return agg.orderBy(F.col("avg_kills").desc(), F.col("player_gamertag").asc()).limit(1)


def most_played_playlist(spark: SparkSession, root: str) -> DataFrame:
    """The playlist with the most distinct matches."""
    matches = read_table(spark, root, "matches")
    return star.top_by(matches.filter(F.col("playlist_id").isNotNull()), ["playlist_id"],
                       F.count_distinct("match_id"), "matches")


def map_most_matches(spark: SparkSession, root: str) -> DataFrame:
    """The map with the most distinct matches, with the map's name."""
    top = star.top_by(read_table(spark, root, "matches"), ["mapid"],
                      F.count_distinct("match_id"), "matches")
    maps = dedup_by_key(read_table(spark, root, "maps"), ["mapid"]).select("mapid", "name")
    return top.join(maps, "mapid", "left").select("mapid", "name", "matches")


def map_most_killing_spree(spark: SparkSession, root: str, medal_name: str = "Killing Spree"
                           ) -> DataFrame:
    """The map on which players earned the most medals of one exact name."""
    medal_ids = (read_table(spark, root, "medals").filter(F.col("name") == medal_name)
                 .select("medal_id").distinct())
    earned = read_table(spark, root, "medals_matches_players").dropDuplicates()
    per_match = (earned.join(medal_ids, "medal_id", "left_semi")
                 .groupBy("match_id").agg(F.sum("count").alias("medals")))
    matches = read_table(spark, root, "matches").select("match_id", "mapid").distinct()
    per_map = per_match.join(matches, "match_id").select("mapid", "medals")
    top = star.top_by(per_map, ["mapid"], F.sum("medals"), "medals")
    maps = dedup_by_key(read_table(spark, root, "maps"), ["mapid"]).select("mapid", "name")
    return top.join(maps, "mapid", "left").select("mapid", "name", "medals")


def write_layouts(spark: SparkSession, root: str) -> dict[str, str]:
    """Write the joined fact in three sort layouts of 10 partitions by completion date,
    each as its own table; returns layout -> table name."""
    joined = spark.table(build_joined_table(spark, root))
    names = {}
    for layout, sort_cols in LAYOUTS.items():
        name = table_name(f"matches_{layout}")
        star.write_sorted_layout(joined, work_dir(spark, f"layout_{layout}"), 10,
                                 utc_date(F.col("completion_date")),
                                 [c if c != "_date" else utc_date(F.col("completion_date"))
                                  for c in sort_cols], table=name)
        names[layout] = name
    return names


def match_sorted_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Rows written in each of the three sort layouts."""
    out = None
    for layout, name in write_layouts(spark, root).items():
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows_written")) \
            .select(F.lit(layout).alias("layout"), "rows_written")
        out = part if out is None else out.unionByName(part)
    return out


def layout_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Files, total bytes and rows of each stored sort layout."""
    names = write_layouts(spark, root)
    paths = {layout: spark.sql(f"DESCRIBE FORMATTED {name}")
             .filter(F.col("col_name") == "Location").first()["data_type"]
             for layout, name in names.items()}
    return star.layout_sizes(spark, paths)


def match_filter_layouts(spark: SparkSession, root: str, files: int = LAYOUT_FILES) -> DataFrame:
    """Size of three storage layouts and the files that filters on date, player, playlist or
    map must read in each."""
    fact = join_player_medals(*[read_table(spark, root, name) for name in
                                ("match_details", "matches", "medals_matches_players")])
    path = work_dir(spark, "match_fact")
    fact.write.parquet(path)
    fact = spark.read.schema(fact.schema).parquet(path)
    spread = F.xxhash64("match_id", "player_gamertag")
    names = {layout: table_name(f"matches_{layout}")
             for layout in ("unsorted", "playlist_map", "combined")}
    for layout, sort_by in (("unsorted", []), ("playlist_map", ["playlist_id", "mapid"])):
        star.write_sorted_layout(fact, work_dir(spark, names[layout]), files, spread, sort_by,
                                 table=names[layout])
    star.write_interleaved_layout(fact, work_dir(spark, names["combined"]), files,
                                  FILTER_COLUMNS, names["combined"])
    filters = {c: F.col(c) for c in FILTER_COLUMNS}
    filters["completion_date"] = utc_date(F.col("completion_date"))
    return star.filter_cost(spark, names, filters)


# Jobs of this module, by name.
JOBS = (
    "match_tables_ingest",
    "match_player_medals_join",
    "medal_enrichment",
    "match_performance_fact",
    "player_top_kills_per_game",
    "most_played_playlist",
    "map_most_matches",
    "map_most_killing_spree",
    "match_sorted_layouts",
    "layout_size_report",
    "match_filter_layouts",
)
