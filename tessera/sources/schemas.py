"""Declared schemas of the workload's raw tables.

Reading with a declared schema, rather than trusting the files, keeps column
types stable across loads and makes a drifted file fail loudly.
"""

# Raw inputs of the warehouse-modelling and web-analytics workload.
_DDL = {
    "web_events": "user_id BIGINT, device_id BIGINT, referrer STRING, host STRING, url STRING, "
                  "event_time STRING",
    "devices": "device_id BIGINT, browser_type STRING, browser_version_major INT, os_type STRING, "
               "device_type STRING",
    "hit_stream": "msg_offset BIGINT, kafka_partition INT, ingest_time TIMESTAMP, value STRING",
    "actor_films": "actor STRING, actorid STRING, film STRING, year INT, votes INT, rating FLOAT, "
                   "filmid STRING",
    "games": "game_id BIGINT, game_date_est DATE, season INT, home_team_id BIGINT, "
             "visitor_team_id BIGINT, pts_home INT, pts_away INT, home_team_wins INT",
    "game_details": "game_id BIGINT, team_id BIGINT, team_abbreviation STRING, team_city STRING, "
                    "player_id BIGINT, player_name STRING, start_position STRING, comment STRING, "
                    "min STRING, fgm INT, fga INT, reb INT, ast INT, pts INT, plus_minus INT",
    "player_seasons": "player_name STRING, age INT, height STRING, weight INT, college STRING, "
                      "country STRING, draft_year STRING, gp INT, pts DOUBLE, reb DOUBLE, "
                      "ast DOUBLE, season INT",
    "matches": "match_id STRING, mapid STRING, is_team_game BOOLEAN, playlist_id STRING, "
               "game_variant_id STRING, is_match_over BOOLEAN, completion_date TIMESTAMP, "
               "match_duration STRING, game_mode STRING, map_variant_id STRING",
    "match_details": "match_id STRING, player_gamertag STRING, spartan_rank INT, total_xp BIGINT, "
                     "player_total_kills INT, player_total_headshots INT, "
                     "player_total_deaths INT, player_total_assists INT, "
                     "player_finished BOOLEAN, did_win BOOLEAN, team_id INT",
    "medals_matches_players": "match_id STRING, player_gamertag STRING, medal_id BIGINT, "
                              "count INT",
    "medals": "medal_id BIGINT, sprite_uri STRING, sprite_left INT, sprite_top INT, "
              "sprite_sheet_width INT, sprite_sheet_height INT, sprite_width INT, "
              "sprite_height INT, classification STRING, description STRING, name STRING, "
              "difficulty INT",
    "maps": "mapid STRING, name STRING, description STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
            "p_retailprice DOUBLE",
}

# Declared schemas as DDL text, which every reader and CREATE TABLE accepts.
SCHEMAS: dict[str, str] = dict(_DDL)


def ddl(name: str) -> str:
    """The declared column list of a raw table, as SQL DDL text."""
    return _DDL[name]
