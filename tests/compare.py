"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("web_events", "devices", "hit_stream", "actor_films", "games", "game_details",
          "player_seasons", "matches", "match_details", "medals_matches_players", "medals",
          "maps", "lineitem", "part", "orders", "customer")


def normalize(v):
    if isinstance(v, Row):
        return normalize(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((str(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((normalize(tuple(r)) for r in records), key=lambda r: repr(_coarse(r)))


def close(a, b, rel: float = 1e-6) -> bool:
    """Equal values, with floats equal to a relative tolerance."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(a: list, b: list) -> bool:
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


def duckdb_rows(root: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [x for x in sa - sb][:limit]
    only_b = [x for x in sb - sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
