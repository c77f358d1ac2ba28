"""Expected results of the jobs whose output SQL can state, as independent DuckDB queries.

Each statement reads the raw tables as views under their own names. Tests run
the job in Spark and the statement in DuckDB and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


EXPECTED_SQL: dict[str, str] = _load()
