"""Every job by name, for tools and tests that run jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import (
    actors,
    engagement,
    experiments,
    games,
    matches,
    profit,
    quality,
    sessions,
    streams,
    traffic,
    users,
    web,
)

_MODULES = (actors, games, web, users, quality, matches, profit, experiments, sessions,
            traffic, streams, engagement)


def _collect() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for mod in _MODULES:
        for name in getattr(mod, "JOBS", ()):
            jobs[name] = getattr(mod, name)
    return jobs


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = _collect()
