"""Physical plans: co-located joins, size-checked broadcasts, no Python in the hot path."""

from __future__ import annotations

import pytest

from tessera.operators import star
from tessera.plans import matches
from tessera.plans.catalog import JOBS
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_exchange(spark):
    root = data_root("sf0.001")
    names = matches.ingest_match_tables(spark, root)
    joined = matches.join_player_medals(spark.table(names["match_details"]),
                                        spark.table(names["matches"]),
                                        spark.table(names["medals_matches_players"]))
    with star.co_partitioned_joins(spark):
        plan = plan_of(joined)
        rows = joined.count()
    assert "Exchange" not in plan, plan
    assert rows > 0


def test_medal_lookup_is_broadcast(spark):
    plan = plan_of(JOBS["medal_enrichment"](spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_scans_prune_columns_and_push_filters(spark):
    df = JOBS["most_played_playlist"](spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<match_id:string,playlist_id:string>" in plan
    assert "PushedFilters: [IsNotNull(playlist_id)]" in plan


@pytest.mark.parametrize("name", ["game_grouping_summary", "web_sessions_batch",
                                  "user_growth_accounting", "events_with_devices",
                                  "profit_trend_outliers", "feature_usage_by_cell",
                                  "host_monthly_visitors_approx"])
def test_no_python_evaluation(spark, name):
    plan = plan_of(JOBS[name](spark, data_root("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


# Per-key work must stay spread over keys. (A global maximum over per-key results,
# as in the best 90-game stretch, is a partial aggregate per task and is fine.)
@pytest.mark.parametrize("name", ["web_sessions_batch", "session_length_by_cell",
                                  "player_longest_scoring_streak",
                                  "game_grouping_leaders", "user_lifecycle_daily",
                                  "host_daily_traffic", "duplicate_keys_report",
                                  "game_details_dedup", "column_profile"])
def test_no_single_partition_exchange(spark, name):
    plan = plan_of(JOBS[name](spark, data_root("sf0.001")))
    assert "SinglePartition" not in plan, plan


def test_sessions_are_found_without_joins(spark):
    plan = plan_of(JOBS["web_sessions_batch"](spark, data_root("sf0.001")))
    assert "Join" not in plan, plan


@pytest.mark.parametrize("name", ["game_grouping_summary", "game_grouping_leaders",
                                  "player_longest_scoring_streak"])
def test_games_and_box_scores_are_not_broadcast(spark, name):
    assert "Broadcast" not in plan_of(JOBS[name](spark, data_root("sf0.001")))
