"""Tests for physical plans: pushdown, column pruning, shuffles and disallowed operators."""

import re

import pytest
from pyspark.sql.functions import col

from gridform import jobs
from gridform.functions.race_ids import matches_race_id
from gridform.plans.form.features import with_form_features
from gridform.plans.history.build import build_history_rows
from gridform.plans.serving.sheets import sheets_from_qualifying
from gridform.sources.feeds import Feeds

LAZY_JOBS = [
    "backfill_serving_form",
    "entrant_recent_history",
    "forecast_picks",
    "forecast_roc_auc",
    "leak_free_features",
    "pit_stop_durations",
    "sheet_gaps_filled",
    "teammate_comparison",
    "threshold_sweep",
    "whole_race_split",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every table as too large to broadcast but no group as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def shuffle_keys(plan: str) -> list[str]:
    matches = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, small_dir, plan_of, job
):
    plan = plan_of(getattr(jobs, job)(spark, small_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_history_join_reuses_feed_partitioning(large, small_dir, plan_of):
    plan = plan_of(build_history_rows(Feeds(large, small_dir)))
    assert shuffle_keys(plan).count("season, round_number, driver") == 3
    assert "Broadcast" not in plan


def test_history_pushes_down_season_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(build_history_rows(Feeds(spark, small_dir)))
    assert all(
        "Equal(season,2022)" in line for line in re.findall("PushedFilters.*", plan)
    )
    assert not re.search("steward_note|published_at|ended_at", plan)


def test_form_features_use_three_shuffles(large, small_dir, plan_of):
    plan = plan_of(with_form_features(jobs.build_race_history(large, small_dir)))
    assert shuffle_keys(plan) == ["constructor_id", "driver", "season, round_number"]


def test_selecting_distinct_history_teams_skips_laps_scan(large, small_dir, plan_of):
    assert "laps" not in plan_of(
        build_history_rows(Feeds(large, small_dir)).select("team").distinct()
    )


def test_race_id_filter_is_pushed_down(spark, small_dir, plan_of):
    sheets_df = sheets_from_qualifying(Feeds(spark, small_dir)).where(
        matches_race_id("2025_17")
    )
    filters = re.findall("PushedFilters.*", plan_of(sheets_df))
    assert len(filters) == 2 and all(
        "EqualTo(round_number,17)" in line for line in filters
    )


def test_lap_summary_avoids_sort(spark, small_dir, plan_of):
    assert "Sort" not in plan_of(jobs.lap_summary(spark, small_dir))


def test_top_three_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        jobs.forecast_top_three(spark, small_dir)
    )


def test_filter_on_job_output_is_pushed_down(spark, small_dir, plan_of):
    driver_df = jobs.driver_recent_form(spark, small_dir).where(col("driver") == "AAA")
    assert "EqualTo(abbreviation,AAA)" in plan_of(driver_df)
