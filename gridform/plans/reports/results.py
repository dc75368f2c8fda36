"""Race results aggregated by status, grid position and driver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, max_by

from gridform.domain import HISTORY_SEASONS, RACE_KEY, RACE_ENTRY_KEY, SeasonRange
from gridform.functions.racing import (
    has_dnf_status,
    is_finished,
    is_in_top_n,
    places_gained,
)
from gridform.operators.codes import with_first_seen_codes
from gridform.operators.groups import group_rows
from gridform.plans.form.frames import with_gap_to_pole
from gridform.plans.history.build import build_history_rows
from gridform.sources.feeds import Feeds


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per season and status, with DNFs under the training and serving definitions."""
    status_counts = (
        Feeds(spark, data_dir)
        .results()
        .groupBy("season", coalesce("status", lit("(missing)")).alias("status"))
        .agg(
            count("*").alias("results"),
            count_if(~is_finished()).alias("training_dnfs"),
            count_if(has_dnf_status()).alias("serving_dnfs"),
            count_if(is_in_top_n()).alias("podiums"),
        )
    )
    seasons = group_rows(status_counts, "season").stats(season_results=F.sum("results"))
    return seasons.rows().select(
        "season",
        "status",
        "results",
        (col("results") / col("season_results")).alias("season_share"),
        "training_dnfs",
        "serving_dnfs",
        "podiums",
    )


def grid_podium_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podium rate per circuit and grid position, over all seasons."""
    feeds = Feeds(spark, data_dir)
    grid = feeds.qualifying().select(*RACE_ENTRY_KEY, "grid_position").dropna()
    entries = (
        feeds.results()
        .select(*RACE_ENTRY_KEY, "finish_position")
        .join(grid, RACE_ENTRY_KEY)
    )
    return (
        feeds.in_real_races(entries, "race_results")
        .groupBy("circuit_name", "grid_position")
        .agg(
            *_result_count_aggregates(),
            avg(is_in_top_n().cast("int")).alias("podium_rate"),
            avg(places_gained()).alias("mean_places_gained"),
        )
    )


def driver_season_summary(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Summarize each driver's season: starts, podiums, non-finishes, places gained, gap to pole."""
    entries = build_history_rows(Feeds(spark, data_dir), seasons, with_laps=False)
    return (
        with_gap_to_pole(group_rows(entries, *RACE_KEY))
        .rows()
        .groupBy("season", "driver")
        .agg(
            *_result_count_aggregates(),
            count_if(~is_finished()).alias("non_finishes"),
            avg("finish_position").alias("mean_finish"),
            avg(places_gained()).alias("mean_places_gained"),
            avg("qualifying_gap_to_pole").alias("mean_gap_to_pole"),
            max_by("constructor", "round_number").alias("last_constructor"),
        )
    )


def race_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each race's teams in first-seen order, as a fallback for sources without team IDs.

    The codes are not comparable across races.
    """
    results = Feeds(spark, data_dir).results()
    entries = results.select(
        *RACE_ENTRY_KEY, col("constructor").alias("team_name"), "row_id"
    )
    encoded = with_first_seen_codes(
        entries, RACE_KEY, "team_name", "row_id", "team_code"
    )
    return encoded.select(*RACE_ENTRY_KEY, "team_name", col("team_code").cast("int"))


def _result_count_aggregates() -> list[Column]:
    return [
        count("*").alias("starts"),
        count_if(is_in_top_n(places=1)).alias("wins"),
        count_if(is_in_top_n()).alias("podiums"),
    ]
