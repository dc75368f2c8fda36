"""Individual driver form metrics, computed over all seasons directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from gridform.domain import RACE_KEY, SHORT_WINDOW_SIZE, RACE_ENTRY_KEY
from gridform.functions.numbers import flush_tiny_columns
from gridform.functions.racing import places_gained
from gridform.operators.groups import WindowFrame, group_rows
from gridform.operators.ranking import top_k
from gridform.operators.revisions import get_latest_records
from gridform.plans.form.frames import (
    racecraft_frames,
    recent_form_frames,
    with_track_index,
)
from gridform.plans.history.build import with_qualifying
from gridform.sources.feeds import Feeds


def driver_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's rolling mean finish position and DNF count over five starts."""
    results = (
        Feeds(spark, data_dir)
        .results()
        .select(*RACE_ENTRY_KEY, "finish_position", "status")
    )
    frames = recent_form_frames()
    driver_groups = (
        group_rows(results, "driver").ordered_by(*RACE_KEY).numbered("start_number")
    )
    form = driver_groups.trailing(**frames).rows()
    return form.select(*RACE_ENTRY_KEY, col("start_number").cast("int"), *frames)


def driver_racecraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's rolling mean of places gained from grid to finish over 22 starts."""
    feeds = Feeds(spark, data_dir)
    entries = with_qualifying(feeds.results(), feeds.qualifying())
    positions = entries.select(*RACE_ENTRY_KEY, "grid_position", "finish_position")
    frames = racecraft_frames()
    form = (
        group_rows(positions, "driver").ordered_by(*RACE_KEY).trailing(**frames).rows()
    )
    return form.select(
        *RACE_ENTRY_KEY, places_gained().alias("racecraft_score"), *frames
    )


def track_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a driver's last 22 finishes at a circuit with their all-time mean there."""
    driver_circuit_groups = group_rows(
        _get_scheduled_race_results(Feeds(spark, data_dir)), "driver", "circuit_name"
    )
    metric_cols = ["circuit_mean_finish", "track_specialization_index_l22"]
    return (
        with_track_index(
            driver_circuit_groups.ordered_by(*RACE_KEY).numbered("visit_number")
        )
        .rows()
        .select(
            *RACE_ENTRY_KEY,
            "circuit_name",
            col("visit_number").cast("int"),
            *metric_cols
        )
        .withColumns(flush_tiny_columns(*metric_cols))
    )


def season_form_leaders(
    spark: SparkSession, data_dir: str, leaders: int = 10
) -> DataFrame:
    """List the drivers who ended each season with the best mean finish over five starts."""
    frames = {
        "placed_starts": WindowFrame(count, "finish_position", SHORT_WINDOW_SIZE),
        "avg_finish_position_l5": WindowFrame(
            avg, "finish_position", SHORT_WINDOW_SIZE
        ),
    }
    driver_groups = group_rows(
        _get_scheduled_race_results(Feeds(spark, data_dir)), "driver"
    )
    form = driver_groups.ordered_by(*RACE_KEY).trailing(**frames)
    season_end_form = get_latest_records(
        form.rows(), ["season", "driver"], version="round_number"
    )
    rank_order = ["avg_finish_position_l5", desc("placed_starts"), "driver"]
    eligible_drivers = season_end_form.filter(col("placed_starts") > 0)
    return top_k(eligible_drivers, ["season"], rank_order, leaders, "form_rank").select(
        "season", "form_rank", "driver", *frames
    )


def _get_scheduled_race_results(feeds: Feeds) -> DataFrame:
    return feeds.in_real_races(
        feeds.results().select(*RACE_ENTRY_KEY, "finish_position"), "race_results"
    )
