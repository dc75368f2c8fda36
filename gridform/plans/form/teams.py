"""Team form metrics for all seasons, computed directly from the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from gridform.domain import (
    LONG_WINDOW_SIZE,
    RACE_KEY,
    SHORT_WINDOW_SIZE,
    RACE_ENTRY_KEY,
)
from gridform.functions.durations import to_seconds
from gridform.functions.numbers import flush_tiny, flush_tiny_columns
from gridform.operators.groups import WindowFrame, group_rows
from gridform.operators.ranking import with_rank_range
from gridform.plans.form.frames import team_frames, with_pace_delta, with_team_form
from gridform.plans.laps.summary import with_lap_metrics
from gridform.sources.feeds import Feeds


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling pace deltas and reliability over its last 5 and 22 race entries.

    Results with a null team are treated as a single group.
    """
    pace_deltas = with_pace_delta(
        group_rows(
            _get_results_with_lap_times(Feeds(spark, data_dir)), "team", *RACE_KEY
        )
    ).rows()
    form = with_team_form(pace_deltas, "team").rows()
    metric_columns = ["car_pace_delta", *team_frames()]
    return form.select(*RACE_ENTRY_KEY, "team", *metric_columns).withColumns(
        flush_tiny_columns(*metric_columns)
    )


def team_pace_against_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's mean fastest lap with the field average over its last 5 and 22 races.

    Gaps are in seconds, and negative is faster.
    """
    team_races = (
        _get_results_with_lap_times(Feeds(spark, data_dir))
        .filter(col("team").isNotNull())
        .groupBy(*RACE_KEY, "team")
        .agg(
            F.sum(col("fastest_lap_time").cast("double")).alias("lap_total"),
            count("fastest_lap_time").alias("timed_cars"),
        )
    )
    team_avg_lap = try_divide("lap_total", "timed_cars")
    field_avg_lap = try_divide("field_total", "field_cars")
    gaps = (
        group_rows(team_races, *RACE_KEY)
        .stats(field_total=F.sum("lap_total"), field_cars=F.sum("timed_cars"))
        .derive(
            team_seconds=to_seconds(team_avg_lap),
            field_gap=to_seconds(team_avg_lap - field_avg_lap),
        )
    )
    frames = {
        "field_gap_l5": WindowFrame(avg, "field_gap", SHORT_WINDOW_SIZE),
        "field_gap_l22": WindowFrame(avg, "field_gap", LONG_WINDOW_SIZE),
    }
    metric_columns = ["team_seconds", "field_gap", *frames]
    pace = (
        group_rows(gaps.rows(), "team").ordered_by(*RACE_KEY).trailing(**frames).rows()
    )
    return pace.select(*RACE_KEY, "team", *metric_columns).withColumns(
        flush_tiny_columns(*metric_columns)
    )


def teammate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver with their teammates per season, by finishing order and by pace.

    Counts of teammates ahead and behind come from the rank within the team, avoiding a self-join.
    """
    results = _get_results_with_lap_times(Feeds(spark, data_dir)).filter(
        col("team").isNotNull()
    )
    team_races = with_pace_delta(group_rows(results, "team", *RACE_KEY))
    ranked = with_rank_range(
        team_races.stats(placed_cars=count("finish_position")),
        "finish_position",
        "driver",
    )
    has_position = col("finish_position").isNotNull()
    teammates_behind = when(
        has_position, col("placed_cars") - col("last_rank")
    ).otherwise(0)
    teammates_ahead = when(has_position, col("first_rank") - 1).otherwise(0)
    return ranked.groupBy("season", "team", "driver").agg(
        count("*").alias("starts"),
        F.sum(teammates_behind).alias("mates_beaten"),
        F.sum(teammates_ahead).alias("mates_ahead"),
        flush_tiny(avg("car_pace_delta")).alias("mean_pace_delta"),
    )


def _get_results_with_lap_times(feeds: Feeds) -> DataFrame:
    results = feeds.results().select(
        *RACE_ENTRY_KEY, "team", "finish_position", "status"
    )
    return with_lap_metrics(results, feeds.read("laps")).drop("pit_stop_duration")
