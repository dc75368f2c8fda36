"""Point-in-time form snapshots and result history for each car number (``driver_id``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
)

from gridform.domain import (
    HISTORY_SEASONS,
    LONG_WINDOW_SIZE,
    RACE_KEY,
    SHORT_WINDOW_SIZE,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.numbers import flush_tiny_columns, integer_divide
from gridform.functions.race_ids import parse_race_id
from gridform.functions.racing import has_dnf_status
from gridform.operators.asof import join_latest_before
from gridform.operators.groups import WindowFrame, Groups, group_rows
from gridform.operators.joins import lookup
from gridform.operators.sizing import materialize_if_large
from gridform.plans.form.features import build_processed_rows
from gridform.plans.serving.sheets import has_entrant_key
from gridform.sources.feeds import Feeds

# At serving time, these features are rolling means of the processed column with the same name.
_SMOOTHING_WINDOW_SIZES = {
    "avg_racecraft_score_l22": LONG_WINDOW_SIZE,
    "track_specialization_index_l22": LONG_WINDOW_SIZE,
    "recent_car_pace_delta_l5": SHORT_WINDOW_SIZE,
    "team_avg_pace_delta_l22": LONG_WINDOW_SIZE,
    "overall_reliability_rate_l22": LONG_WINDOW_SIZE,
}

# Rows per range-join bucket, sized so that a lookup at the default depth spans at most two buckets.
_BUCKET_ROWS = LONG_WINDOW_SIZE


def backfill_serving_form(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Backfill serving form features for every historical entry, as of just before its race."""
    frames = _snapshot_frames(skip=1)
    snapshot_columns = ["history_rows", *frames]
    # Two drivers can share a car number in a race. Only the first one's frame excludes that race.
    snapshot_groups = (
        _group_by_driver(
            materialize_if_large(build_processed_rows(Feeds(spark, data_dir), seasons))
        )
        .trailing(**frames)
        .numbered("position")
        .derive(history_rows=col("position") - 1)
        .within(*RACE_KEY)
        .stats(snapshot=min_by(struct(*snapshot_columns), "position"))
    )
    mean_columns = flush_tiny_columns(
        "avg_finish_position_l5", *_SMOOTHING_WINDOW_SIZES
    )
    return (
        snapshot_groups.rows()
        .select(*RACE_ENTRY_KEY, "driver_id", "snapshot.*")
        .withColumns(mean_columns)
    )


def entrant_recent_history(
    spark: SparkSession, data_dir: str, depth: int = LONG_WINDOW_SIZE
) -> DataFrame:
    """Return each entrant's last ``depth`` results before their race, ranked most recent first.

    An entrant with no history gets one row of null results with ``recency`` 0. An as-of join finds
    the row number of the car number's latest prior result, then a bucketed range join fetches the
    results up to it. This shuffles one request row per bucket instead of one per result.
    """
    if depth < 1:
        raise ValueError(f"the depth must be at least 1, not {depth}")
    feeds = Feeds(spark, data_dir)
    result_columns = [*RACE_ENTRY_KEY, "place", "status"]
    results_df = feeds.results().withColumnRenamed("finish_position", "place")
    driver_groups = group_rows(
        results_df.select("driver_id", *result_columns), "driver_id"
    ).ordered_by(*RACE_ENTRY_KEY)
    numbered_df = materialize_if_large(driver_groups.numbered("position").rows())

    entrants_df = (
        feeds.read("entry_sheets")
        .filter(has_entrant_key())
        .select("race_id", "driver_id")
    )
    asof_df = join_latest_before(
        entrants_df.distinct().withColumns(parse_race_id(col("race_id"))),
        numbered_df.select("driver_id", *RACE_KEY, "position"),
        key="driver_id",
        time=RACE_KEY,
        sequence="position",
        request_id=["race_id"],
    )
    # The lookup scans its left side twice: once for join key statistics and once for the join.
    asof_df = materialize_if_large(
        asof_df.select("race_id", "driver_id", col("position").alias("newest"))
    )
    end_position = col("newest")
    position = col("position")
    start_position = greatest(end_position - depth + 1, lit(1))
    requests_df = asof_df.withColumn(
        "page",
        explode_outer(
            sequence(_position_bucket(start_position), _position_bucket(end_position))
        ),
    )
    joined_df = lookup(
        requests_df,
        numbered_df.withColumn("page", _position_bucket(position)),
        ["driver_id", "page"],
    )
    recent_df = joined_df.filter(
        end_position.isNull() | position.between(start_position, end_position)
    )
    recency = coalesce(end_position - position + 1, lit(0)).cast("int").alias("recency")
    return recent_df.select("race_id", "driver_id", recency, *result_columns)


def build_form_snapshots(processed: DataFrame) -> DataFrame:
    """Build each car number's serving form features after each entry, numbered by ``position``."""
    frames = _snapshot_frames()
    driver_groups = _group_by_driver(processed).trailing(**frames).numbered("position")
    return driver_groups.rows().select("driver_id", *RACE_KEY, "position", *frames)


def _position_bucket(position: Column) -> Column:
    return integer_divide(position - 1, _BUCKET_ROWS)


def _group_by_driver(processed: DataFrame) -> Groups:
    projected_df = processed.select(
        "driver_id",
        *RACE_ENTRY_KEY,
        "finish_position",
        "status",
        *_SMOOTHING_WINDOW_SIZES,
    )
    return group_rows(projected_df, "driver_id").ordered_by(*RACE_ENTRY_KEY)


def _snapshot_frames(skip: int = 0) -> dict[str, WindowFrame]:
    return {
        "avg_finish_position_l5": WindowFrame(
            avg, "finish_position", SHORT_WINDOW_SIZE, skip
        ),
        "recent_dnf_count_l5": WindowFrame(
            count_if, has_dnf_status(), SHORT_WINDOW_SIZE, skip
        ),
        **{
            name: WindowFrame(avg, name, size, skip)
            for name, size in _SMOOTHING_WINDOW_SIZES.items()
        },
    }
