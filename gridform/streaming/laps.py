"""Streaming aggregations over the lap feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.durations import to_seconds
from gridform.functions.racing import pit_time_delta
from gridform.operators.merge import SHARD_COLUMN, calendar_shard_column, merge_into
from gridform.operators.revisions import get_latest_records
from gridform.plans.run import RunContext
from gridform.sources.scratch import materialize
from gridform.streaming.repeats import deduplicate_batch
from gridform.streaming.runner import StreamOptions, run_stream

_MIN_COLUMNS = ["fastest_lap_time", "pit_stop_duration"]
_LAST_LAP_COLUMNS = ["last_lap_number", "last_row_id", "last_lap_time", "last_ended_at"]
_WINDOW_KEY = [*RACE_KEY, "window_start"]
_COUNT_COLUMNS = ["records", "timed_records", "pit_entries"]


def stream_lap_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each race entry's fastest lap, pit time and latest lap in ``live_lap_summary``."""
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.partitioned_table("live_lap_summary", SHARD_COLUMN)
    laps_df = (
        run.feeds.stream("laps", options.files_per_batch)
        .filter(col("driver").isNotNull())
        .select(
            calendar_shard_column(),
            *RACE_ENTRY_KEY,
            col("lap_time").alias("fastest_lap_time"),
            to_seconds(pit_time_delta()).alias("pit_stop_duration"),
            *(
                col(name.removeprefix("last_")).alias(name)
                for name in _LAST_LAP_COLUMNS
            ),
        )
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into(table, batch_df, RACE_ENTRY_KEY, _summarise_laps)

    run_stream(run, "live_lap_summary", laps_df, merge_batch, options)
    return table.read().drop(SHARD_COLUMN, "last_row_id")


def stream_lap_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    window: str = "5 minutes",
) -> DataFrame:
    """Maintain lap time and pit entry metrics per race and window in ``live_lap_windows``.

    Uses tumbling windows on ``ended_at``. Redelivered records are deduplicated however late they
    arrive, which requires tracking every ``row_id`` as one bit in ``seen_lap_ids``.
    """
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.partitioned_table("live_lap_windows", SHARD_COLUMN)
    seen_ids = run.outputs.partitioned_table("seen_lap_ids", SHARD_COLUMN)
    if table.exists() and not seen_ids.exists():
        raise FileNotFoundError(
            f"cannot resume without {seen_ids.folder}; use a new output folder"
        )
    laps_df = run.feeds.stream("laps", options.files_per_batch).select(
        "row_id", *RACE_KEY, "ended_at", "lap_time", "pit_in_time"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates_df = _aggregate_by_window(
            deduplicate_batch(batch_df, batch_id, seen_ids), window
        )
        updates_df = aggregates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        merge_into(
            table, materialize(updates_df, spark), _WINDOW_KEY, _merge_window_aggregates
        )

    run_stream(run, "live_lap_windows", laps_df, merge_batch, options)
    return table.read().select(
        *_WINDOW_KEY,
        *_COUNT_COLUMNS,
        to_seconds(col("best_time")).alias("best_seconds"),
        to_seconds(try_divide("total_time", "timed_records")).alias("mean_seconds"),
    )


def _aggregate_by_window(laps_df: DataFrame, window: str) -> DataFrame:
    aggregates = {
        "records": count("*"),
        "timed_records": count("lap_time"),
        "pit_entries": count("pit_in_time"),
        "total_time": F.sum(col("lap_time").cast("double")),
        "best_time": F.min("lap_time"),
    }
    return (
        laps_df.groupBy(*RACE_KEY, F.window("ended_at", window))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            calendar_shard_column(),
            *RACE_KEY,
            col("window.start").alias("window_start"),
            *aggregates,
        )
    )


def _merge_window_aggregates(intervals: DataFrame) -> DataFrame:
    """Merge stored and incoming window aggregates without double counting a replayed batch.

    A stored row with a replayed batch's ID already includes that batch, so its record count is at
    least as high. Deduplication therefore keeps the row with the highest count.
    """
    deduplicated_df = get_latest_records(
        intervals, [*_WINDOW_KEY, "batch_id"], "records"
    )
    return deduplicated_df.groupBy(SHARD_COLUMN, *_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "total_time")),
        F.min("best_time").alias("best_time"),
        F.max("batch_id").alias("batch_id"),
    )


def _summarise_laps(rows: DataFrame) -> DataFrame:
    summary_df = rows.groupBy(SHARD_COLUMN, *RACE_ENTRY_KEY).agg(
        *(F.min(name).alias(name) for name in _MIN_COLUMNS),
        F.max(struct(*_LAST_LAP_COLUMNS)).alias("last"),
    )
    return summary_df.select(SHARD_COLUMN, *RACE_ENTRY_KEY, *_MIN_COLUMNS, "last.*")
