"""Streaming jobs that maintain live tables from the race and qualifying feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    min_by,
    struct,
    when,
)

from gridform.domain import (
    LONG_WINDOW_SIZE,
    RACE_KEY,
    SHORT_WINDOW_SIZE,
    RACE_ENTRY_KEY,
)
from gridform.functions.racing import best_segment_time, is_finished
from gridform.operators.groups import group_rows
from gridform.operators.joins import lookup
from gridform.operators.merge import SHARD_COLUMN, calendar_shard_column, merge_into
from gridform.operators.ranking import top_k, with_rank_range
from gridform.operators.reshape import union_by_name
from gridform.operators.revisions import get_latest_records
from gridform.operators.sizing import materialize_if_large
from gridform.plans.form.frames import with_gap_to_pole
from gridform.plans.run import RunContext
from gridform.streaming.runner import StreamOptions, run_stream


def stream_gap_to_pole(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the qualifying order and gaps to pole in ``live_qualifying``.

    A race is re-ranked whenever one of its qualifying times arrives or is deleted.
    """
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.partitioned_table("live_qualifying", SHARD_COLUMN)
    qualifying_times = read_session_stream(run, "qualifying_results", options).select(
        calendar_shard_column(),
        *RACE_ENTRY_KEY,
        "row_id",
        best_segment_time().alias("qualifying_time"),
    )

    def rank_qualifying_times(df: DataFrame) -> DataFrame:
        latest = get_latest_records(
            df.select(*qualifying_times.columns), RACE_ENTRY_KEY
        )
        races = with_gap_to_pole(group_rows(latest, *RACE_KEY))
        time_rank = when(
            col("qualifying_time").isNotNull(), col("first_rank").cast("int")
        )
        return with_rank_range(races, "qualifying_time", "driver").select(
            *qualifying_times.columns,
            col("qualifying_gap_to_pole").alias("gap_to_pole"),
            time_rank.alias("time_rank"),
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into(table, batch_df, RACE_KEY, rank_qualifying_times)

    run_stream(run, "live_qualifying", qualifying_times, merge_batch, options)
    return table.read().drop(SHARD_COLUMN, "row_id")


def stream_race_qualifying_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join both feeds into one row per race entry in ``live_starts``, regardless of arrival order.

    A stream-stream join cannot retract a row that is corrected later. Instead, each entry stores
    the latest revision of each side in a struct column. An entry is returned only once its race
    result has arrived.
    """
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.partitioned_table("live_starts", SHARD_COLUMN)
    race = struct("row_id", col("place").alias("finish_position"), "status")
    qualifying = struct(
        "row_id",
        col("place").alias("grid_position"),
        best_segment_time().alias("qualifying_time"),
    )
    updates = union_by_name(
        read_session_stream(run, f"{side}_results", options).select(
            calendar_shard_column(), *RACE_ENTRY_KEY, revision.alias(side)
        )
        for side, revision in (("race", race), ("qualifying", qualifying))
    )

    def get_latest_per_side(df: DataFrame) -> DataFrame:
        aggregates = (
            F.max(name).alias(name) for name in ("circuit_name", "race", "qualifying")
        )
        return df.groupBy(SHARD_COLUMN, *RACE_ENTRY_KEY).agg(*aggregates)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scheduled = lookup(batch_df, run.feeds.races(), RACE_KEY, "inner")
        merge_into(
            table, materialize_if_large(scheduled), RACE_ENTRY_KEY, get_latest_per_side
        )

    run_stream(run, "live_starts", updates, merge_batch, options)
    race_entries = table.read().filter(col("race").isNotNull())
    return race_entries.select(
        *RACE_ENTRY_KEY, "circuit_name", "race.*", "qualifying.*"
    ).drop("row_id")


def stream_driver_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each driver's current form in ``live_driver_form``.

    A driver's row also stores their latest 22 results. No other state is needed: results are
    updated but never deleted, so a result that has left the window cannot re-enter it. Each
    micro-batch upserts only the drivers it contains.
    """
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.table("live_driver_form")
    results = read_session_stream(run, "race_results", options).select(
        "driver", array(_result_struct()).alias("recent_results")
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not table.exists():
            table.overwrite(_compute_current_form(batch_df))
            return
        existing_df = lookup(
            table.read(), batch_df.select("driver").distinct(), ["driver"], "semi"
        )
        table.upsert(
            _compute_current_form(union_by_name([existing_df, batch_df])), ["driver"]
        )

    run_stream(run, "live_driver_form", results, merge_batch, options)
    return table.read().drop("recent_results")


def read_session_stream(
    run: RunContext, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read a session feed as a stream, dropping rows with a null ``driver``."""
    stream_df = run.feeds.stream(table_name, options.files_per_batch)
    return stream_df.withColumnRenamed("abbreviation", "driver").filter(
        col("driver").isNotNull()
    )


def _result_struct() -> Column:
    return struct(*RACE_KEY, "row_id", "place", "status")


def _compute_current_form(df: DataFrame) -> DataFrame:
    latest = get_latest_records(
        df.select("driver", inline("recent_results")), RACE_ENTRY_KEY
    )
    recent = top_k(
        latest,
        ["driver"],
        [desc(name) for name in RACE_KEY],
        LONG_WINDOW_SIZE,
        "recency",
    )
    in_short_window = col("recency") <= SHORT_WINDOW_SIZE
    return recent.groupBy("driver").agg(
        *(min_by(name, "recency").alias(f"last_{name}") for name in RACE_KEY),
        avg(when(in_short_window, col("place"))).alias("avg_finish_position_l5"),
        count_if(in_short_window & ~is_finished()).alias("recent_dnf_count_l5"),
        avg(is_finished().cast("int")).alias("finish_rate_l22"),
        collect_list(_result_struct()).alias("recent_results"),
    )
