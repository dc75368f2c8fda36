"""Lap metrics per race entry, and pit stop durations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    first,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

from gridform.domain import RACE_ENTRY_KEY
from gridform.functions.durations import to_seconds
from gridform.functions.racing import pit_time_delta
from gridform.operators.groups import WindowFrame, group_rows
from gridform.sources.feeds import Feeds


def lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lap count, fastest lap and minimum pit time delta for each race entry.

    Superseded records are included. Distinct lap numbers are tracked in 64-bit bitmaps, so an
    entry's laps are pre-aggregated before the shuffle, which a distinct count would prevent.
    """
    bucket = shiftright("lap_number", 6)
    bit_position = pmod("lap_number", lit(64))
    lap_bitmaps = (
        Feeds(spark, data_dir)
        .read("laps")
        .filter(col("driver").isNotNull())
        .groupBy(*RACE_ENTRY_KEY, bucket)
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("bigint"), bit_position)
            ).alias("laps"),
            F.min("lap_time").alias("lap_time"),
            _first_fastest_lap().alias("lap_number"),
            F.min(pit_time_delta()).alias("pit_figure"),
        )
    )
    return lap_bitmaps.groupBy(*RACE_ENTRY_KEY).agg(
        F.sum(bit_count("laps")).alias("lap_count"),
        F.min("lap_time").alias("fastest_lap_time"),
        _first_fastest_lap().alias("fastest_lap_number"),
        to_seconds(F.min("pit_figure")).alias("pit_stop_duration"),
    )


def pit_stop_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pit stop, from pit entry to the first subsequent exit on that lap or the next.

    ``stop_seconds`` is null if there is no matching pit exit.
    """
    pit_laps = (
        Feeds(spark, data_dir)
        .laps()
        .select(*RACE_ENTRY_KEY, "lap_number", "pit_in_time", "pit_out_time")
        .dropna(how="all", subset=["pit_in_time", "pit_out_time"])
    )
    has_pit_entry = col("pit_in_time").isNotNull()
    next_row_frame = WindowFrame(
        first, struct("lap_number", "pit_out_time"), rows=1, skip=1
    )
    laps = (
        group_rows(pit_laps, *RACE_ENTRY_KEY)
        .ordered_by(-col("lap_number").cast("bigint"))
        .trailing(next=next_row_frame)
        .ordered_by("lap_number")
        .running_sum(stop_number=has_pit_entry.cast("int"))
        .rows()
    )
    is_next_lap = col("next.lap_number") - 1 == col("lap_number")
    exit_time = least(
        _valid_pit_exit_time(col("pit_out_time")),
        _valid_pit_exit_time(when(is_next_lap, col("next.pit_out_time"))),
    )
    return laps.filter(has_pit_entry).select(
        *RACE_ENTRY_KEY,
        "lap_number",
        col("stop_number").cast("int"),
        to_seconds(exit_time - col("pit_in_time")).alias("stop_seconds"),
    )


def with_lap_metrics(entries: DataFrame, laps: DataFrame) -> DataFrame:
    """Add ``fastest_lap_time`` and ``pit_stop_duration`` from the raw laps; null if unmatched."""
    lap_metrics = laps.groupBy(*RACE_ENTRY_KEY).agg(
        F.min("lap_time").alias("fastest_lap_time"),
        to_seconds(F.min(pit_time_delta())).alias("pit_stop_duration"),
    )
    return entries.join(lap_metrics, RACE_ENTRY_KEY, "left")


def _first_fastest_lap() -> Column:
    """Return the number of the fastest lap, breaking ties by the earliest lap.

    Time and lap number are packed into one decimal; a struct would force a sort of all laps.
    """
    ordering_key = col("lap_time").cast("decimal(20)") * 2**32 + col("lap_number")
    return min_by("lap_number", ordering_key)


def _valid_pit_exit_time(exit_time: Column) -> Column:
    return when(exit_time > col("pit_in_time"), exit_time)
