"""Build entry sheets from qualifying results, and validate and clean them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, when

from gridform.domain import RACE_KEY
from gridform.functions.durations import to_seconds
from gridform.functions.numbers import finite_or_null
from gridform.functions.race_ids import (
    format_race_id,
    matches_race_id,
    is_well_formed,
    parse_race_id,
)
from gridform.functions.racing import last_segment_time
from gridform.models.saved import load_layout
from gridform.operators.groups import group_rows, nulls_last
from gridform.operators.joins import lookup
from gridform.operators.medians import fill_with_group_medians
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.schemas import SHEET_HEADERS
from gridform.sources.scratch import materialize


def export_entry_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Write the entry sheet for ``race_id``, or for all races, to ``entry_sheets_csv``.

    Each race is written to a single file, sorted by grid position. Times are in seconds and come
    from the last qualifying segment the driver reached.
    """
    run = RunContext(spark, data_dir, output_dir)
    sheets_df = sheets_from_qualifying(run.feeds).filter(matches_race_id(race_id))
    race_groups = group_rows(sheets_df, *RACE_KEY).ordered_by(
        *nulls_last("grid_position"), "row_id"
    )
    lines_df = materialize(race_groups.numbered("sheet_line").rows())
    run.outputs.csv("entry_sheets_csv").overwrite(
        lines_df.repartitionByRange(*RACE_KEY)
        .sortWithinPartitions(*RACE_KEY, "sheet_line")
        .select(*(col(name).alias(header) for name, header in SHEET_HEADERS.items()))
    )
    return lines_df.select(
        "race_id",
        col("sheet_line").cast("int"),
        "driver_id",
        "grid_position",
        "qualifying_time",
        "circuit_name",
    )


def validate_entry_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the entry sheets and write one row per violation to ``sheet_problems``."""
    run = RunContext(spark, data_dir, output_dir)
    race_id = col("race_id")
    driver_id = col("driver_id")
    entrant_groups = group_rows(run.feeds.read("entry_sheets"), "race_id", "driver_id")
    with_schedule_df = lookup(
        entrant_groups.stats(first_row_id=F.min("row_id"))
        .rows()
        .withColumns(parse_race_id(race_id)),
        run.feeds.read("race_schedule").select(*RACE_KEY, "event_name"),
        RACE_KEY,
    )
    is_scheduled = col("event_name").isNotNull()
    has_ids = race_id.isNotNull() & driver_id.isNotNull()
    violation_conditions = {
        "no_driver": driver_id.isNull(),
        "bad_race_id": ~is_well_formed(race_id),
        "unscheduled_race": is_well_formed(race_id) & ~is_scheduled,
        "wrong_circuit": is_scheduled
        & ~col("circuit_name").eqNullSafe(col("event_name")),
        "unknown_circuit": load_layout(run.feeds).circuit_position().isNull(),
        "repeated_entrant": has_ids & (col("row_id") > col("first_row_id")),
        "bad_grid": coalesce("grid_position", lit(0)) < 1,
        "bad_time": coalesce(finite_or_null(col("qualifying_time")), lit(0)) <= 0,
    }
    violations = array(
        *(when(condition, name) for name, condition in violation_conditions.items())
    )
    violations_df = with_schedule_df.select(
        "row_id", explode(violations).alias("problem"), "race_id", "driver_id"
    )
    return run.outputs.table("sheet_problems").overwrite(
        violations_df.dropna(subset="problem")
    )


def sheet_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sheets to one row per entrant and impute nulls with per-sheet medians."""
    imputation_flags = {
        "gap_filled": "qualifying_gap_to_pole",
        "grid_filled": "grid_position",
    }
    entrants_df = get_sheet_entrants(
        Feeds(spark, data_dir).read("entry_sheets")
    ).select(
        "race_id",
        "driver_id",
        *imputation_flags.values(),
        *(
            col(column).isNull().alias(flag)
            for flag, column in imputation_flags.items()
        ),
    )
    return fill_with_group_medians(
        entrants_df, ["race_id"], list(imputation_flags.values())
    ).withColumns(
        {
            flag: col(flag) & col(column).isNotNull()
            for flag, column in imputation_flags.items()
        }
    )


def sheets_from_qualifying(feeds: Feeds) -> DataFrame:
    """Return qualifying results for real races in the ``entry_sheets`` schema, plus race keys."""
    return feeds.in_real_races(feeds.qualifying(), "qualifying_results").select(
        *RACE_KEY,
        "row_id",
        "driver_id",
        "grid_position",
        to_seconds(last_segment_time()).alias("qualifying_time"),
        format_race_id(col("season"), col("round_number")).alias("race_id"),
        "circuit_name",
    )


def has_entrant_key() -> Column:
    """Return whether a sheet row has a non-null ``driver_id`` and a well-formed ``race_id``."""
    return col("driver_id").isNotNull() & is_well_formed(col("race_id"))


def get_sheet_entrants(
    sheets_df: DataFrame, sheet_key: Sequence[str] = ("race_id",)
) -> DataFrame:
    """Deduplicate entrants per ``sheet_key``, keeping the first row, and add the gap to pole.

    The pole time is the fastest time on the sheet, including duplicate rows.
    """
    first_row_columns = ["grid_position", "qualifying_time", "circuit_name"]
    entrants_df = (
        sheets_df.filter(has_entrant_key())
        .withColumn("qualifying_time", finite_or_null(col("qualifying_time")))
        .groupBy(*sheet_key, "driver_id")
        .agg(
            *(min_by(name, "row_id").alias(name) for name in first_row_columns),
            F.min("qualifying_time").alias("fastest_listed"),
        )
    )
    gap_to_pole = (col("qualifying_time") - col("pole_time")).alias(
        "qualifying_gap_to_pole"
    )
    with_pole_df = (
        group_rows(entrants_df, *sheet_key)
        .stats(pole_time=F.min("fastest_listed"))
        .rows()
    )
    return with_pole_df.select(
        *sheet_key, "driver_id", gap_to_pole, "grid_position", "circuit_name"
    )
