"""Parse and validate uploaded entry sheet CSV files, whose headers vary from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    forall,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    trim,
    when,
)

from gridform.functions.numbers import parse_decimal, parse_integer
from gridform.functions.race_ids import is_well_formed
from gridform.functions.text import (
    empty_to_null,
    non_empty_lines,
    split_csv_fields,
    unquote,
)
from gridform.operators.sizing import is_small
from gridform.parallel import run_concurrently
from gridform.plans.run import RunContext
from gridform.sources.schemas import SHEET_HEADERS
from gridform.sources.scratch import materialize

LINE_KEY = ["file_id", "line_number"]


def load_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate every line of the uploaded files. Malformed files do not fail the job.

    Valid lines are written to ``sheet_lines`` and invalid lines to ``sheet_lines_quarantine``.
    """
    run = RunContext(spark, data_dir, output_dir)
    validated_df = materialize(validate_sheet_files(run.feeds.read("sheet_files")))
    run_concurrently(
        spark,
        lambda: run.outputs.table("sheet_lines").overwrite(
            get_accepted_lines(validated_df)
        ),
        lambda: run.outputs.table("sheet_lines_quarantine").overwrite(
            get_rejected_lines(validated_df)
        ),
    )
    return validated_df.select(*LINE_KEY, *SHEET_HEADERS, "verdict")


def validate_sheet_files(files_df: DataFrame) -> DataFrame:
    """Return one row per data line, with its five parsed values and a validation ``verdict``."""
    lines_df = _extract_data_lines(files_df)
    if not is_small(files_df):
        # File sizes can be skewed, so repartition to avoid parsing a large file in a single task.
        lines_df = lines_df.repartition(*LINE_KEY)
    raw_fields_df = lines_df.withColumn(
        "fields", split_csv_fields(col("line_text"))
    ).withColumns(
        {
            f"{name}_text": empty_to_null(
                unquote(get("fields", col("positions")[index]))
            )
            for index, name in enumerate(SHEET_HEADERS)
        }
    )
    parsed_df = raw_fields_df.withColumns(
        {
            "driver_id": parse_integer(col("driver_id_text"), "bigint"),
            "grid_position": parse_integer(col("grid_position_text"), "int"),
            "qualifying_time": parse_decimal(col("qualifying_time_text")),
            "race_id": col("race_id_text"),
            "circuit_name": col("circuit_name_text"),
        }
    )
    validation_status = (
        when(col("positions").isNull(), "bad_header")
        .when(col("driver_id").isNull(), "bad_driver")
        .when(~is_well_formed(col("race_id")), "bad_race_id")
        .when(
            _is_unparseable("grid_position") | _is_unparseable("qualifying_time"),
            "bad_number",
        )
        .otherwise("ok")
    )
    return parsed_df.select(
        *LINE_KEY,
        "file_name",
        "line_text",
        *SHEET_HEADERS,
        validation_status.alias("verdict"),
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") == "ok").select(*LINE_KEY, *SHEET_HEADERS)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(col("verdict") != "ok")
    return rejected_df.select(*LINE_KEY, "file_name", "line_text", "verdict")


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into its data lines.

    ``positions`` holds the indices of the five required columns, or null if the header is invalid.
    """
    header = transform(
        split_csv_fields(get("lines", 0)), lambda name: trim(unquote(name))
    )
    required_names = lit(list(SHEET_HEADERS.values()))
    header_names = col("names")
    is_valid_header = forall(
        required_names,
        lambda n: size(header_names) - size(array_remove(header_names, n)) == 1,
    )
    positions = transform(
        required_names, lambda name: array_position(header_names, name).cast("int") - 1
    )
    return (
        files_df.withColumn("lines", non_empty_lines(col("csv_text")))
        .withColumn("names", header)
        .withColumn("positions", when(is_valid_header, positions))
        .select(
            "file_id",
            "file_name",
            "positions",
            posexplode_outer("lines").alias("line_number", "line_text"),
        )
        .filter(col("line_number") > 0)
    )


def _is_unparseable(column_name: str) -> Column:
    return col(f"{column_name}_text").isNotNull() & col(column_name).isNull()
