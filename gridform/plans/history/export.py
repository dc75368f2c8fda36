"""Export the race history to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridform.functions.durations import format_duration
from gridform.plans.history.build import load_or_build_history
from gridform.plans.run import RunContext
from gridform.sources.csv_files import read_csv
from gridform.sources.schemas import HISTORY_SCHEMA, HISTORY_DURATION_COLUMNS

HISTORY_CSV_SCHEMA = {
    **HISTORY_SCHEMA,
    **dict.fromkeys(HISTORY_DURATION_COLUMNS, "string"),
}


def export_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history to ``history_csv`` with formatted durations, and read those files back.

    The round trip is lossless, except that CSV cannot distinguish empty strings from nulls.
    """
    run = RunContext(spark, data_dir, output_dir)
    durations = {name: format_duration(col(name)) for name in HISTORY_DURATION_COLUMNS}
    csv_dir = run.outputs.csv("history_csv").overwrite(
        load_or_build_history(run).withColumns(durations)
    )
    return read_csv(spark, csv_dir, HISTORY_CSV_SCHEMA)
