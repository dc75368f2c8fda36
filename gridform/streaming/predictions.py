"""Streaming predictions for uploaded entry sheet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridform.models.saved import load_model
from gridform.operators.merge import SHARD_COLUMN, NUM_SHARDS, merge_into
from gridform.plans.form.features import load_or_build_processed
from gridform.plans.run import RunContext
from gridform.plans.serving.picks import pick_from_sheets
from gridform.plans.serving.sheet_files import (
    get_accepted_lines,
    validate_sheet_files,
    get_rejected_lines,
)
from gridform.sources.scratch import materialize
from gridform.streaming.runner import StreamOptions, run_stream

# Each file is scored independently, even if another file covers the same race.
_SHEET_KEY = ["file_id", "race_id"]
_PICK_KEY = [*_SHEET_KEY, "pick_number"]
_PICK_COLUMNS = [*_PICK_KEY, "driver_id", "driver_name", "win_probability"]


def stream_sheet_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score each uploaded sheet with the saved model and append its picks to ``live_picks``.

    Invalid rows go to ``live_picks_quarantine``. Micro-batches are merged into the shards of both
    tables round-robin by batch ID, so replaying one after a restart does not create duplicates.
    """
    run = RunContext(spark, data_dir, output_dir)
    picks_table = run.outputs.partitioned_table("live_picks", SHARD_COLUMN)
    quarantine_table = run.outputs.partitioned_table(
        "live_picks_quarantine", SHARD_COLUMN
    )
    model = load_model(run.feeds, model_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        shard = lit(batch_id % NUM_SHARDS).alias(SHARD_COLUMN)
        validated_df = materialize(validate_sheet_files(batch_df))
        rejected_df = get_rejected_lines(validated_df).select("*", shard)
        merge_into(quarantine_table, rejected_df, ["file_id"], lambda df: df.distinct())

        sheets_df = get_accepted_lines(validated_df).withColumnRenamed(
            "line_number", "row_id"
        )
        picks_df = pick_from_sheets(
            run.feeds, sheets_df, load_or_build_processed(run), model, _SHEET_KEY
        )
        picks_df = materialize(picks_df.select(*_PICK_COLUMNS, shard))
        merge_into(
            picks_table, picks_df, ["file_id"], lambda df: df.dropDuplicates(_PICK_KEY)
        )

    uploads_df = run.feeds.stream("sheet_files", options.files_per_batch)
    run_stream(run, "live_picks", uploads_df, score_batch, options)
    return picks_table.read().select(*_PICK_COLUMNS)
