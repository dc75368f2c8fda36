"""Streaming confusion matrices for the forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridform.domain import RACE_ENTRY_KEY
from gridform.functions.racing import podium_label
from gridform.operators.merge import SHARD_COLUMN, calendar_shard_column, merge_into
from gridform.operators.metrics import confusion_matrix_aggregates
from gridform.operators.reshape import union_by_name
from gridform.operators.revisions import get_latest_records
from gridform.plans.forecasts.outcomes import is_valid_probability
from gridform.plans.run import RunContext
from gridform.streaming.runner import StreamOptions, run_stream
from gridform.streaming.sessions import read_session_stream

_FORECAST_KEY = [*RACE_ENTRY_KEY, "model_name"]


def stream_forecast_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain confusion matrix counts and pending forecast counts per model and season.

    ``live_forecast_ledger`` stores the latest forecasts and results; result rows have a null model
    name. ``live_confusion`` stores the counts for each ledger shard. Counts are recomputed whenever
    a shard changes, so superseded forecasts and results no longer contribute.
    """
    run = RunContext(spark, data_dir, output_dir)
    ledger = run.outputs.partitioned_table("live_forecast_ledger", SHARD_COLUMN)
    confusion_table = run.outputs.partitioned_table("live_confusion", SHARD_COLUMN)
    forecasts_df = run.feeds.stream("forecasts", options.files_per_batch).drop(
        "issued_at"
    )
    results_df = read_session_stream(run, "race_results", options).select(
        *RACE_ENTRY_KEY, "row_id", podium_label("place").alias("is_podium")
    )
    updates_df = union_by_name([forecasts_df, results_df]).select(
        "*", calendar_shard_column()
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changed_shards = merge_into(
            ledger,
            batch_df,
            RACE_ENTRY_KEY,
            lambda df: get_latest_records(df, _FORECAST_KEY),
        )
        confusion_table.overwrite_partitions(
            _count_outcomes(ledger.read(changed_shards)), also_clear=changed_shards
        )

    run_stream(run, "live_confusion", updates_df, merge_batch, options)
    totals = (
        F.sum(name).alias(name) for name in ("pending", *confusion_matrix_aggregates())
    )
    return confusion_table.read().groupBy("model_name", "season").agg(*totals)


def _count_outcomes(ledger_df: DataFrame) -> DataFrame:
    outcomes_df = ledger_df.filter(col("model_name").isNull()).select(
        *RACE_ENTRY_KEY, "is_podium"
    )
    forecasts_df = ledger_df.filter(is_valid_probability()).drop("is_podium")
    return (
        forecasts_df.join(outcomes_df, RACE_ENTRY_KEY, "left")
        .groupBy(SHARD_COLUMN, "model_name", "season")
        .agg(
            count_if(col("is_podium").isNull()).alias("pending"),
            *(expr.alias(name) for name, expr in confusion_matrix_aggregates().items()),
        )
    )
