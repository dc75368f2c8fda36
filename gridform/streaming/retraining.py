"""Streaming retraining of the podium model from the race results feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gridform.domain import RACE_KEY, SEASONS_TO_DATE, SeasonRange, is_at_or_after_race
from gridform.models.boosting import BoostingSettings
from gridform.operators.merge import SHARD_COLUMN, calendar_shard_column, merge_into
from gridform.operators.metrics import class_count_aggregates
from gridform.operators.revisions import get_latest_records
from gridform.plans.datasets.splits import load_or_build_splits
from gridform.plans.form.refresh import update_processed
from gridform.plans.history.build import update_history
from gridform.plans.run import RunContext
from gridform.plans.training.podium import store_test_results, stored_model
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import materialize
from gridform.streaming.runner import StreamOptions, run_stream

log = logging.getLogger(__name__)

_RESULT_KEY = [*RACE_KEY, "abbreviation"]
_TRAINING_LOG_METRICS = ["roc_auc", "accuracy", "podium_accuracy"]
_TRAINING_LOG_SCHEMA = (
    "batch_id bigint, model_version string, fit_rows bigint, test_rows bigint,"
    " roc_auc double, accuracy double, podium_accuracy double"
)


def stream_retrain_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = SEASONS_TO_DATE,
    options: StreamOptions = StreamOptions(),
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Refresh the features and retrain ``podium_model`` whenever race results arrive.

    Returns ``retraining_journal``: one row per model, with its metrics on the test split. The old
    model stays in place until the new one is fully saved. Stage outputs are tagged with their
    micro-batch, so only unfinished stages are rerun after a restart.

    All results are stored, regardless of season. The history is updated only for the races in the
    batch, and features are recomputed from the earliest of those races onward.
    """
    run = RunContext(spark, data_dir, output_dir, seasons)
    received_results = run.outputs.partitioned_table("received_results", SHARD_COLUMN)
    training_log = run.outputs.partitioned_table("retraining_journal", "batch_id")
    results = (
        run.feeds.stream("race_results", options.files_per_batch)
        .filter(col("abbreviation").isNotNull())
        .select("*", calendar_shard_column())
        .drop("steward_note")
    )

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        if not merge_into(
            received_results,
            batch_df,
            _RESULT_KEY,
            lambda df: get_latest_records(df, _RESULT_KEY),
        ):
            return
        run.feeds.substitute("race_results", received_results.read())
        run.outputs.stamp = f"results batch {batch_id}"
        races = materialize(batch_df.select(*RACE_KEY).distinct(), spark)
        if not run.outputs.table("history").exists():
            update_history(run, races)
        if not run.is_fresh("processed"):
            update_processed(
                run,
                is_at_or_after_race(*races.agg(F.min(struct(*RACE_KEY))).first()[0]),
            )
        num_positives, num_negatives = (
            load_or_build_splits(run).fitting.agg(*class_count_aggregates()).first()
        )
        if not (num_positives and num_negatives):
            log.warning("batch %d leaves too few results to train on", batch_id)
            return
        store_test_results(run, stored_model(run, settings))
        metrics = dict(run.outputs.table("test_quality").read().collect())
        log_entry = (
            batch_id,
            run.outputs.output("podium_model").require().name,
            num_positives + num_negatives,
            int(metrics["support_0"] + metrics["support_1"]),
            *(metrics[name] for name in _TRAINING_LOG_METRICS),
        )
        training_log.overwrite_partitions(
            create_literal_df(spark, [log_entry], _TRAINING_LOG_SCHEMA)
        )

    run_stream(run, "retraining", results, retrain, options)
    return (
        training_log.read()
        if training_log.exists()
        else create_literal_df(spark, [], _TRAINING_LOG_SCHEMA)
    )
