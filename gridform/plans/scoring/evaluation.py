"""Evaluate the saved model on historical races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridform.domain import HISTORY_SEASONS, RACE_KEY, RACE_ENTRY_KEY, SeasonRange
from gridform.functions.probabilities import predicted_class
from gridform.functions.racing import podium_label
from gridform.models.inputs import input_value
from gridform.models.saved import load_layout, load_model
from gridform.operators.groups import group_rows
from gridform.operators.metrics import compute_evaluation_metrics
from gridform.operators.reshape import explode_cases
from gridform.operators.sizing import materialize_if_large
from gridform.plans.datasets.splits import build_feature_splits, load_or_build_splits
from gridform.plans.form.features import build_processed_rows
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import materialize

_DISPLAY_COLUMNS = [
    "driver",
    "constructor",
    "race_id",
    "finish_position",
    "probability",
    "is_podium",
]


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test split and return ROC AUC, classification metrics and podium ranking accuracy.

    Row-level predictions are written to ``test_predictions_csv``.
    """
    run = RunContext(spark, data_dir, output_dir)
    model = load_model(run.feeds, model_dir)
    scored_df = materialize(
        model.score(load_or_build_splits(run).test).select(*RACE_KEY, *_DISPLAY_COLUMNS)
    )
    run.outputs.csv("test_predictions_csv").overwrite(
        scored_df.select(*_DISPLAY_COLUMNS)
    )
    return compute_evaluation_metrics(scored_df)


def score_race_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
) -> DataFrame:
    """Score and rank historical race entries and write them with labels to ``history_scores``."""
    run = RunContext(spark, data_dir, output_dir)
    scored_df = (
        load_model(run.feeds, model_dir)
        .score(build_processed_rows(run.feeds, seasons))
        .select(
            *RACE_ENTRY_KEY, "race_id", "constructor", "finish_position", "probability"
        )
    )
    race_groups = group_rows(materialize_if_large(scored_df), *RACE_KEY).ordered_by(
        -col("probability"), "driver"
    )
    ranked_df = race_groups.numbered("race_rank").rows()
    return run.outputs.table("history_scores").overwrite(
        ranked_df.select(
            *scored_df.columns,
            predicted_class(col("probability")).alias("predicted"),
            podium_label().alias("is_podium"),
            col("race_rank").cast("int"),
        )
    )


def align_model_inputs(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Return the saved model's inputs for the test split, one row per entry and feature slot.

    Columns outside the model's input layout are dropped, and missing features default to 0.
    """
    feeds = Feeds(spark, data_dir)
    columns_by_feature = {
        name: {"slot": lit(slot), "value": input_value(name)}
        for name, slot in load_layout(feeds).slots.items()
    }
    inputs_df = build_feature_splits(feeds, seasons).test.select(
        *RACE_ENTRY_KEY, explode_cases("feature_name", columns_by_feature)
    )
    return inputs_df.select(*RACE_ENTRY_KEY, "slot", "feature_name", "value")
