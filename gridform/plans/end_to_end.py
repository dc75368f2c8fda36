"""Entry point for running the full pipeline."""

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridform.domain import HISTORY_SEASONS, SeasonRange
from gridform.models.boosting import BoostingSettings
from gridform.plans.history.build import SESSION_TABLES
from gridform.plans.run import RunContext
from gridform.plans.serving.picks import store_predictions
from gridform.plans.serving.prediction_input import ENTRANT_KEY
from gridform.plans.training.podium import (
    chosen_settings,
    store_test_results,
    stored_model,
)

_INPUTS = [*SESSION_TABLES, "entry_sheets", "driver_codes"]


def sessions_to_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Build history, features and splits, train a model, and select picks for each entry sheet.

    Each stage writes to the output directory. An interrupted job resumes after the last stage
    completed with the same input files, seasons and settings.
    """
    run = RunContext(spark, data_dir, output_dir, seasons)
    run.feeds.check(*_INPUTS)
    settings = settings or chosen_settings(run)
    run.outputs.stamp = _compute_input_fingerprint(run, settings)

    model = stored_model(run, settings)
    if not run.outputs.table("test_quality").exists():
        store_test_results(run, model)
    if not run.outputs.csv("predictions_csv").exists():
        store_predictions(run, model)
    return (
        run.outputs.table("predictions")
        .read()
        .select(
            *ENTRANT_KEY,
            "driver_name",
            col("circuit_slot").isNotNull().alias("circuit_known"),
            "win_probability",
            "pick_number",
        )
    )


def _compute_input_fingerprint(run: RunContext, settings: BoostingSettings) -> str:
    paths = [run.feeds.table(name).path for name in _INPUTS]
    fingerprints = {str(path): path.fingerprint() for path in paths}
    return hashlib.sha256(
        json.dumps([fingerprints, run.seasons, asdict(settings)]).encode()
    ).hexdigest()
