"""Explain the saved model's predictions with Shapley values against a per-race baseline."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, median, struct

from gridform.domain import NUMERIC_FEATURES
from gridform.functions.numbers import flush_tiny_columns
from gridform.models.inputs import input_value
from gridform.models.saved import load_model
from gridform.models.shapley import Inputs, compute_shapley_values
from gridform.models.tree_table import TreeTableModel
from gridform.operators.groups import group_rows
from gridform.operators.medians import exact_medians
from gridform.operators.reshape import explode_cases
from gridform.plans.run import RunContext
from gridform.plans.serving.prediction_input import (
    ENTRANT_KEY,
    known_circuit,
    load_or_build_prediction_input,
)
from gridform.workers import ship_package

_LOG_ODDS_COLUMNS = ["baseline_log_odds", "log_odds"]


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Attribute each entrant's log-odds difference from the race baseline to the nine features.

    The baseline is the per-race median of each feature. Contributions are exact Shapley values,
    so they sum to ``log_odds - baseline_log_odds``. The result is written to ``explanations``.
    """
    run = RunContext(spark, data_dir, output_dir)
    ship_package(spark)
    model = load_model(run.feeds)
    median_columns = {f"typical_{name}": name for name in NUMERIC_FEATURES}
    inputs_df = load_or_build_prediction_input(run, model.layout, race_id)
    race_groups = group_rows(
        inputs_df.withColumn("circuit_name", known_circuit()), "race_id"
    )
    entrants_df = race_groups.holistic_stats(
        median, exact_medians, **median_columns
    ).rows()
    baseline = struct(
        *(
            col(median_column).alias(name)
            for median_column, name in median_columns.items()
        )
    )
    columns_by_feature = {
        name: {
            "value": col(name),
            "baseline_value": col(median_column),
            "contribution": col("explained")[name],
        }
        for median_column, name in median_columns.items()
    }
    contributions_df = entrants_df.withColumn(
        "explained", _feature_contributions(model, baseline)
    ).select(
        *ENTRANT_KEY,
        explode_cases("feature_name", columns_by_feature),
        *(f"explained.{x}" for x in _LOG_ODDS_COLUMNS),
    )
    explanations_df = contributions_df.withColumns(
        flush_tiny_columns("baseline_value", "contribution", *_LOG_ODDS_COLUMNS)
    )
    return run.outputs.table("explanations").overwrite(explanations_df)


def _feature_contributions(model: TreeTableModel, baseline: Column) -> Column:
    """Return a struct of per-feature Shapley values plus the baseline and predicted log-odds."""
    trees = model.trees
    output_fields = [*NUMERIC_FEATURES, *_LOG_ODDS_COLUMNS]
    input_names = list(dict.fromkeys([*NUMERIC_FEATURES, *model.tested_inputs]))

    def to_numpy_inputs(struct_array: pa.StructArray) -> Inputs:
        arrays = (
            column.to_numpy(zero_copy_only=False) for column in struct_array.flatten()
        )
        return dict(zip(input_names, arrays, strict=False))

    @arrow_udf(", ".join(f"{field} double" for field in output_fields))
    def explain(values: pa.Array, baselines: pa.Array) -> pa.Array:
        columns = np.vstack(
            compute_shapley_values(
                trees, to_numpy_inputs(values), to_numpy_inputs(baselines)
            )
        )
        return pa.StructArray.from_arrays(list(columns), output_fields)

    return explain(struct(*map(input_value, input_names)), baseline)
