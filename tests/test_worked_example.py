"""Feature and metric tests on three synthetic four-driver races, small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gridform.domain import FORM_FEATURES, RACE_ENTRY_KEY
from gridform.functions.racing import podium_label
from gridform.operators.metrics import compute_evaluation_metrics
from gridform.plans.form.features import with_form_features, with_leak_free_features
from gridform.plans.serving.prediction_input import build_entrant_features
from gridform.sources.literals import create_literal_df
from gridform.sources.schemas import INPUT_TABLES, to_ddl

SCHEMA = (
    "round_number bigint, circuit_name string, driver string, constructor_id bigint,"
    " grid_position int, finish_position int, status string, qualifying double, lap double,"
    " probability double"
)
STARTS = [
    (2, "Alpha", "AAA", 2, 1, 1, "Finished", 80.0, 90.0, 0.9),
    (2, "Alpha", "BBB", 2, 3, 2, "Finished", 80.5, 91.0, 0.6),
    (2, "Alpha", "CCC", 1, 2, 3, "+1 Lap", 80.25, 92.0, 0.4),
    (2, "Alpha", "DDD", 1, 4, 4, "Retired", None, None, 0.4),
    (9, "Beta", "AAA", 2, 2, 4, "Retired", 70.5, 82.0, 0.7),
    (9, "Beta", "BBB", 2, 1, 1, "Finished", 70.0, 80.0, 0.8),
    (9, "Beta", "CCC", 1, 4, 2, "Finished", 71.5, 81.0, 0.2),
    (9, "Beta", "DDD", 1, 3, 3, "Finished", 71.0, 81.5, 0.5),
    (10, "Alpha", "AAA", 2, 3, 2, "Finished", 79.75, 89.0, 0.3),
    (10, "Alpha", "BBB", 2, 4, None, "DNF", 80.0, None, 0.1),
    (10, "Alpha", "CCC", 1, 1, 1, "Finished", 79.0, 88.0, 0.45),
    (10, "Alpha", "DDD", 1, 2, 3, "Finished", 79.5, 91.0, 0.35),
]


@pytest.fixture
def history(spark):
    return create_literal_df(spark, STARTS, SCHEMA).withColumns(
        {
            "season": lit(2024),
            "driver_id": (F.ascii("driver") - 64).cast("bigint"),
            "qualifying_time": (col("qualifying") * 1e6).cast("bigint"),
            "fastest_lap_time": (col("lap") * 1e6).cast("bigint"),
        }
    )


def collect_features(df, *sort_cols) -> list[tuple]:
    rows = df.orderBy(*sort_cols).select(*FORM_FEATURES).collect()
    return [
        tuple(None if value is None else round(value, 4) for value in row)
        for row in rows
    ]


def test_form_features(history):
    assert collect_features(with_form_features(history), *RACE_ENTRY_KEY) == [
        (1, 0, 0, -0.5, -0.5, -0.5, 1, 0),
        (2, 0, 1, 0, 0, 0, 1, 0.5),
        (3, 1, -1, 1, 0, 0, 0, 0.25),
        (4, 1, 0, 0.5, 0, 0, 0, None),
        (2.5, 1, -1, 0, 0.3333, 0.3333, 0.6667, 0.5),
        (1.5, 0, 0.5, 0, 0, 0, 0.75, 0),
        (2.5, 1, 0.5, 0, -0.125, -0.125, 0.3333, 1.5),
        (3.5, 1, 0, 0, 0, 0, 0.5, 1),
        (2.3333, 1, -0.3333, 0, 0, 0, 0.8, 0.75),
        (1.5, 1, 0.5, 0, 0.125, 0, 0.6667, 1),
        (2, 1, 0.3333, 0, -0.375, -0.375, 0.6, 0),
        (3.3333, 1, -0.3333, 0, 0, 0, 0.6667, 0.5),
    ]


def test_leak_free_features_use_only_prior_races(history):
    actual = collect_features(with_leak_free_features(history), *RACE_ENTRY_KEY)
    assert actual[0] == (None, 0, None, None, None, None, None, 0)
    assert actual[8:10] == [
        (2.5, 1, -1, 0, 0, 0, 0.75, 0.75),
        (1.5, 0, 0.5, 0, 0, 0, 0.75, 1),
    ]


def test_outcome_affects_leak_free_features_only_in_later_races(history):
    is_second_race = col("round_number") == 9
    overrides = {
        "finish_position": 5 - col("finish_position"),
        "status": lit("Engine"),
        "fastest_lap_time": col("fastest_lap_time") * col("driver_id"),
    }
    modified_df = history.withColumns(
        {
            name: when(is_second_race, expr).otherwise(col(name))
            for name, expr in overrides.items()
        }
    )
    before, after = (
        collect_features(with_leak_free_features(df), *RACE_ENTRY_KEY)
        for df in (history, modified_df)
    )
    assert before[:8] == after[:8]
    assert before[8:] != after[8:]


def test_entrant_features_impute_nulls_with_sheet_medians(spark, history):
    entries = [(1, 2, 75.5), (2, 1, 75.0), (3, 4, None), (99, 3, 76.0)]
    rows = [(row_id, *entry, "2024_11", "Beta") for row_id, entry in enumerate(entries)]
    sheet_df = create_literal_df(spark, rows, to_ddl(INPUT_TABLES["entry_sheets"]))
    assert collect_features(
        build_entrant_features(sheet_df, with_form_features(history)), "driver_id"
    ) == [
        (2.3333, 0, -0.4444, -0.1667, -0.0556, -0.0556, 0.8222, 0.5),
        (1.5, 1, 0.6667, 0, 0.0417, 0, 0.8056, 0),
        (2, 0, -0.0556, 0.3333, -0.1667, -0.1667, 0.3111, 0.5),
        (2, 0, -0.0556, 0, -0.0556, -0.0556, 0.8056, 1),
    ]


def test_evaluation_metrics(history):
    metrics = dict(
        compute_evaluation_metrics(
            history.withColumn("is_podium", podium_label())
        ).collect()
    )
    expected = {
        "roc_auc": 16.5 / 27,
        "accuracy": 0.5,
        "podium_accuracy": 8 / 9,
        "support_0": 3,
        "support_1": 9,
        "precision_0": 2 / 7,
        "precision_1": 4 / 5,
        "recall_1": 4 / 9,
        "fscore_0": 0.4,
        "fscore_macro": (0.4 + 4 / 7) / 2,
        "recall_weighted": 0.5,
    }
    assert len(metrics) == 17
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
