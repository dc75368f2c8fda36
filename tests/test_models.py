"""Tests for model fitting on synthetic data with known ground truth."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest

import gridform
from gridform.domain import NUMERIC_FEATURES
from gridform.models import calibration, fitting
from gridform.models.calibration import fit_calibrators
from gridform.models.inputs import input_value
from gridform.models.logistic import LogisticModel
from gridform.sources.literals import create_literal_df
from gridform.sources.store import Workspace

NUM_TRAIN_ROWS = 900


@pytest.fixture(scope="module")
def starts(spark):
    """Return synthetic race starts with nulls in every numeric feature.

    The podium label depends on grid position at circuit Alpha and on form elsewhere.
    """
    rng = np.random.default_rng(10)
    rows = []
    for round_number in range(1200):
        features = rng.random(9).tolist()
        circuit = (
            ["Alpha", "alpha", "Beta"][rng.integers(3)]
            if round_number < 1190
            else "New"
        )
        label = int(features[8 if circuit == "Alpha" else 0] < 0.3)
        features = [None if rng.random() < 0.03 else value for value in features]
        features[3] = None
        rows.append((2024, round_number, "AAA", circuit, label, *features))
    schema = "season int, round_number bigint, driver string, circuit_name string, is_podium int"
    return create_literal_df(
        spark, rows, schema + "".join(f", {n} double" for n in NUMERIC_FEATURES)
    )


def logistic_loss(features, labels, weights, penalty=0.0) -> float:
    log_odds = weights[0] + features @ weights[1:]
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalty * np.sum(
        weights[1:] ** 2
    )


def min_logistic_loss(features, labels, penalty=0.0) -> float:
    """Return the minimum of ``logistic_loss``, computed with damped Newton steps in NumPy."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(300):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + ridge
        weights -= 0.2 * np.linalg.lstsq(hessian, gradient)[0]
    return logistic_loss(features, labels, weights, penalty)


def test_logistic_regression_converges_to_optimum(spark, starts, output_dir):
    inputs = {name: input_value(name) for name in NUMERIC_FEATURES}
    model = LogisticModel.fit(starts, inputs, "is_podium", penalty=0.005)
    scored_pdf = starts.withColumn("probability", model.probability(inputs)).toPandas()
    features = scored_pdf[NUMERIC_FEATURES].astype(float)
    labels = scored_pdf.is_podium.to_numpy()
    standardised = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    )
    weights = np.array([model.intercept, *(term.coefficient for term in model.terms)])
    min_loss = min_logistic_loss(standardised, labels, 0.005)
    assert logistic_loss(standardised, labels, weights, 0.005) == pytest.approx(
        min_loss, abs=1e-6
    )
    assert np.allclose(
        scored_pdf.probability,
        1 / (1 + np.exp(-weights[0] - standardised @ weights[1:])),
    )

    model_output = Workspace(spark, output_dir).output("model")
    model.save(model_output)
    assert LogisticModel.load(model_output) == model


def test_calibration_converges_to_optimum_on_edge_cases(spark):
    rng = np.random.default_rng(11)
    scores = rng.random(500)
    cases = {
        "timid": (0.4 + scores / 5, rng.random(500) < scores),
        "backwards": (1 - scores, rng.random(500) < scores),
        "crowded": (0.3 + scores / 1e7, rng.random(500) < scores),
        "constant": (np.full(500, 0.9), scores < 0.2),
        "certain": (scores.round(), rng.random(500) < scores),
        "separable": (scores, scores > 0.8),
        "nearly separable": (np.array([0.1, 0.5, 0.5, 0.9]), np.array([0, 0, 1, 1])),
        "rare": (
            np.append(scores / 100, [0.99, 0.99]),
            np.append(scores > 0.998, [1, 0]),
        ),
    }
    rows = [
        (name, float(p), int(y)) for name, case in cases.items() for p, y in zip(*case)
    ]
    schema = "name string, probability double, is_podium int"
    calibrators_df = fit_calibrators(
        create_literal_df(spark, [*rows, ("one class", 0.5, 1)], schema), "name"
    )
    for calibrator in calibrators_df.collect():
        probabilities, labels = cases.pop(calibrator.name)
        clamped = probabilities.clip(1e-6, 1 - 1e-6)
        logits = np.log(clamped / (1 - clamped))[:, None]
        assert (calibrator.fit_rows, calibrator.fit_positives) == (
            len(labels),
            labels.sum(),
        )
        loss = logistic_loss(
            logits, labels, np.array([calibrator.intercept, calibrator.slope])
        )
        min_loss = min_logistic_loss(
            (logits - logits.mean()) / max(logits.std(), 1e-12), labels
        )
        assert loss < min_loss + 1e-5, calibrator.name
    assert not cases


def test_calibration_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_ITERATIONS", 1)
    rows = [("a", 0.2, 0), ("a", 0.4, 1), ("a", 0.6, 0), ("a", 0.9, 1)]
    forecasts_df = create_literal_df(
        spark, rows, "name string, probability double, is_podium int"
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_calibrators(forecasts_df, "name")
