"""Logistic recalibration of probabilities, for any number of forecasters at once.

Fits an ``intercept`` and a ``slope`` per forecaster on the log-odds scale using Newton's method.
The solver state is a DataFrame with one row per forecaster, and each iteration runs one join
and one aggregation over all forecasts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from gridform.functions.numbers import ratio_or_zero
from gridform.functions.probabilities import logit, sigmoid
from gridform.operators.joins import repeated_lookup
from gridform.operators.metrics import class_count_aggregates
from gridform.sources.scratch import truncate_lineage, materialize

PROBABILITY_MARGIN = 1e-6
MAX_ITERATIONS = 100

# A fit has converged once its next step is expected to reduce the mean loss by less than this.
_TOLERANCE = 1e-10
# Keeps the step finite where the loss has no curvature, e.g. for a constant probability.
_DAMPING = 1e-13


def corrected_probability() -> Column:
    """Calibrate each row's ``probability`` using its ``intercept`` and ``slope``."""
    return sigmoid(col("intercept") + col("slope") * _forecast_log_odds())


def fit_calibrators(forecasts: DataFrame, forecaster_col: str) -> DataFrame:
    """Return ``fit_rows``, ``fit_positives``, ``intercept`` and ``slope`` per forecaster.

    ``forecasts`` must contain ``probability`` and ``is_podium``. Forecasters with only one
    observed class are omitted.
    """
    class_counts = materialize(
        forecasts.groupBy(forecaster_col, _forecast_log_odds().alias("stated")).agg(
            *class_count_aggregates()
        )
    )
    state = truncate_lineage(_init_solver_state(class_counts, forecaster_col))
    loss_aggs = _loss_and_derivatives()
    updates = _update_solver_state()
    with repeated_lookup(class_counts, [forecaster_col]) as join_class_counts:
        for _ in range(MAX_ITERATIONS):
            if state.filter(col("promise") >= _TOLERANCE).isEmpty():
                break
            loss_df = join_class_counts(state).groupBy(*state.columns).agg(*loss_aggs)
            state = truncate_lineage(
                _with_newton_step(loss_df).withColumns(updates).select(*state.columns)
            )
        else:
            raise ArithmeticError(
                f"recalibration has not settled in {MAX_ITERATIONS} iterations"
            )
    slope = ratio_or_zero(col("best_slope"), col("spread"))
    intercept = col("best_intercept") - slope * col("center")
    return state.select(
        forecaster_col,
        "fit_rows",
        "fit_positives",
        intercept.alias("intercept"),
        slope.alias("slope"),
    )


def _forecast_log_odds() -> Column:
    return logit(col("probability"), PROBABILITY_MARGIN)


def _init_solver_state(class_counts: DataFrame, forecaster_col: str) -> DataFrame:
    """Initialise the solver at each forecaster's base rate.

    ``trial_*`` holds the coefficients to evaluate next and ``best_*`` the best found so far.
    Both apply to the forecast log-odds standardised by ``center`` and ``spread``, which keeps the
    steps numerically stable even when the log-odds are tightly clustered.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    stats_df = class_counts.groupBy(forecaster_col).agg(
        (positives + negatives).alias("fit_rows"),
        positives.alias("fit_positives"),
        avg("stated").alias("center"),
        stddev_pop("stated").alias("spread"),
    )
    base_rate = col("fit_positives") / col("fit_rows")
    return stats_df.filter((base_rate > 0) & (base_rate < 1)).withColumns(
        {
            **dict.fromkeys(
                ["trial_intercept", "best_intercept"], log(base_rate / (1 - base_rate))
            ),
            **dict.fromkeys(["trial_slope", "best_slope"], lit(0.0)),
            "best_loss": lit(float("inf")),
            "promise": lit(1.0),
        }
    )


def _loss_and_derivatives() -> list[Column]:
    """Build aggregates for the mean log loss and its derivatives at the trial coefficients.

    The gradient is (``g0``, ``g1``) and the Hessian entries are (``h0``, ``h1``, ``h2``).
    """
    positives = col("positives")
    negatives = col("negatives")
    x = ratio_or_zero(col("stated") - col("center"), col("spread"))
    log_odds = col("trial_intercept") + col("trial_slope") * x
    p_positive = sigmoid(log_odds)
    p_negative = sigmoid(-log_odds)
    error = negatives * p_positive - positives * p_negative
    curvature = (positives + negatives) * p_positive * p_negative
    terms = {
        "loss": positives * _softplus(-log_odds) + negatives * _softplus(log_odds),
        "g0": error,
        "g1": error * x,
        "h0": curvature,
        "h1": curvature * x,
        "h2": curvature * x * x,
    }
    return [(F.sum(term) / col("fit_rows")).alias(name) for name, term in terms.items()]


def _softplus(value: Column) -> Column:
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _with_newton_step(loss_df: DataFrame) -> DataFrame:
    """Solve the 2x2 Newton system and add ``slope_step`` and ``intercept_step``."""
    g0, g1, h1, h2 = map(col, ["g0", "g1", "h1", "h2"])
    h0 = col("h0") + _DAMPING
    slope_step = (g1 - g0 * h1 / h0) / greatest(h2 - h1 * h1 / h0, lit(_DAMPING))
    step_df = loss_df.withColumn("slope_step", slope_step)
    return step_df.withColumn("intercept_step", (g0 - h1 * col("slope_step")) / h0)


def _update_solver_state() -> dict[str, Column]:
    """Build column updates that take the Newton step, or backtrack halfway if the loss rose."""
    improved = col("loss") <= col("best_loss")
    expected_decrease = (
        col("g0") * col("intercept_step") + col("g1") * col("slope_step")
    ) / 2
    updates = {
        "best_loss": least("loss", "best_loss"),
        "promise": when(improved, expected_decrease).otherwise(col("promise") / 2),
    }
    for name in ("intercept", "slope"):
        trial = col(f"trial_{name}")
        best = col(f"best_{name}")
        stepped = trial - col(f"{name}_step")
        backtracked = (trial + best) / 2
        updates[f"trial_{name}"] = when(improved, stepped).otherwise(backtracked)
        updates[f"best_{name}"] = when(improved, trial).otherwise(best)
    return updates
