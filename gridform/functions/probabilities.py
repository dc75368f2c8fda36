"""Conversions between log-odds and probabilities, and log loss for scoring predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, least, lit, log, when

from gridform.domain import DECISION_THRESHOLD

MIN_LIKELIHOOD = 1e-15


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def logit(probability: Column, epsilon: float) -> Column:
    """Convert a probability to log-odds after clamping it to ``[epsilon, 1 - epsilon]``."""
    clamped = least(greatest(probability, lit(epsilon)), lit(1.0 - epsilon))
    return log(clamped / (1.0 - clamped))


def predicted_class(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (probability >= threshold).cast("int")


def log_loss(probability: Column, label: Column) -> Column:
    """Compute per-row log loss, clipped to stay finite when the true class has probability 0."""
    likelihood = when(label == 1, probability).otherwise(1.0 - probability)
    return -log(greatest(likelihood, lit(MIN_LIKELIHOOD)))
