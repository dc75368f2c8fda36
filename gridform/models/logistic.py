"""Logistic regression on standardised inputs, fitted by MLlib and applied as one expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    lit,
    posexplode,
    stddev_pop,
    zip_with,
)

from gridform.functions.numbers import flush_tiny
from gridform.functions.probabilities import sigmoid
from gridform.sources.store import VersionedOutput

# The optimal intercept for single-class data is infinite. This value is within 1e-8 of its loss.
_SATURATED_LOG_ODDS = 20.0


class Term(NamedTuple):
    """An input's mean, standard deviation and coefficient on the standardised scale."""

    name: str
    center: float | None
    spread: float | None
    coefficient: float = 0.0

    def standardised(self, value: Column) -> Column:
        """Return the z-score, or 0 (the mean) for nulls and zero-variance inputs."""
        if not self.spread:
            return lit(0.0)
        return coalesce((value - self.center) / self.spread, lit(0.0))


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: Mapping[str, Column], label_col: str, penalty: float
    ) -> LogisticModel:
        """Minimise the mean log loss plus ``penalty`` times the sum of squared coefficients."""
        input_stats = _compute_means_and_stddevs(df, list(inputs.values()))
        terms = [
            Term(name, *stats) for name, stats in zip(inputs, input_stats, strict=True)
        ]
        base_rate = df.agg(avg(label_col)).first()[0]
        if base_rate is None:
            return cls(0.0, terms)
        if base_rate in (0, 1):
            return cls(
                _SATURATED_LOG_ODDS if base_rate else -_SATURATED_LOG_ODDS, terms
            )
        estimator = LogisticRegression(
            labelCol=label_col, regParam=2 * penalty, standardization=False, maxIter=200
        )
        features = array_to_vector(_standardise_inputs(terms, inputs)).alias("features")
        model = estimator.fit(df.select(features, label_col))
        weights = model.coefficients.toArray().tolist()
        return cls(
            model.intercept, [t._replace(coefficient=w) for t, w in zip(terms, weights)]
        )

    def probability(self, inputs: Mapping[str, Column]) -> Column:
        """Return the probability of label 1, given the same input expressions as in ``fit``."""
        weights = lit([term.coefficient for term in self.terms])
        products = zip_with(
            _standardise_inputs(self.terms, inputs), weights, lambda x, w: x * w
        )
        return sigmoid(aggregate(products, lit(self.intercept), lambda acc, x: acc + x))

    def save(self, output: VersionedOutput) -> None:
        """Overwrite the saved model. It is small enough to store in the commit file."""
        with output.replacing() as version:
            version.facts.update(
                input_names=[term.name for term in self.terms],
                intercept=self.intercept,
                terms=self.terms,
            )

    @classmethod
    def load(cls, output: VersionedOutput) -> LogisticModel:
        metadata = output.require().facts
        return cls(metadata["intercept"], [Term(*term) for term in metadata["terms"]])


def _compute_means_and_stddevs(df: DataFrame, inputs: Sequence[Column]) -> list[tuple]:
    """Return each input's mean and population standard deviation, both None if it has no values."""
    stats_df = (
        df.select(posexplode(array(*inputs)).alias("input", "value"))
        .groupBy("input")
        .agg(flush_tiny(avg("value")), flush_tiny(stddev_pop("value")))
    )
    stats = {i: (mean, stddev) for i, mean, stddev in stats_df.collect()}
    return [stats.get(i, (None, None)) for i in range(len(inputs))]


def _standardise_inputs(terms: Sequence[Term], inputs: Mapping[str, Column]) -> Column:
    return array(*(term.standardised(inputs[term.name]) for term in terms))
