"""Model inputs: nine numeric features, followed by one indicator per known circuit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
)

from gridform.domain import CIRCUIT_PREFIX, NUMERIC_FEATURES
from gridform.operators.medians import exact_medians
from gridform.sources.literals import collect_at_most

# Capped because input names are part of the model and embedded in every plan that applies it.
MAX_INPUTS = 10_000


@dataclass(frozen=True)
class InputLayout:
    """Mapping from each input name to its index in the feature vector."""

    slots: Mapping[str, int]

    @classmethod
    def of_names(cls, names: Sequence[str]) -> InputLayout:
        return cls({name: slot for slot, name in enumerate(names)})

    @classmethod
    def read(cls, model_inputs: DataFrame) -> InputLayout:
        """Load the layout from a table of ``feature_name`` and ``slot``."""
        slots_df = model_inputs.select("feature_name", "slot")
        return cls(dict(collect_at_most(slots_df, MAX_INPUTS, "model inputs")))

    @classmethod
    def fit(cls, df: DataFrame) -> InputLayout:
        """Build a layout from the distinct circuits in ``df``, in code-point order."""
        circuits_df = df.select("circuit_name").dropna().distinct()
        circuits = sorted(
            row[0] for row in collect_at_most(circuits_df, MAX_INPUTS, "circuits")
        )
        return cls.of_names(
            [*NUMERIC_FEATURES, *(CIRCUIT_PREFIX + name for name in circuits)]
        )

    @property
    def names(self) -> list[str]:
        return sorted(self.slots, key=self.slots.get)

    @property
    def circuits(self) -> list[str]:
        return [
            n.removeprefix(CIRCUIT_PREFIX)
            for n in self.names
            if n.startswith(CIRCUIT_PREFIX)
        ]

    def named_inputs(self) -> list[Column]:
        """Return one column per input, aliased to its name. Indicators are cast to int."""
        dtypes = {
            name: "double" if name in NUMERIC_FEATURES else "int" for name in self.names
        }
        return [
            input_value(name).cast(dtype).alias(name) for name, dtype in dtypes.items()
        ]

    def circuit_position(self) -> Column:
        """Return the circuit's zero-based index among the indicators, or null if unknown."""
        position = array_position(
            lit(self.circuits).cast("array<string>"), col("circuit_name")
        )
        return (nullif(position, lit(0)) - 1).cast("int")

    def circuit_slot(self) -> Column:
        """Return the circuit's index in the full feature vector, or null if unknown."""
        slots = [self.slots[CIRCUIT_PREFIX + circuit] for circuit in self.circuits]
        return get(lit(slots).cast("array<int>"), self.circuit_position())

    def circuit_indicators(self) -> Column:
        """One-hot encode the row's circuit. Unknown circuits are encoded as all zeros.

        Returns an array because circuit names can differ only by case, while column names cannot.
        """
        width = len(self.circuits)
        zeros = array_repeat(lit(0), width)
        padded_one = concat(zeros, lit([1]), zeros).cast("array<tinyint>")
        leading_zeros = coalesce(self.circuit_position(), lit(width))
        return F.slice(padded_one, width + 1 - leading_zeros, width)


def input_value(name: str) -> Column:
    """Return the expression for a named input. Inputs that no job supplies default to 0."""
    if name in NUMERIC_FEATURES:
        return col(name).cast("double")
    if name.startswith(CIRCUIT_PREFIX):
        return (
            col("circuit_name")
            .eqNullSafe(name.removeprefix(CIRCUIT_PREFIX))
            .cast("double")
        )
    return lit(0.0)


def fit_fill_values(df: DataFrame) -> dict[str, float]:
    """Compute the exact median of each numeric feature, defaulting to 0 if it has no values."""
    medians = exact_medians(df, [], NUMERIC_FEATURES).first()
    return {name: medians[name] or 0.0 for name in NUMERIC_FEATURES}


def impute_features(fill_values: Mapping[str, float]) -> dict[str, Column]:
    """Build ``withColumns`` expressions that cast the features to double and fill nulls."""
    return {
        name: coalesce(col(name).cast("double"), lit(value))
        for name, value in fill_values.items()
    }
