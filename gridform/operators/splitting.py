"""Chronological train/validation/test splits and time series cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gridform.operators.indexing import add_row_index

SPLITS = ["train", "val", "test"]

# Cumulative row fractions at which the train and validation splits end.
TRAIN_END = Fraction(1200, 1758)
VALIDATION_END = Fraction(1550, 1758)

NUM_FOLDS = 5


class SplitBoundaries(NamedTuple):
    """Start row indexes of the ``val`` and ``test`` splits."""

    val: int
    test: int

    @classmethod
    def of(
        cls,
        num_rows: int,
        train_end: Fraction = TRAIN_END,
        validation_end: Fraction = VALIDATION_END,
    ) -> SplitBoundaries:
        return cls(int(num_rows * train_end), int(num_rows * validation_end))

    def split_of(self, index: Column) -> Column:
        return (
            when(index < self.val, "train")
            .when(index < self.test, "val")
            .otherwise("test")
        )


class Fold(NamedTuple):
    """A fold that tests on rows in ``[start, stop)`` and trains on all preceding rows."""

    number: int
    start: int
    stop: int

    def trains_on(self) -> Column:
        return col("row_index") < self.start

    def covers(self) -> Column:
        return col("row_index") < self.stop

    def tests(self) -> Column:
        return col("row_index").between(self.start, self.stop - 1)


def chronological_split(
    df: DataFrame, order: Sequence[str], boundaries: SplitBoundaries | None = None
) -> tuple[DataFrame, SplitBoundaries]:
    """Add a 0-based ``row_index`` and ``split``. Default ratios apply without ``boundaries``."""
    indexed_df, num_rows = add_row_index(df, order, "row_index")
    boundaries = boundaries or SplitBoundaries.of(num_rows)
    return (
        indexed_df.withColumn("split", boundaries.split_of(col("row_index"))),
        boundaries,
    )


def expanding_window_folds(num_rows: int, num_folds: int = NUM_FOLDS) -> list[Fold]:
    """Return folds with equal-sized test sets, the last of which ends at the final row."""
    test_size = num_rows // (num_folds + 1)
    test_starts = [num_rows - (num_folds - i) * test_size for i in range(num_folds)]
    return [Fold(i, start, start + test_size) for i, start in enumerate(test_starts)]
