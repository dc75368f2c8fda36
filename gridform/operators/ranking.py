"""Ranking operators for race entrants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridform.domain import DECISION_THRESHOLD, PODIUM_PLACES
from gridform.operators.groups import Groups, group_rows, nulls_last


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group and no skew handling is needed.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_rank_range(groups: Groups, value_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``first_rank`` and ``last_rank``: the 1-based min and max rank among tied values.

    Rows are ranked by ``value_col`` ascending, nulls last. ``tiebreak_col`` must be unique within
    each group.
    """
    return (
        groups.ordered_by(*nulls_last(value_col), tiebreak_col)
        .numbered("_rank")
        .within(value_col)
        .stats(first_rank=F.min("_rank"), last_rank=F.max("_rank"))
        .rows()
        .drop("_rank")
    )


def with_picks(
    df: DataFrame,
    by: Sequence[str],
    probability_col: str,
    tiebreak_col: str,
    threshold: float = DECISION_THRESHOLD,
    fallback_count: int = PODIUM_PLACES,
) -> DataFrame:
    """Pick each group's rows at or above the threshold, or its top ``fallback_count`` if none.

    Adds ``pick_number``, a 1-based rank by descending probability (null for unpicked rows), and
    ``is_fallback``, which is true when no row in the group meets the threshold.
    """
    ranked_df = (
        group_rows(df, *by)
        .ordered_by(-col(probability_col), tiebreak_col)
        .numbered("_rank")
        .stats(_best=F.max(probability_col))
        .rows()
    )
    is_fallback = col("_best") < threshold
    is_picked = (col(probability_col) >= threshold) | (
        is_fallback & (col("_rank") <= fallback_count)
    )
    return ranked_df.select(
        *df.columns,
        when(is_picked, col("_rank").cast("int")).alias("pick_number"),
        is_fallback.alias("is_fallback"),
    )
