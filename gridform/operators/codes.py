"""Dictionary encoding: map a column's distinct values to consecutive integers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from gridform.operators.groups import group_rows
from gridform.operators.indexing import add_row_index
from gridform.operators.joins import lookup


def build_sorted_dictionary(df: DataFrame, value_col: str, code_col: str) -> DataFrame:
    """Materialise a column's distinct non-null values, indexed from 0 in code-point order."""
    return add_row_index(
        df.select(value_col).dropna().distinct(), [value_col], code_col
    )[0]


def with_sorted_codes(df: DataFrame, value_col: str, code_col: str) -> DataFrame:
    """Add 1-based codes for a column's values in global code-point order. Nulls map to 0."""
    return with_codes(
        df, build_sorted_dictionary(df, value_col, code_col), value_col, code_col
    )


def with_codes(
    df: DataFrame, dictionary: DataFrame, value_col: str, code_col: str
) -> DataFrame:
    """Add 1-based codes from a ``build_sorted_dictionary`` result. Unmatched values map to 0."""
    joined_df = lookup(df, dictionary, [value_col])
    return joined_df.select(
        *df.columns, coalesce(col(code_col) + 1, lit(0)).alias(code_col)
    )


def with_first_seen_codes(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    order_col: str,
    code_col: str,
) -> DataFrame:
    """Add 1-based codes within each group, in order of first occurrence. Nulls map to 0.

    ``order_col`` must be unique. Sorting by first occurrence makes each value's rows contiguous,
    so its code is the running count of first occurrences.
    """
    first_seen_df = (
        group_rows(df, *group_cols, value_col)
        .stats(_first_seen=F.min(order_col))
        .rows()
    )
    is_first = (col(order_col) == col("_first_seen")) & col(value_col).isNotNull()
    window = group_rows(first_seen_df, *group_cols).ordered_by("_first_seen", order_col)
    running_counts = window.running_sum(_seen=is_first.cast("int"))
    code = when(col(value_col).isNull(), 0).otherwise(col("_seen"))
    return running_counts.rows().select(*df.columns, code.alias(code_col))
