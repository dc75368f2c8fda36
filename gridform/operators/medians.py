"""Exact medians. For an even count, the median is the mean of the two middle values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, when

from gridform.operators.groups import group_rows
from gridform.operators.reshape import melt


def exact_medians(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with each column's median, or null if all its values are null.

    Spark's ``median`` holds a group's distinct values in one buffer. This uses cumulative value
    counts instead, so it scales to groups as large as the table.
    """
    counts_df = melt(rows, by, columns).groupBy(*by, "feature_name", "value").count()
    non_null_count = when(col("value").isNotNull(), col("count"))
    cumulative_df = (
        group_rows(counts_df, *by, "feature_name")
        .ordered_by("value")
        .running_sum(through=non_null_count)
        .stats(total=F.sum(non_null_count))
        .rows()
    )
    running_count = col("through")
    total = col("total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - non_null_count) <= total
    )
    medians = [
        avg(when(is_middle_value & (col("feature_name") == name), col("value"))).alias(
            name
        )
        for name in columns
    ]
    return cumulative_df.groupBy(*by).agg(*medians)


def fill_with_group_medians(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Impute nulls with the group median, where one exists. Imputed columns become doubles."""
    median_cols = {f"_median_{name}": name for name in columns}
    medians_df = (
        group_rows(rows, *by)
        .holistic_stats(F.median, exact_medians, **median_cols)
        .rows()
    )
    imputed_cols = {
        name: coalesce(name, median) for median, name in median_cols.items()
    }
    return medians_df.withColumns(imputed_cols).drop(*median_cols)
