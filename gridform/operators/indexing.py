"""Global row indexes and offsets without a single-partition sort.

The input is range-partitioned. A row's global index is its index within its partition plus the
row counts of the preceding partitions, so only one offset per partition is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridform.sources.scratch import materialize


def add_row_index(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based index in a total order. Return the materialized rows and their count."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets, total = {}, 0
    for partition_id, row_count, min_serial in sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    ):
        offsets[partition_id] = total - min_serial
        total += row_count
    index = col("_serial") + _lookup_partition_value(offsets)
    return sorted_df.select(*df.columns, index.alias(output_col)), total


def add_cumulative_offsets(
    df: DataFrame, order: Sequence[str], size_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``size_col``. Return the DataFrame and the grand total."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets, total = {}, 0
    for partition_id, subtotal in sorted(
        sorted_df.groupBy("_part").agg(F.sum(size_col)).collect()
    ):
        offsets[partition_id] = total
        total += subtotal
    running_sum = F.sum(size_col).over(Window.partitionBy("_part").orderBy("_serial"))
    offset = _lookup_partition_value(offsets) + running_sum - col(size_col)
    return sorted_df.select(*df.columns, offset.alias(output_col)), total


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_part`` (partition ID, in sort order) and ``_serial`` (consecutive per partition).

    Range boundaries vary between evaluations, so the result is materialized immediately.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _lookup_partition_value(values: Mapping[int, int]) -> Column:
    dense_values = [values.get(i, 0) for i in range(max(values, default=0) + 1)]
    return lit(dense_values)[col("_part")]
