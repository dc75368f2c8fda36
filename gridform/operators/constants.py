"""Small lookup tables embedded in the query plan as array literals.

Intended for tables with one or two rows per shuffle partition. Unlike a broadcast join, a
literal supports nearest-value search and is pruned from plans that do not use it.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def lookup_row(lookup_df: DataFrame, index_col: str) -> Column:
    """Return the ``lookup_df`` row matching on ``index_col`` as a struct, or null if unmatched.

    Indices must be small non-negative integers.
    """
    row_json = to_json(struct(*lookup_df.columns), _LOSSLESS_JSON_OPTIONS)
    json_by_index = dict(lookup_df.select(index_col, row_json).collect())
    json_rows = (
        json_by_index.get(i, "null") for i in range(max(json_by_index, default=0) + 1)
    )
    return get(
        _json_array_literal(json_rows, lookup_df.schema), col(index_col).cast("int")
    )


def with_range_number(
    df: DataFrame, key: Column, bounds: DataFrame, output_col: str
) -> DataFrame:
    """Add the count of ``bounds`` at or below ``key``, a struct with the same columns.

    Uses binary search with one projection per step, so it compiles with the rest of the stage.
    """
    sorted_bounds = sort_array(collect_list(struct(*bounds.columns)))
    json_rows = bounds.agg(
        transform(sorted_bounds, lambda bound: to_json(bound, _LOSSLESS_JSON_OPTIONS))
    ).first()[0]
    bounds_array = _json_array_literal(json_rows, bounds.schema)
    position = col(output_col)
    df = df.withColumns({"_sought": key, output_col: lit(0)})
    for power in reversed(range(len(json_rows).bit_length())):
        next_position = position + 2**power
        should_advance = get(bounds_array, next_position - 1) <= col("_sought")
        df = df.withColumn(
            output_col, when(should_advance, next_position).otherwise(position)
        )
    return df.drop("_sought")


def _json_array_literal(json_rows: Iterable[str], schema: StructType) -> Column:
    return from_json(
        lit(f"[{','.join(json_rows)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )
