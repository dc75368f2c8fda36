"""DataFrame reshaping helpers: unpivot, explode and union."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``feature_name`` and a double ``value``."""
    values = [col(name).cast("double").alias(name) for name in value_cols]
    return df.unpivot(list(id_cols), values, "feature_name", "value")


def explode_cases(
    case_col: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator for ``select`` that emits one row per case, keyed by ``case_col``."""
    structs = [
        struct(
            lit(case).alias(case_col),
            *(value.alias(name) for name, value in fields.items())
        )
        for case, fields in cases.items()
    ]
    return inline(array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
