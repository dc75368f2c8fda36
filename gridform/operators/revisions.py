"""Deduplicate versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: str = "row_id"
) -> DataFrame:
    """Return the highest-version record per key. Records tied on version must be identical.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle and
    unused columns are pruned from the scan.
    """
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
