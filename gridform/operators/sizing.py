"""Size estimation and skew detection for choosing between equivalent execution strategies."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from gridform.functions.text import backticked
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.gridform.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Approximate number of rows sampled from each task's worth of data when estimating sizes.
SAMPLE_ROWS_PER_TASK = 100

# Approximate row limit for tasks that keep per-row state in memory.
ROWS_PER_PARTITION = 500_000

_SHUFFLE_NODES = {"Aggregate", "Join", "Window", "RepartitionByExpression"}
_DETERMINISTIC_TYPES = {"int", "bigint", "string", "binary", "timestamp"}


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased as needed to bound the rows per partition."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / ROWS_PER_PARTITION))


def is_small(rows: DataFrame) -> bool:
    """Whether each table behind the rows is within ``spark.sql.autoBroadcastJoinThreshold``.

    This looks at file sizes only and starts no job. A source of unknown size is not small.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        sources.apply(i).stats().sizeInBytes() <= threshold
        for i in range(sources.size())
    )


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the plan's estimated output size (not source size) allows a broadcast."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(table.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse across several steps, unless it is small."""
    return rows if is_small(rows) else materialize(rows)


def measurable(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the DataFrame, materialized if reading these columns would recompute a shuffle."""
    plan = rows.select(*columns)._jdf.queryExecution().optimizedPlan()
    return materialize(rows) if _has_shuffle(plan) else rows


@dataclass(frozen=True)
class OversizedGroups:
    """Metadata for skewed groups that are too large for a single task.

    Each exceeds both ``get_max_group_rows`` and the average shuffle partition size, so there are
    fewer skewed groups than partitions. Splitting them into blocks of ``piece_rows`` yields at
    most two blocks per partition, so per-group and per-block state does not grow with the data.
    """

    keys: Sequence[str]
    piece_rows: int
    # One row per skewed group: key struct `_key`, group ID `_hot` and block count `_pieces`.
    listing: DataFrame
    # Matches all skewed rows, with few false positives. Unlike a join, it can be pushed down.
    prefilter: Column

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add group ID ``_hot`` and block count ``_pieces`` (null and 1 for non-skewed groups)."""
        join_condition = [col(key).eqNullSafe(col("_key")[key]) for key in self.keys]
        joined_df = rows.join(broadcast(self.listing), join_condition, "left").drop(
            "_key"
        )
        return joined_df.fillna(1, ["_pieces"])

    def salted(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add ``_hot`` and a 0-based salt, for order-independent operations.

        The salt hashes the row, to spread rows from the same file, and its source partition ID,
        to spread identical rows. Unlike a random salt, it is deterministic across task retries.
        """
        salt = pmod(
            F.hash(spark_partition_id(), *_row_identity_columns(rows)), col("_pieces")
        )
        return self.marked(rows).withColumn(salt_col, salt).drop("_pieces")


def detect_skewed_groups(
    rows: DataFrame, keys: Sequence[str]
) -> OversizedGroups | None:
    """Detect skewed groups by sampling. Return None if the input is small or has no skew.

    The estimates affect only partitioning, never the results.
    """
    if is_small(rows):
        return None
    spark = rows.sparkSession
    max_rows = get_max_group_rows(spark)
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, SAMPLE_ROWS_PER_TASK / max_rows)
    sample_df = (
        rows.select(*keys).sample(fraction, seed=0).select(struct(*keys).alias("_key"))
    )
    sizes_df = sample_df.rollup("_key").agg((count("*") / fraction).alias("size"))
    top_sizes = dict(
        sizes_df.filter(col("size") > max_rows)
        .orderBy(desc("size"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = top_sizes.pop(None, 0) / num_partitions
    skewed_sizes = {
        key: size for key, size in top_sizes.items() if size > avg_partition_rows
    }
    if not skewed_sizes:
        return None
    block_size = max(max_rows, math.ceil(sum(skewed_sizes.values()) / num_partitions))
    records = [
        (key, i, math.ceil(skewed_sizes[key] / block_size))
        for i, key in enumerate(skewed_sizes)
    ]
    schema = sample_df.withColumns({"_hot": lit(0), "_pieces": lit(0)}).schema
    hot_keys_df = create_literal_df(spark, records, schema)
    prefilter = reduce(operator.and_, map(_null_safe_isin, keys, zip(*skewed_sizes)))
    return OversizedGroups(keys, block_size, hot_keys_df, prefilter)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _row_identity_columns(rows: DataFrame) -> list[Column]:
    """Return ``row_id`` if present, otherwise all columns of types stable under recomputation."""
    if "row_id" in rows.columns:
        return [col("row_id")]
    return [
        col(backticked(name))
        for name, dtype in rows.dtypes
        if dtype in _DETERMINISTIC_TYPES
    ]


def _null_safe_isin(column: str, values: Sequence) -> Column:
    matches_non_null = col(column).isin(list(set(values) - {None}))
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )


def _has_shuffle(plan) -> bool:
    """Check for a shuffle, ignoring broadcast joins to a local relation (as in ``marked``)."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    is_local_join = (
        plan.nodeName() == "Join" and children[1].nodeName() == "LocalRelation"
    )
    return (plan.nodeName() in _SHUFFLE_NODES and not is_local_join) or any(
        map(_has_shuffle, children)
    )
