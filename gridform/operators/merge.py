"""Upsert a batch of changes into a partitioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gridform.functions.numbers import integer_divide
from gridform.operators.joins import lookup
from gridform.operators.reshape import union_by_name
from gridform.sources.literals import collect_at_most
from gridform.sources.store import PartitionedTable

# Partition column for merged tables. It has at most NUM_SHARDS distinct values.
SHARD_COLUMN = "shard"
NUM_SHARDS = 1024
RACES_PER_RANGE = 250

# Each task writes one file per shard. Above this limit, shards are bundled or rebalanced.
_MAX_FILES_PER_TASK = 16


def calendar_shard_column() -> Column:
    """Return a shard ID that co-locates consecutive races, so a live batch touches few shards."""
    round_bucket = integer_divide(col("round_number"), RACES_PER_RANGE)
    return (
        pmod(xxhash64("season", round_bucket), lit(NUM_SHARDS))
        .cast("int")
        .alias(SHARD_COLUMN)
    )


def merge_into(
    table: PartitionedTable,
    changes_df: DataFrame,
    merge_keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Upsert changes into a table in a single commit and return the rewritten shards.

    ``merge_fn`` receives the changes plus the existing rows that match on ``merge_keys``, and
    returns their replacements. Unmatched rows in the affected shards are copied unchanged, and
    other shards are not read. The merge is idempotent if ``merge_fn`` ignores duplicates.
    """
    shards = [
        row[0]
        for row in collect_at_most(
            changes_df.select(SHARD_COLUMN).distinct(), NUM_SHARDS, "shards"
        )
    ]
    if not table.exists():
        merged_df = merge_fn(changes_df)
    elif shards:
        existing_df = table.read(shards)
        keys_df = changes_df.select(*merge_keys).distinct()
        upserted_df = merge_fn(
            union_by_name(
                [lookup(existing_df, keys_df, merge_keys, "semi"), changes_df]
            )
        )
        merged_df = upserted_df.unionByName(
            lookup(existing_df, keys_df, merge_keys, "anti")
        )
    else:
        return shards
    if len(shards) <= _MAX_FILES_PER_TASK:
        table.overwrite_partitions(merged_df)
    elif None not in shards and table.can_bundle(shards):
        table.overwrite_bundled(merged_df, shards)
    else:
        table.overwrite_partitions(merged_df.hint("rebalance", SHARD_COLUMN))
    return shards
