"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gridform.operators.sizing import (
    OversizedGroups,
    is_small,
    detect_skewed_groups,
    estimate_partition_count,
    get_shuffle_partitions,
    will_be_broadcast,
)
from gridform.session import unless_configured
from gridform.sources.scratch import materialize

# Every task emits the set of salts it used per group, so the salt count must stay bounded.
_MAX_SALTS = 1024

# Lets a join skip the shuffle when both sides are co-partitioned on one of the join keys.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

Join = Callable[[DataFrame], DataFrame]


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a table with at most a few rows per key. ``how`` is inner or any left join.

    No broadcast is forced: Spark decides from the lookup table's estimated or runtime size. If a
    shuffle join is possible, hot keys are salted and their lookup rows are replicated per salt.
    Skew is detected on ``facts``, or on ``skewed_like`` if the facts derive from a DataFrame that
    is cheaper to scan.
    """
    sizing_df = facts if skewed_like is None else skewed_like
    skew = (
        None
        if is_small(sizing_df) or will_be_broadcast(lookup_df)
        else detect_skewed_groups(sizing_df, on)
    )
    if skew is None:
        return facts.join(lookup_df, list(on), how)
    return (
        _salt_hot_keys(facts, skew)
        .join(_replicate_per_salt(lookup_df, skew), [*on, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, for tables whose groups are typically very large.

    Every group is salted by ``salt_by``, and its aggregates are replicated only to the salts it
    uses. This skips skew detection but scans the input twice. Keys must not be null.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_by), lit(num_salts)))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = salted_df.groupBy(*by).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    replicated_df = aggregated_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, [*by, "_salt"]).drop("_salt")


@contextmanager
def repeated_lookup(
    facts: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the facts to a lookup table with one row per fact key.

    Intended for loops where only the lookup table should be shuffled. Small fact tables are
    broadcast; large ones are salted, partitioned and sorted once. Results must be materialized
    before the context exits.
    """
    if will_be_broadcast(facts):
        yield lambda lookup_df: lookup_df.join(broadcast(facts), list(on))
        return
    skew = detect_skewed_groups(facts, on)
    join_keys = list(on) if skew is None else [*on, "_salt"]
    prepared_df = facts if skew is None else _salt_hot_keys(facts, skew)
    prepared_df = prepared_df.repartition(
        get_shuffle_partitions(facts.sparkSession), *join_keys
    )
    prepared_df = prepared_df.sortWithinPartitions(*join_keys).persist()

    def join(lookup_df: DataFrame) -> DataFrame:
        return prepared_df.join(
            lookup_df if skew is None else _replicate_per_salt(lookup_df, skew),
            join_keys,
        ).drop("_salt")

    try:
        yield join
    finally:
        prepared_df.unpersist()


@contextmanager
def alternating_lookups(
    facts: DataFrame, group: Sequence[str], member: Sequence[str]
) -> Iterator[tuple[Join, Join]]:
    """Yield ``repeated_lookup`` joins on group and member, for loops that aggregate by each.

    Partitioning the facts by one key would make each aggregation by the other shuffle nearly all
    of them. Instead, groups that share a member are co-located in blocks, so each key is shuffled
    only once per block it appears in.
    """
    spark = facts.sparkSession
    with ExitStack() as stack:
        if will_be_broadcast(facts):
            yield tuple(
                stack.enter_context(repeated_lookup(facts, on))
                for on in (group, member)
            )
            return
        stack.enter_context(unless_configured(spark, _COPARTITION_JOIN_SETTINGS))
        num_partitions = estimate_partition_count(spark, facts.count())

        def persist_eagerly(rows: DataFrame) -> DataFrame:
            stack.callback(rows.persist().unpersist)
            # The planner only knows the cached partitioning once the cache is populated.
            rows.count()
            return rows

        def build_join(on: Sequence[str]) -> Join:
            keys_df = prepared_df.select(*on, "_block").distinct()
            key_blocks_df = persist_eagerly(
                keys_df.repartition(get_shuffle_partitions(spark), *on)
            )

            def join(lookup_df: DataFrame) -> DataFrame:
                replicated_df = key_blocks_df.join(
                    lookup_df.hint("shuffle_hash"), list(on)
                )
                copartitioned_df = replicated_df.repartition(
                    num_partitions, "_block"
                ).hint("shuffle_hash")
                return prepared_df.join(copartitioned_df, ["_block", *on]).drop(
                    "_block"
                )

            return join

        prepared_df = persist_eagerly(
            _assign_blocks(facts, group, member).repartition(num_partitions, "_block")
        )
        yield build_join(group), build_join(member)


def _assign_blocks(
    facts: DataFrame, group: Sequence[str], member: Sequence[str]
) -> DataFrame:
    """Add ``_block``, the MinHash of the group's members. Skewed blocks are split by salting."""
    blocks_df = facts.groupBy(*group).agg(F.min(F.hash(*member)).alias("_block"))
    joined_df = materialize(lookup(facts, materialize(blocks_df), group, "inner"))
    if (skew := detect_skewed_groups(joined_df, ["_block"])) is None:
        return joined_df
    return (
        _salt_hot_keys(joined_df, skew)
        .withColumn("_block", F.hash("_block", "_salt"))
        .drop("_salt")
    )


def _salt_hot_keys(facts: DataFrame, skew: OversizedGroups) -> DataFrame:
    return skew.salted(facts, "_salt").drop("_hot")


def _replicate_per_salt(lookup_df: DataFrame, skew: OversizedGroups) -> DataFrame:
    salts = explode(sequence(lit(0), col("_pieces") - 1))
    return skew.marked(lookup_df).select(*lookup_df.columns, salts.alias("_salt"))
