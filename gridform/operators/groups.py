"""Skew-aware window functions.

A plain window processes each group in a single task, and one race, team or model can account for
a third of a table. ``group_rows`` estimates group sizes first. If no group is skewed, as with any
small input, this is equivalent to ``Window.partitionBy(...).orderBy(...)``::

    group_rows(results, "driver")
        .ordered_by("season", "round_number")
        .trailing(form=WindowFrame(F.avg, "finish_position", rows=5))
        .within("circuit_name")
        .stats(circuit_mean=F.avg("finish_position"))
        .rows()

Otherwise each skewed group is split into blocks and the window runs per block. Cross-block state
(group aggregates, totals of preceding blocks, or their boundary rows) comes from a separate job
that reads only the required rows and columns. The table is still shuffled only once, and the
results are identical. Null is treated as a regular grouping key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from gridform.functions.numbers import integer_divide
from gridform.operators.constants import lookup_row, with_range_number
from gridform.operators.sizing import (
    SAMPLE_ROWS_PER_TASK,
    OversizedGroups,
    is_small,
    measurable,
    detect_skewed_groups,
)
from gridform.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]
Combine = Callable[[Column, Column], Column]
# Takes a DataFrame, grouping keys and value columns, and returns one aggregated row per group.
Summarise = Callable[[DataFrame, list[str], list[str]], DataFrame]


class WindowFrame(NamedTuple):
    """A rolling aggregate over ``rows`` rows, ending ``skip`` rows before the current row."""

    aggregate: Aggregate
    value: Column | str
    rows: int
    skip: int = 0

    @property
    def reach(self) -> int:
        """The lookback, in rows, from the current row to the start of the frame."""
        return self.rows + self.skip - 1

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(-self.reach, -self.skip)
        )


def group_rows(df: DataFrame, *by: str, sized_like: DataFrame | None = None) -> Groups:
    """Group rows, checking large inputs for skew. Shuffled inputs are materialized first.

    To avoid that cost, pass ``sized_like``: a stored table with the same keys to sample instead.
    """
    if is_small(df):
        return Groups(df, by)
    if sized_like is None:
        df = sized_like = measurable(df, *by)
    skew = detect_skewed_groups(sized_like, by)
    if skew is None:
        return Groups(df, by)
    return SkewedGroups(skew.salted(measurable(df, *by), "_block"), by, hot=skew)


def nulls_last(column: str) -> list[Column]:
    """Return ``ordered_by`` keys that sort a column ascending with nulls last."""
    return [col(column).isNull(), col(column)]


@dataclass(frozen=True)
class Groups:
    """Groups that each fit in one task. Methods add columns; ``rows`` returns the result."""

    table: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...] = ()

    def rows(self) -> DataFrame:
        return self.table

    def within(self, *extra_keys: str) -> Groups:
        """Subdivide the groups by additional keys without another shuffle."""
        return Groups(self.table, (*self.by, *extra_keys))

    def ordered_by(self, *order: Column | str) -> Groups:
        """Set a total order per group: ascending, nulls first. Negate numbers for descending."""
        return replace(self, order=order)

    def derive(self, **columns: Column) -> Groups:
        """Add columns computed from row-level expressions."""
        return replace(self, table=self.table.withColumns(columns))

    def stats(self, **aggregates: Column) -> Groups:
        """Add group-level aggregates, such as min, mean or count, to each row."""
        return self.derive(
            **{name: aggregates[name].over(self._window) for name in aggregates}
        )

    def holistic_stats(
        self, aggregate: Aggregate, distributed_agg: Summarise, **columns: str
    ) -> Groups:
        """Like ``stats``, for an aggregate that buffers all its values, such as a median.

        Skewed groups use ``distributed_agg``, which must produce the same result as ``aggregate``.
        """
        return self.stats(
            **{name: aggregate(column) for name, column in columns.items()}
        )

    def numbered(self, name: str) -> Groups:
        """Add a 1-based bigint row number within each group."""
        return self.derive(**{name: row_number().over(self._ordered).cast("bigint")})

    def running_sum(self, **values: Column) -> Groups:
        """Add cumulative sums within each group, including the current row."""
        return self._running(F.sum, lambda a, b: coalesce(a + b, a, b), values)

    def running_max(self, **values: Column) -> Groups:
        """Add cumulative maximums within each group, including the current row."""
        return self._running(F.max, greatest, values)

    def trailing(self, **frames: WindowFrame) -> Groups:
        """Add rolling aggregates over trailing window frames."""
        return self.derive(
            **{name: frame.over(self._ordered) for name, frame in frames.items()}
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by)

    @property
    def _ordered(self) -> WindowSpec:
        if not self.order:
            raise ValueError("the groups need an order; call ordered_by first")
        return self._window.orderBy(*self.order)

    def _running(
        self, aggregate: Aggregate, combine: Combine, values: dict[str, Column]
    ) -> Groups:
        running_window = self._ordered.rowsBetween(Window.unboundedPreceding, 0)
        return self.derive(
            **{name: aggregate(values[name]).over(running_window) for name in values}
        )


@dataclass(frozen=True, kw_only=True)
class SkewedGroups(Groups):
    """A ``Groups`` variant that splits skewed groups into blocks.

    ``_hot`` holds the skewed group's ID and ``_block`` holds the block ID. For non-skewed
    groups, ``_hot`` is null and ``_block`` is 0.
    """

    hot: OversizedGroups

    def rows(self) -> DataFrame:
        return self.table.drop("_hot", "_block")

    def within(self, *extra_keys: str) -> Groups:
        return group_rows(self.rows(), *self.by, *extra_keys)

    def ordered_by(self, *order: Column | str) -> Groups:
        """Reassign blocks as sort key ranges, numbered from 1 across all skewed groups."""
        ordered = replace(self, table=measurable(self.table, *order), order=order)
        range_key = struct("_hot", _sort_key(order))
        blocked_df = with_range_number(
            ordered.table, range_key, ordered._fences(), "_block"
        )
        return replace(ordered, table=blocked_df)

    def stats(self, **aggregates: Column) -> Groups:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._stats(aggregates, lambda df: df.groupBy("_hot").agg(*agg_exprs))

    def holistic_stats(
        self, aggregate: Aggregate, distributed_agg: Summarise, **columns: str
    ) -> Groups:
        def aggregate_skewed(df: DataFrame) -> DataFrame:
            keyed_df = df.select(col("_hot").alias("_group"), *columns.values())
            return distributed_agg(keyed_df, ["_group"], list(columns.values())).toDF(
                "_hot", *columns
            )

        not_skewed = col("_hot").isNull()
        window_aggs = {
            name: aggregate(when(not_skewed, col(columns[name]))) for name in columns
        }
        return self._stats(window_aggs, aggregate_skewed)

    def numbered(self, name: str) -> Groups:
        return self.running_sum(**{name: lit(1)})

    def trailing(self, **frames: WindowFrame) -> Groups:
        inputs = {
            f"_input_{name}": _to_column(frame.value) for name, frame in frames.items()
        }
        sort_keys = {f"_order_{i}": _to_column(key) for i, key in enumerate(self.order)}
        prepared = self.derive(**inputs, **sort_keys, _is_own=lit(True))
        boundary_df = _replicate_boundary_rows(
            prepared._oversized.select(*self.by, "_hot", "_block", *sort_keys, *inputs),
            list(sort_keys),
            max(frame.reach for frame in frames.values()),
        )
        window = self._window.orderBy(*sort_keys)
        windowed_df = prepared.table.unionByName(
            boundary_df, allowMissingColumns=True
        ).withColumns(
            {
                name: frames[name]._replace(value=f"_input_{name}").over(window)
                for name in frames
            }
        )
        return replace(
            self,
            table=windowed_df.filter("_is_own").drop("_is_own", *sort_keys, *inputs),
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by, "_block")

    @property
    def _oversized(self) -> DataFrame:
        return self.table.filter(self.hot.prefilter & col("_hot").isNotNull())

    def _stats(
        self, aggregates: dict[str, Column], aggregate_skewed: Callable
    ) -> Groups:
        skewed_stats = lookup_row(aggregate_skewed(self._oversized), "_hot")
        columns = {
            name: when(col("_hot").isNull(), agg.over(self._window)).otherwise(
                skewed_stats[name]
            )
            for name, agg in aggregates.items()
        }
        return self.derive(**columns)

    def _running(
        self, aggregate: Aggregate, combine: Combine, values: dict[str, Column]
    ) -> Groups:
        running_window = self._ordered.rowsBetween(Window.unboundedPreceding, 0)
        block_window = Window.partitionBy("_hot").orderBy("_block")
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals_df = (
            self._oversized.groupBy("_hot", "_block")
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {name: aggregate(name).over(preceding_blocks) for name in values}
            )
        )
        prefix_totals = lookup_row(prefix_totals_df, "_block")
        columns = {
            name: combine(prefix_totals[name], aggregate(value).over(running_window))
            for name, value in values.items()
        }
        return self.derive(**columns)

    def _fences(self) -> DataFrame:
        """Return block lower bounds, evenly spaced over a sample of each skewed group.

        Block assignment therefore depends only on the row and is deterministic across retries.
        Each group's first bound has a null position, which sorts before all of its rows.
        """
        fraction = min(1.0, SAMPLE_ROWS_PER_TASK / self.hot.piece_rows)
        positions_df = self._oversized.select("_hot", _sort_key(self.order))
        rank = row_number().over(Window.partitionBy("_hot").orderBy("_position"))
        inner_bounds_df = (
            positions_df.sample(fraction, seed=1)
            .withColumn(
                "_piece",
                integer_divide(rank - 1, round(self.hot.piece_rows * fraction)),
            )
            .filter(col("_piece") > 0)
            .groupBy("_hot", "_piece")
            .agg(F.min("_position").alias("_position"))
        )
        first_bounds_df = self.hot.listing.select("_hot")
        return inner_bounds_df.drop("_piece").unionByName(
            first_bounds_df, allowMissingColumns=True
        )


def _replicate_boundary_rows(
    df: DataFrame, order: list[str], lookback: int
) -> DataFrame:
    """Replicate each block's last rows into the later blocks whose window frames include them."""
    reverse_rank = row_number().over(
        Window.partitionBy("_block").orderBy(*map(desc, order))
    )
    tail_df = df.withColumn("_from_end", reverse_rank).filter(
        col("_from_end") <= lookback
    )
    lookahead_window = (
        Window.partitionBy("_hot").orderBy(*order).rowsBetween(0, lookback)
    )
    replicated_df = (
        tail_df.withColumn("_until", F.max("_block").over(lookahead_window))
        .filter(col("_until") > col("_block"))
        .withColumn("_block", explode(sequence(col("_block") + 1, "_until")))
    )
    return materialize(replicated_df.select(*df.columns))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _sort_key(order: tuple[Column | str, ...]) -> Column:
    keys = (_to_column(key).alias(f"key_{i}") for i, key in enumerate(order))
    return struct(*keys).alias("_position")
