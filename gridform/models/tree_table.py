"""Scoring with boosted trees stored as a node table, independent of the training library."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_append, col, element_at, expr

from gridform.functions.probabilities import sigmoid
from gridform.models.inputs import InputLayout, input_value
from gridform.sources.literals import collect_at_most

MAX_TREES = 5_000

# The initial log-odds of 0. Using a higher-order function keeps the trees out of whole-stage code
# generation, which would inline them all into one method too large for the JVM to compile. Each
# tree gets its own method instead, which makes scoring five times as fast.
_INITIAL_SCORE_SQL = "aggregate(array(0D), 0D, (total, term) -> total + term)"


@dataclass(frozen=True)
class TreeTableModel:
    """Trees compiled to nested SQL ``IF``, so scoring needs no join, shuffle or Python worker."""

    trees: Sequence[Sequence[Row]]
    layout: InputLayout

    @classmethod
    def read(
        cls, model_trees: DataFrame, layout: InputLayout | None = None
    ) -> TreeTableModel:
        """Load the trees in boosting order. The layout defaults to their split features."""
        tree_rows = sorted(
            collect_at_most(model_trees, MAX_TREES, "trees"), key=lambda t: t.tree_id
        )
        trees = [tree.nodes for tree in tree_rows]
        return cls(trees, layout or InputLayout.of_names(_get_split_features(trees)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the podium ``probability``. Requires the numeric features and ``circuit_name``."""
        inputs_df, leaf_exprs = self._leaves(df)
        probability = sigmoid(expr(_build_sum_sql([_INITIAL_SCORE_SQL, *leaf_exprs])))
        return inputs_df.select(*df.columns, probability.alias("probability"))

    def with_staged_log_odds(self, df: DataFrame) -> DataFrame:
        """Add ``staged_log_odds``: an array of the log-odds after 0, 1, 2, ... trees."""

        def append_running_sum(acc: Column, leaf: Column) -> Column:
            return array_append(acc, element_at(acc, -1) + leaf)

        inputs_df, leaf_exprs = self._leaves(df)
        terms = col("_terms")
        staged = aggregate(
            F.slice(terms, 2, len(leaf_exprs)), F.slice(terms, 1, 1), append_running_sum
        )
        terms_df = inputs_df.withColumn(
            "_terms", expr(f"array({', '.join([_INITIAL_SCORE_SQL, *leaf_exprs])})")
        )
        return terms_df.select(*df.columns, staged.alias("staged_log_odds"))

    @property
    def tested_inputs(self) -> list[str]:
        return _get_split_features(self.trees)

    def _leaves(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` with a column added per model input, and SQL for each tree's leaf value."""
        names = dict.fromkeys([*self.layout.names, *_get_split_features(self.trees)])
        input_cols = {name: f"_input_{i}" for i, name in enumerate(names)}
        inputs_df = df.withColumns(
            {column: input_value(name) for name, column in input_cols.items()}
        )
        return inputs_df, [_tree_to_sql(nodes, 0, input_cols) for nodes in self.trees]


def _build_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum, recursively splitting long sums to limit expression depth."""
    if len(terms) <= 64:
        return " + ".join(terms)
    mid = len(terms) // 2
    return f"({_build_sum_sql(terms[:mid])}) + ({_build_sum_sql(terms[mid:])})"


def _is_split(node: Row | None) -> bool:
    return node is not None and node.leaf_value is None


def _get_split_feature(node: Row) -> str:
    return node.feature_name or ""


def _get_split_features(trees: Sequence[Sequence[Row]]) -> list[str]:
    return sorted(
        {
            _get_split_feature(node)
            for nodes in trees
            for node in nodes
            if _is_split(node)
        }
    )


def _tree_to_sql(
    nodes: Sequence[Row], node_index: int, input_cols: dict[str, str]
) -> str:
    """Compile the subtree at ``node_index`` to SQL. A null condition takes the else branch."""
    node = nodes[node_index]
    if not _is_split(node):
        return _double_literal(node.leaf_value)
    column = input_cols[_get_split_feature(node)]
    is_below = (
        "false"
        if node.threshold is None
        else f"{column} < {_double_literal(node.threshold)}"
    )
    below, not_below = (
        _tree_to_sql(nodes, child, input_cols)
        for child in (node.if_below, node.if_not_below)
    )
    if node.if_missing == node.if_below:
        return f"IF({column} IS NULL OR {is_below}, {below}, {not_below})"
    split_sql = f"IF({is_below}, {below}, {not_below})"
    if node.if_missing in (node.if_not_below, None):
        return split_sql
    return f"IF({column} IS NULL, {_tree_to_sql(nodes, node.if_missing, input_cols)}, {split_sql})"


def _double_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
