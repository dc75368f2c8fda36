"""Exact Shapley values of a tree ensemble's log-odds, against one baseline per row.

A feature coalition reaches a leaf if and only if it includes every feature whose actual value the
path requires and excludes every feature whose baseline it requires. This gives each leaf's
contribution in closed form, without enumerating coalitions (Lundberg et al., "From Local
Explanations to Global Understanding", 2020).
"""

from collections.abc import Iterator, Mapping, Sequence
from math import factorial

import numpy as np
from pyspark.sql import Row

Inputs = Mapping[str, np.ndarray]


def compute_shapley_values(
    trees: Sequence[Sequence[Row]], values: Inputs, baselines: Inputs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Shapley values for the inputs in ``baselines``, and the baseline and actual log-odds.

    Missing values are represented as NaN. Inputs without a baseline keep their actual value.
    """
    num_features = len(baselines)
    num_rows = len(next(iter(baselines.values())))
    feature_bits = {name: 1 << i for i, name in enumerate(baselines)}
    # Shapley weights: the probability that, in a random permutation, a given one of ``a`` features
    # comes after the other ``a - 1`` and before ``b`` further features.
    weights = np.zeros((num_features + 1, num_features + 1))
    for a, b in np.ndindex(num_features, num_features + 1):
        weights[a + 1, b] = factorial(a) * factorial(b) / factorial(a + b + 1)

    def iter_leaves(
        nodes: Sequence[Row], node_index: int, present, absent, reachable
    ) -> Iterator[tuple]:
        node = nodes[node_index]
        if node.leaf_value is not None:
            yield node.leaf_value * reachable, present, absent
            return
        name = node.feature_name or ""
        actual_child = _next_node(node, values[name])
        baseline_child = (
            _next_node(node, baselines[name]) if name in baselines else actual_child
        )
        for child in np.union1d(actual_child[reachable], baseline_child[reachable]):
            required = present | feature_bits.get(name, 0) * (baseline_child != child)
            excluded = absent | feature_bits.get(name, 0) * (actual_child != child)
            feasible = ((actual_child == child) | (baseline_child == child)) & (
                required & excluded == 0
            )
            yield from iter_leaves(
                nodes, child, required, excluded, reachable & feasible
            )

    contributions = np.zeros((num_features, num_rows))
    baseline_log_odds = np.zeros(num_rows)
    log_odds = np.zeros(num_rows)
    empty_mask = np.zeros(num_rows, int)
    bit_positions = np.arange(num_features)[:, None]
    for nodes in trees:
        for leaf_value, present, absent in iter_leaves(
            nodes, 0, empty_mask, empty_mask, np.ones(num_rows, bool)
        ):
            is_present = present >> bit_positions & 1
            is_absent = absent >> bit_positions & 1
            a = is_present.sum(axis=0)
            b = is_absent.sum(axis=0)
            contributions += is_present * (leaf_value * weights[a, b]) - is_absent * (
                leaf_value * weights[b, a]
            )
            baseline_log_odds += leaf_value * (a == 0)
            log_odds += leaf_value * (b == 0)
    return contributions, baseline_log_odds, log_odds


def _next_node(node: Row, values: np.ndarray) -> np.ndarray:
    is_below = values < (-np.inf if node.threshold is None else node.threshold)
    if_missing = node.if_not_below if node.if_missing is None else node.if_missing
    return np.select(
        [np.isnan(values), is_below], [if_missing, node.if_below], node.if_not_below
    )
