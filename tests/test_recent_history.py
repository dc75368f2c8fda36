"""Tests that recent history is correct at any depth, with bounded lookups per entrant."""

from collections import Counter

import pytest

from gridform.operators.joins import lookup
from gridform.plans.serving import snapshots
from gridform.plans.serving.snapshots import entrant_recent_history
from tests.made_up import write_tables

# Synthetic starts for car 7, which two drivers share in round 22. Car 8 has never raced.
STARTS = sorted([(n, "AAA") for n in range(1, 70)] + [(22, "BBB")])
ROUNDS = range(1, 73)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write input tables with every row duplicated, null place and status, and some null keys."""
    results = [
        {
            "row_id": i,
            "season": 2024,
            "round_number": n,
            "driver_number": 7,
            "abbreviation": code,
        }
        for i, (n, code) in enumerate([*STARTS, (5, None)])
    ]
    entries = [(f"2024_{n}", 7) for n in ROUNDS]
    entries += [("2024_9", 8), ("2024_9", None), ("2024_x", 7), (None, 7)]
    sheets = [
        {"row_id": i, "race_id": race_id, "driver_id": driver_id}
        for i, (race_id, driver_id) in enumerate(entries * 2)
    ]
    tables = {"race_results": results * 2, "entry_sheets": sheets}
    return write_tables(tmp_path_factory.mktemp("career"), tables)


@pytest.mark.parametrize("depth", [1, 22, 50])
def test_history_is_complete_for_every_round_and_depth(either, data_dir, depth):
    expected = [("2024_1", 7, 0, *[None] * 5), ("2024_9", 8, 0, *[None] * 5)]
    for n in ROUNDS:
        prior_starts = [start for start in reversed(STARTS) if start[0] < n]
        for recency, start in enumerate(prior_starts[:depth], 1):
            expected.append((f"2024_{n}", 7, recency, 2024, *start, None, None))
    history_df = entrant_recent_history(either, data_dir, depth)
    assert Counter(map(tuple, history_df.collect())) == Counter(expected)


def test_at_most_two_lookups_per_entrant_and_no_window_recomputation(
    cramped, data_dir, monkeypatch
):
    request_counts = []

    def counting_lookup(facts_df, *args):
        request_counts.append(facts_df.count())
        return lookup(facts_df, *args)

    monkeypatch.setattr(snapshots, "lookup", counting_lookup)
    history_df = entrant_recent_history(cramped, data_dir)
    assert 0 < sum(request_counts) <= 2 * (len(ROUNDS) + 1)
    assert "Window" not in history_df._jdf.queryExecution().optimizedPlan().toString()


def test_rejects_depth_below_one(spark, data_dir):
    with pytest.raises(ValueError, match="at least 1"):
        entrant_recent_history(spark, data_dir, depth=0)
