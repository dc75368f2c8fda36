"""Tests that compare DataFrame operators with brute-force results on synthetic data."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridform.operators.asof import join_latest_before
from gridform.operators.codes import with_first_seen_codes, with_sorted_codes
from gridform.operators.components import find_connected_components
from gridform.operators.indexing import add_row_index, add_cumulative_offsets
from gridform.operators.joins import lookup, repeated_lookup
from gridform.operators.medians import fill_with_group_medians
from gridform.operators.metrics import roc_auc
from gridform.operators.ranking import with_picks
from gridform.operators.revisions import get_latest_records
from gridform.operators.splitting import (
    SplitBoundaries,
    chronological_split,
    expanding_window_folds,
)
from gridform.sources.literals import collect_at_most, create_literal_df
from tests.comparing import brute_force_roc_auc, assert_same_rows

FACT_ROWS = list(
    enumerate(["hot"] * 90 + [None] * 40 + ["unlisted"] * 40 + ["a", "b", "b"])
)
LOOKUP_VALUES = {"hot": 1, "b": 2, "unused": 3}


def test_get_latest_records_keeps_whole_row_including_nulls(spark):
    revisions = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 3, "kept")]
    df = create_literal_df(spark, revisions, "key string, row_id int, note string")
    assert_same_rows(
        get_latest_records(df, ["key"]).collect(), [("a", 2, None), (None, 3, "kept")]
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(key, n, LOOKUP_VALUES.get(key)) for n, key in FACT_ROWS]),
        (
            "inner",
            [
                (key, n, LOOKUP_VALUES[key])
                for n, key in FACT_ROWS
                if key in LOOKUP_VALUES
            ],
        ),
        ("semi", [(key, n) for n, key in FACT_ROWS if key in LOOKUP_VALUES]),
        ("anti", [(key, n) for n, key in FACT_ROWS if key not in LOOKUP_VALUES]),
    ],
)
def test_lookup(either, how, expected):
    facts_df = create_literal_df(either, FACT_ROWS, "n int, key string")
    lookup_df = create_literal_df(
        either, LOOKUP_VALUES.items(), "key string, value int"
    )
    assert_same_rows(lookup(facts_df, lookup_df, ["key"], how).collect(), expected)


def test_repeated_lookup(either):
    lookup_df = create_literal_df(
        either, LOOKUP_VALUES.items(), "key string, value int"
    )
    with repeated_lookup(
        create_literal_df(either, FACT_ROWS, "n int, key string"), ["key"]
    ) as join:
        assert join(lookup_df).agg(F.sum("value")).first()[0] == 90 * 1 + 2 * 2


def test_sorted_codes_use_code_point_order(either):
    names = ["b", "\U0001d400", "B", None, "\uff21", "", "b", "b "]
    df = create_literal_df(either, [[name] for name in names], "name string")
    ranks = {
        name: rank for rank, name in enumerate([None, *sorted(set(names) - {None})])
    }
    encoded = with_sorted_codes(df, "name", "code").collect()
    assert_same_rows(encoded, [(name, ranks[name]) for name in names])


def test_first_seen_codes_skip_nulls(either):
    names = [None, "z", "a", "z", None, "", "a"]
    df = create_literal_df(either, enumerate(names), "n int, t string").withColumn(
        "race", lit(1)
    )
    encoded = (
        with_first_seen_codes(df, ["race"], "t", "n", "code").orderBy("n").collect()
    )
    assert [row.code for row in encoded] == [0, 1, 2, 1, 0, 3, 2]


def test_row_indexes_and_offsets_are_global_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).select((col("id") * 37 % 1000).alias("n"))
    indexed_df, count = add_row_index(df, ["n"], "index")
    assert (sorted(indexed_df.collect()), count) == (
        [(n, n) for n in range(1000)],
        1000,
    )
    offsets_df, total = add_cumulative_offsets(df, ["n"], "n", "before")
    assert sorted(offsets_df.collect()) == [(n, sum(range(n))) for n in range(1000)]
    assert total == sum(range(1000))


def test_chronological_split_and_expanding_window_folds(spark):
    assert SplitBoundaries.of(1758) == (1200, 1550)
    split_df, _ = chronological_split(spark.range(5), ["id"], SplitBoundaries(2, 3))
    assert [row.split for row in sorted(split_df.collect())] == ["train"] * 2 + [
        "val"
    ] + ["test"] * 2
    assert expanding_window_folds(20) == [
        (0, 5, 8),
        (1, 8, 11),
        (2, 11, 14),
        (3, 14, 17),
        (4, 17, 20),
    ]


def test_imputes_nulls_with_interpolated_group_medians(either):
    rng = random.Random(5)
    groups = {
        "even": [1, 2, 3, 10, None],
        "blank": [None] * 60,
        "tied": rng.choices([None, 1, 2, 3], k=100),
        None: [None, *rng.sample(range(1000), 150)],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    non_null = {
        group: [v for v in values if v is not None] for group, values in groups.items()
    }
    medians = {
        group: float(median(values)) for group, values in non_null.items() if values
    }
    imputed_df = fill_with_group_medians(
        create_literal_df(either, rows, "g string, x int"), ["g"], ["x"]
    )
    expected = [(g, medians.get(g) if x is None else float(x)) for g, x in rows]
    assert medians["even"] == 2.5
    assert_same_rows(imputed_df.collect(), expected)


def test_as_of_join_matches_only_strictly_earlier_rows(either):
    rng = random.Random(6)
    timestamps = {"hot": sorted(rng.choices(range(5, 40), k=150)), "rare": [20]}
    states = [
        (key, *state) for key in timestamps for state in enumerate(timestamps[key])
    ]
    request_keys = rng.choices(["hot", "hot", "rare", "new"], k=200)
    requests = [(key, n, rng.randrange(45)) for n, key in enumerate(request_keys)]
    joined_df = join_latest_before(
        create_literal_df(either, requests, "key string, request int, moment int"),
        create_literal_df(either, states, "key string, number int, moment int"),
        key="key",
        time=["moment"],
        sequence="number",
        request_id=["request"],
    )
    expected = [
        (
            key,
            n,
            as_of,
            max((s for k, s, ts in states if k == key and ts < as_of), default=None),
        )
        for key, n, as_of in requests
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_picks_fall_back_to_top_three(either):
    races = {
        "clear": [0.5, 0.1, 0.9, 0.5, 0.7, 0.2],
        "open": [0.1, 0.4, 0.3, 0.3, 0.3],
        "one": [0.0],
    }
    rows = [
        (race, *forecast)
        for race, probs in races.items()
        for forecast in enumerate(probs)
    ]
    df = create_literal_df(either, rows, "race string, car int, p double")
    picks_df = (
        with_picks(df, ["race"], "p", "car").dropna().orderBy("race", "pick_number")
    )
    assert picks_df.select("race", "car", "is_fallback").collect() == [
        *[("clear", car, False) for car in (2, 4, 0, 3)],
        ("one", 0, True),
        *[("open", car, True) for car in (1, 2, 3)],
    ]


def test_roc_auc_counts_ties_as_half(either):
    rng = random.Random(7)
    scores = [round(rng.random(), 2) for _ in range(400)]
    labels = [int(rng.random() < score) for score in scores]
    rows = [("mixed", *row) for row in zip(scores, labels)] + [("one class", 0.5, 1)]
    df = create_literal_df(
        either, rows, "model string, probability double, is_podium int"
    )
    assert_same_rows(
        roc_auc(df, ["model"]).select("model", "roc_auc").collect(),
        [("mixed", brute_force_roc_auc(labels, scores)), ("one class", None)],
    )


def test_connected_components_with_long_chain_star_and_self_loop(either):
    chain = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((260, n) for n in range(200, 260)),
        (300, 300),
        (301, None),
    ]
    roots_df = find_connected_components(
        create_literal_df(either, edges * 2, "a int, b int"), "a", "b"
    )
    expected = [(n, 0) for n in range(1, 100)] + [(n, 200) for n in range(201, 261)]
    assert sorted(roots_df.collect()) == expected


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "trees")) == 3
    with pytest.raises(ValueError, match="at most 3 trees"):
        collect_at_most(spark.range(4), 3, "trees")
