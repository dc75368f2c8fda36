"""Tests for data mixing: hand-computed source targets and resampling to meet them."""

import re
from collections import Counter

import pytest

from gridform.llm.mixing import (
    Mixture,
    compute_source_sizes,
    with_cyclic_weights,
    word_count,
)
from gridform.sources.literals import create_literal_df
from tests.llm.made_up import documents, edge_case_rows, words_of


def plan_mixture(docs) -> Mixture:
    return Mixture.plan(
        with_cyclic_weights(compute_source_sizes(docs, word_count("text")))
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # A budget of 900 is split by weights 1, 2, 3, 1, 2. "a" hits its cap first, then the null source.
    sizes = {"": 400, "B": 400, "a": 10, "\U0001d400": 0, None: 90}
    docs = documents(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    targets = dict(plan_mixture(docs).rates.select("source", "target").collect())
    assert targets == pytest.approx(
        {"": 200, "B": 400, "a": 30, "\U0001d400": 0, None: 270}
    )


def test_budget_above_all_caps_samples_every_weighted_source_at_max_rate(spark):
    rows = [("a", 10, 1.0), ("b", 5, 9.0), ("c", 7, None)]
    sources = create_literal_df(
        spark, rows, "source string, source_size bigint, weight double"
    )
    rates = Mixture.plan(sources, share=50, max_rate=2).rates.select("source", "rate")
    assert dict(rates.collect()) == {"a": 2, "b": 2, "c": 0}


def test_resampling_meets_targets_regardless_of_partitioning(spark, capsys):
    docs = documents(spark, [(n, "a b c", None, "hhhhik"[n % 6]) for n in range(6_000)])
    mixture = Mixture.plan(
        with_cyclic_weights(compute_source_sizes(docs, word_count("text")), (3, 3, 4))
    )

    def count_copies(df, seed: int = 0) -> Counter:
        return Counter(mixture.apply(df, seed).select("source", "doc_id").collect())

    copy_counts = count_copies(docs)
    for source, rate, size in (
        ("h", 0.45, 4_000),
        ("i", 1.8, 1_000),
        ("k", 2.4, 1_000),
    ):
        counts = [count for key, count in copy_counts.items() if key[0] == source]
        assert set(counts) <= {int(rate), int(rate) + 1}
        assert sum(counts) == pytest.approx(rate * size, rel=0.05)
    assert (
        count_copies(docs.repartition(5)) == copy_counts != count_copies(docs, seed=1)
    )
    mixture.apply(docs).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_preserves_all_columns_of_edge_case_rows(either):
    docs = documents(either, edge_case_rows(), clashing=True)
    sizes = Counter()
    for _, text, _, source in edge_case_rows():
        sizes[source] += len(words_of(text))
    mixture = plan_mixture(docs)
    assert dict(mixture.rates.select("source", "source_size").collect()) == sizes
    mixed = mixture.apply(docs)
    assert mixed.columns == docs.columns
    # Compared with the very long text, every other non-empty source is small enough to be upsampled 3x.
    upsampled_rows = [row for row in docs.collect() if row.source not in ("", "c")]
    assert Counter(row for row in mixed.collect() if row.source != "c") == Counter(
        upsampled_rows * 3
    )


def test_empty_input_produces_empty_mixture(spark):
    assert plan_mixture(documents(spark, [])).apply(documents(spark, [])).isEmpty()
