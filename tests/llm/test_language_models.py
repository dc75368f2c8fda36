"""Tests for the Bloom filter and exact unigram language models against pure-Python reference counts."""

import math
from collections import Counter

import numpy as np
import pytest

from gridform.llm.bloom import DECODED_COUNTS, LogFrequencyFilter, build_segment
from gridform.llm.ngram_model import BloomLanguageModel, Smoothing
from gridform.llm.unigram_model import UnigramModel
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, edge_case_rows, prose, words_of

TRAINING_ROWS = edge_case_rows()[:-1] + [
    (n, prose(n % 25, 80, "ab")) for n in range(100, 160)
]
SCORING_ROWS = edge_case_rows() + [(n, prose(n, 80, "ab")) for n in range(20, 30)]


def ngram_counts(rows, order: int) -> Counter:
    counts = Counter()
    for row in rows:
        tokens = [None, *words_of(row[1]), None]
        for stop in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[stop - n : stop]) for n in range(1, min(order, stop) + 1)
            )
    return counts


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys, absent_keys = np.random.default_rng(0).integers(
        2**64, size=(2, 20_000), dtype=np.uint64
    )
    counts = np.append(np.random.default_rng(1).zipf(2, len(keys) - 1), 2**40)
    bits = build_segment(keys, counts)
    bloom = LogFrequencyFilter(bits, np.array([0, len(bits)]))
    code_errors = bloom.codes(keys) - (1 + np.floor(np.log2(counts)))
    assert code_errors.min() == 0 and (code_errors > 0).mean() < 0.015
    assert (bloom.codes(absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 1 << 20])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, broadcast_bytes):
    counts = ngram_counts(TRAINING_ROWS, 1)
    model = UnigramModel.fit(documents(spark, TRAINING_ROWS, clashing=True))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in SCORING_ROWS:
        token_counts = [counts[token,] for token in [*words_of(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), score)
        )
    docs = documents(spark, SCORING_ROWS, clashing=True)
    scored = model.score(docs, "doc_id", max_broadcast_bytes=broadcast_bytes)
    assert_same_rows(scored.collect(), expected)


def test_bloom_scores_match_quantised_counts_with_and_without_broadcast(spark):
    counts = ngram_counts(TRAINING_ROWS, 3)
    unigrams = ngram_counts(TRAINING_ROWS, 1)
    totals = unigrams.total(), len(unigrams)

    def compute_reference_score(text: str | None) -> float:
        tokens, score = [None, *words_of(text), None], 0.0
        for stop in range(2, len(tokens) + 1):
            ngrams = [
                tuple(tokens[stop - n : stop]) for n in range(1, min(3, stop) + 1)
            ]
            probability = (get_quantised_count(ngrams[0]) + 0.5) / (
                totals[0] + 0.5 * (totals[1] + 1)
            )
            for ngram in ngrams[1:]:
                context_count = get_quantised_count(ngram[:-1])
                probability += (
                    0.8
                    * (get_quantised_count(ngram) - context_count * probability)
                    / (context_count + 5)
                )
            score += math.log10(probability)
        return score

    def get_quantised_count(ngram: tuple) -> float:
        return DECODED_COUNTS[counts[ngram].bit_length()]

    training_docs = documents(spark, TRAINING_ROWS)
    docs = documents(spark, SCORING_ROWS, clashing=True)
    model = BloomLanguageModel.fit(
        training_docs, *totals, Smoothing(3, 0.8, 5), segment_tokens=700
    )
    broadcast_df = model.score(docs)
    shuffled_df = model.score(docs, 0, block_bytes=500_000)
    assert broadcast_df.columns == shuffled_df.columns == docs.columns
    rows = broadcast_df.select("doc_id", "text", "score").collect()
    assert_same_rows(shuffled_df.select("doc_id", "text", "score").collect(), rows)
    for doc_id, text, score in rows:
        assert score < 0 and (
            doc_id == 9
            or score == pytest.approx(compute_reference_score(text), 0.04, 0.5)
        )


def test_models_handle_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a b")])
    unigram_model = UnigramModel.fit(empty_df)
    bloom_model = BloomLanguageModel.fit(empty_df, 0, 0)
    assert unigram_model.score(bloom_model.score(docs), "score").collect() == [
        (0, 3, 0, 0)
    ]
    assert unigram_model.score(bloom_model.score(empty_df), "score").isEmpty()
