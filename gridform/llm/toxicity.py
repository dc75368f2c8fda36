"""A positive-unlabelled (PU) toxicity classifier, trained without labelled negative examples.

The negative-class risk is estimated as the unlabelled risk minus the prior-weighted contribution of
positives. A negative estimate indicates overfitting, so the gradient step is reversed (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gridform.llm.arrays import (
    hash_to_bucket,
    offsets_to_row_indices,
    run_offsets,
    sigmoid,
)
from gridform.llm.linear import SparseMatrix, minimize
from gridform.llm.sampling import SampleLimit
from gridform.llm.tasks import map_texts, iter_text_chunks
from gridform.llm.words import LETTERS, Words

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=12_000, text_bytes=40 << 20)

_NUM_BUCKETS = 1 << 22
_STEM_BYTES = (4, 5, 6, 7)
_MAX_FEATURES = 2_000
# Minimum lift in positive texts and minimum G statistic for a feature to be selected.
_MIN_LIFT = 3
_MIN_G_TEST_SCORE = 10.0
# Smoothing term added to the text length, to limit the weight of one word in a very short text.
_LENGTH_PRIOR = 20
_REG_PARAM = 1e-4
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over length-normalized frequencies of hashed words and stems (``cues``).

    A null or empty text scores the same as any text with no selected features. If either training
    set is empty, or no feature discriminates between them, every score equals the prior.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        positive_df: DataFrame,
        unlabelled_df: DataFrame,
        prior: float,
        sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    ) -> ToxicityModel:
        """Fit on both inputs' ``text``. ``prior`` is the toxic fraction of ``unlabelled_df``.

        Each input contributes at most half of ``sample_limit``. Repeated texts are deduplicated.
        """
        dfs_by_label = {"confirmed": positive_df, "unlabelled": unlabelled_df}
        left_df, right_df = (
            dfs_by_label[name].select("text", lit(name).alias("label"))
            for name in dfs_by_label
        )
        texts, labels = sample_limit.draw(left_df.union(right_df))
        is_positive = np.array([label == "confirmed" for label in labels], bool)
        return cls.fit_texts(
            texts.filter(is_positive), texts.filter(~is_positive), prior
        )

    @classmethod
    def fit_texts(
        cls, positives: pa.Array, unlabelled: pa.Array, prior: float
    ) -> ToxicityModel:
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        features = _select_features(
            positives, unlabelled.filter(pc.invert(pc.is_in(unlabelled, positives)))
        )
        if not len(features) or not len(unlabelled):
            return cls(
                np.empty(0, np.int64), np.empty(0), math.log(prior / (1 - prior))
            )
        risk = NonNegativeRisk(
            _build_design_matrix(positives, features),
            _build_design_matrix(unlabelled, features),
            prior,
        )
        weights = minimize(
            risk.gradient, np.zeros(len(features) + 1), _TRAINING_STEPS, _LEARNING_RATE
        )
        return cls(features, weights[:-1], float(weights[-1]))

    def score(self, text_col: Column | str) -> Column:
        """Return a toxicity score between 0 and 1 for each full text."""
        return map_texts(
            text_col, lambda texts: [self.score_texts(texts)], "score double"
        ).score

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_design_matrix(texts, self.cues) @ np.append(self.weights, self.bias)
        )


@dataclass(frozen=True)
class NonNegativeRisk:
    """Non-negative PU risk under sigmoid loss. Each matrix ends with an all-ones bias column."""

    confirmed: SparseMatrix
    unlabelled: SparseMatrix
    prior: float

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = _mean_score_and_gradient(self.confirmed, weights)
        unlabelled_mean, unlabelled_grad = _mean_score_and_gradient(
            self.unlabelled, weights
        )
        negative_grad = unlabelled_grad - self.prior * positive_grad
        weight_decay = _REG_PARAM * np.append(weights[:-1], 0)
        if unlabelled_mean - self.prior * positive_mean < 0:
            return weight_decay - negative_grad
        return weight_decay + negative_grad - self.prior * positive_grad


def _mean_score_and_gradient(
    design_matrix: SparseMatrix, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(design_matrix @ weights)
    return scores.mean(), design_matrix.transposed() @ (scores * (1 - scores)) / len(
        scores
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of words and stems (one row per feature type) and text offsets."""
    words = Words.of(pc.utf8_lower(texts), LETTERS)
    hashes = np.stack([words.hashes(), *words.stem_hashes(_STEM_BYTES)])
    return hash_to_bucket(hashes, _NUM_BUCKETS), words.offsets


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Build a matrix of normalized feature frequencies per text, with a trailing bias column."""
    is_selected = np.zeros(_NUM_BUCKETS, bool)
    is_selected[features] = True
    bias_entries = (
        np.arange(len(texts)),
        np.full(len(texts), len(features)),
        np.ones(len(texts)),
    )
    entries, row_offset = [bias_entries], 0
    for chunk in iter_text_chunks(texts):
        buckets, offsets = _extract_features(chunk)
        feature_types, positions = np.nonzero(is_selected[buckets])
        flat_indices = (
            np.searchsorted(offsets, positions, "right") - 1
        ) * _NUM_BUCKETS + buckets[feature_types, positions]
        rows, matched_buckets, _, normalized_tf = _compute_term_frequencies(
            flat_indices, offsets
        )
        entries.append(
            (
                row_offset + rows,
                np.searchsorted(features, matched_buckets),
                normalized_tf,
            )
        )
        row_offset += len(chunk)
    return SparseMatrix(
        *map(np.concatenate, zip(*entries, strict=True)),
        (row_offset, len(features) + 1),
    )


def _compute_term_frequencies(
    flat_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return row, bucket, count and sqrt-length-normalized count per distinct (text, bucket)."""
    flat_indices = np.sort(flat_indices, axis=None)
    runs = run_offsets(flat_indices)
    (rows, buckets), counts = np.divmod(flat_indices[runs[:-1]], _NUM_BUCKETS), np.diff(
        runs
    )
    return (
        rows,
        buckets,
        counts,
        counts * np.sqrt(100 / (np.diff(offsets) + _LENGTH_PRIOR))[rows],
    )


def _select_features(positives: pa.Array, unlabelled: pa.Array) -> np.ndarray:
    """Select the buckets whose presence or repeated use is overrepresented in positive texts."""
    positive_rate = len(positives) / (len(positives) + len(unlabelled) + 1)
    doc_freqs = zip(
        _compute_document_frequencies(positives),
        _compute_document_frequencies(unlabelled),
        strict=True,
    )
    return np.union1d(
        *(
            _find_enriched_buckets(n_positive, n_unlabelled, positive_rate)
            for n_positive, n_unlabelled in doc_freqs
        )
    )


def _find_enriched_buckets(
    n_positive: np.ndarray, n_unlabelled: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return the buckets that most significantly exceed the expected ``positive_rate`` (G-test)."""
    buckets = np.flatnonzero(
        n_positive * (1 - positive_rate) > _MIN_LIFT * n_unlabelled * positive_rate
    )
    n_positive = n_positive[buckets]
    n_unlabelled = n_unlabelled[buckets]
    n_total = n_positive + n_unlabelled
    g_scores = 2 * n_positive * np.log(n_positive / (n_total * positive_rate))
    g_scores += (
        2
        * n_unlabelled
        * np.log(np.maximum(n_unlabelled, 1) / (n_total * (1 - positive_rate)))
    )
    top_indices = np.argsort(-g_scores, kind="stable")[:_MAX_FEATURES]
    return buckets[top_indices[g_scores[top_indices] >= _MIN_G_TEST_SCORE]]


def _compute_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Count the texts containing each bucket, and those repeating it with normalized TF >= 1."""
    doc_freqs = np.zeros((2, _NUM_BUCKETS), np.int32)
    for chunk in iter_text_chunks(texts):
        features, offsets = _extract_features(chunk)
        _, buckets, counts, normalized_tf = _compute_term_frequencies(
            offsets_to_row_indices(offsets) * _NUM_BUCKETS + features, offsets
        )
        np.add.at(doc_freqs[0], buckets, np.int32(1))
        np.add.at(
            doc_freqs[1], buckets[(counts > 1) & (normalized_tf >= 1)], np.int32(1)
        )
    return doc_freqs
