"""Licence notice detection using logistic regression on the word n-grams of each paragraph.

The classifier is multi-label, with one output per licence family and one for "any notice". A
notice that matches no family is classified as ``unknown``. Training examples combine perturbed
templates with paragraphs from the corpus, and a separate set of examples calibrates the
probabilities. Each prediction is then compared with the templates of its family, and is confirmed
if the paragraph contains most of one template's n-grams.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, sort_array

from gridform.llm.arrays import (
    hash_to_bucket,
    combine_hashes,
    ragged_to_arrow,
    run_offsets,
    sigmoid,
    arrow_to_ragged,
)
from gridform.llm.licence_texts import GRANT_TEMPLATES, build_standard_templates
from gridform.llm.linear import SparseMatrix, minimize
from gridform.llm.sampling import SampleLimit
from gridform.llm.tasks import Columns, map_texts
from gridform.llm.words import LETTERS_AND_DIGITS, Words

UNKNOWN = "unknown"
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=1_000, text_bytes=4 << 20)

_MAX_NGRAM_SIZE = 3
_WORD_BUCKETS = 1 << 16
_NUM_TRAINING_EXAMPLES = 9_000
_NUM_CALIBRATION_EXAMPLES = 1_500
_REG_PARAM = 1e-5
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.3
# Corpus paragraphs at or above this similarity may be notices, so they are not used as negatives.
_CANDIDATE_SIMILARITY_THRESHOLD = 0.3
_ENDS_PARAGRAPH = np.isin(np.arange(256), list(b'.!?:")\n'))
_NOTICE_FIELDS = {
    "family": "string",
    "probability": "double",
    "similarity": "double",
    "confirmed": "boolean",
    "start_byte": "bigint",
    "n_bytes": "bigint",
}


@dataclass(frozen=True)
class _NgramVocabulary:
    """Vocabulary of the word n-grams (n >= 2) that occur in the templates."""

    # Marks the hash buckets of template words, so most of a text can skip the n-gram lookup.
    is_word: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, templates: pa.Array) -> _NgramVocabulary:
        word_mask = np.zeros(_WORD_BUCKETS, bool)
        word_mask[
            hash_to_bucket(
                Words.of(templates, LETTERS_AND_DIGITS).hashes(), _WORD_BUCKETS
            )
        ] = True
        return cls(word_mask, np.unique(_hash_ngrams(templates, word_mask)[1]))

    def presence(self, paragraphs: pa.Array) -> SparseMatrix:
        """Return a binary paragraph-by-n-gram matrix, with entries sorted by paragraph."""
        rows, ngrams = _hash_ngrams(paragraphs, self.is_word)
        vocab_size = len(self.hashes)
        columns = np.minimum(np.searchsorted(self.hashes, ngrams), vocab_size - 1)
        cells = np.unique((rows * vocab_size + columns)[self.hashes[columns] == ngrams])
        return SparseMatrix(
            *np.divmod(cells, vocab_size),
            np.ones(len(cells)),
            (len(paragraphs), vocab_size),
        )


@dataclass(frozen=True)
class _TemplateIndex:
    phrases: _NgramVocabulary
    families: tuple[str, ...]
    # N-gram-by-template weights, normalised per template. Templates are ordered by family.
    shares: np.ndarray
    family_starts: np.ndarray

    @classmethod
    def of(cls, templates: Mapping[str, Sequence[str]]) -> _TemplateIndex:
        texts = pa.array([text for family in templates for text in templates[family]])
        vocabulary = _NgramVocabulary.of(texts)
        features = vocabulary.presence(texts)
        weights = np.zeros(features.shape[::-1], np.float32)
        weights[features.columns, features.rows] = (
            1 / np.bincount(features.rows)[features.rows]
        )
        family_starts = np.cumsum([0, *map(len, templates.values())])[:-1]
        return cls(vocabulary, tuple(templates), weights, family_starts)

    def similarities(self, features: SparseMatrix, rows: np.ndarray) -> np.ndarray:
        """Return each family's highest template containment score for each paragraph in ``rows``."""
        family_scores = np.zeros((len(rows), len(self.families)))
        for i, (start, stop) in enumerate(
            np.searchsorted(features.rows, [rows, rows + 1]).T
        ):
            template_scores = self.shares[features.columns[start:stop]].sum(axis=0)
            family_scores[i] = np.maximum.reduceat(template_scores, self.family_starts)
        return family_scores.round(4)


@dataclass(frozen=True)
class LicenceScanner:
    """Detects licence notices in each paragraph of a text.

    A paragraph ends at a blank line, or at a line break after closing punctuation. Texts are
    scanned in full. A null or empty text has no notices.
    """

    templates: _TemplateIndex
    # Log-odds coefficients. Rows: n-grams, then the intercept. Columns: families, then any notice.
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    ) -> LicenceScanner:
        """Fit on each family's templates, with negative examples sampled from ``docs.text``.

        ``docs`` may be empty, because template fragments also serve as negative examples.
        """
        texts, _ = sample_limit.draw(docs.select("text", lit("plain").alias("label")))
        return cls.fit_texts(texts, templates or build_standard_templates())

    @classmethod
    def fit_texts(
        cls, texts: pa.Array, templates: Mapping[str, Sequence[str]]
    ) -> LicenceScanner:
        index, (paragraphs, _, _) = _TemplateIndex.of(templates), _split_paragraphs(
            texts
        )
        features = index.phrases.presence(paragraphs)
        similarities = index.similarities(features, np.arange(len(paragraphs)))
        negatives = paragraphs.filter(
            similarities.max(axis=1) < _CANDIDATE_SIMILARITY_THRESHOLD
        ).to_pylist()
        generator = _ExampleGenerator(templates, negatives)
        x_train, y_train = generator.examples(index.phrases, _NUM_TRAINING_EXAMPLES)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            errors = (sigmoid(x_train @ weights[:-1] + weights[-1]) - y_train) / len(
                y_train
            )
            coef_gradient = x_train.transposed() @ errors + _REG_PARAM * weights[:-1]
            return np.vstack([coef_gradient, errors.sum(axis=0)])

        initial_weights = np.zeros((x_train.shape[1] + 1, y_train.shape[1]))
        weights = minimize(
            compute_gradient, initial_weights, _TRAINING_STEPS, _LEARNING_RATE
        )
        x_holdout, y_holdout = generator.examples(
            index.phrases, _NUM_CALIBRATION_EXAMPLES
        )
        return cls(
            index,
            weights
            * _fit_calibration_scales(
                x_holdout @ weights[:-1] + weights[-1], y_holdout
            ),
        )

    def notices(
        self,
        text: Column | str,
        min_probability: float = 0.5,
        min_similarity: float = 0.7,
    ) -> Column:
        """Return an array with one struct per paragraph and predicted ``family``, in text order.

        ``start_byte`` and ``n_bytes`` locate the paragraph in the text's UTF-8 bytes.
        ``similarity`` is the fraction of n-grams in the family's closest template that the
        paragraph contains. A notice is ``confirmed`` if this is at least ``min_similarity``.
        Notices of an unknown family are never confirmed.
        """
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in _NOTICE_FIELDS.items()
        )
        return map_texts(
            text,
            lambda texts: self.scan_texts(texts, min_probability, min_similarity),
            f"notices array<struct<{fields}>>",
        ).notices

    def scan_texts(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> Columns:
        paragraphs, paragraph_offsets, text_offsets = _split_paragraphs(texts)
        features = self.templates.phrases.presence(paragraphs)
        candidates, rows = np.unique(features.rows, return_inverse=True)
        features = features._replace(
            rows=rows, shape=(len(candidates), features.shape[1])
        )
        probs = sigmoid(features @ self.weights[:-1] + self.weights[-1])
        probs[:, -1] *= (1 - probs[:, :-1]).prod(axis=1)
        rows, class_ids = np.nonzero(probs >= min_probability)
        class_scores = np.pad(
            self.templates.similarities(features, rows), [(0, 0), (0, 1)]
        )
        similarity = class_scores[np.arange(len(rows)), class_ids]
        starts = paragraph_offsets[candidates[rows]]
        fields = [
            pa.array([*self.templates.families, UNKNOWN]).take(class_ids),
            probs[rows, class_ids],
            similarity,
            (similarity >= min_similarity) & (class_ids < len(self.templates.families)),
            starts - text_offsets[np.searchsorted(text_offsets, starts, "right") - 1],
            paragraph_offsets[candidates[rows] + 1] - starts,
        ]
        notices = pa.StructArray.from_arrays(fields, list(_NOTICE_FIELDS))
        return [
            pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), notices)
        ]


def confirmed_families(notices: Column | str) -> Column:
    """Return the sorted, distinct families of the confirmed notices."""
    confirmed = F.filter(notices, lambda notice: notice.confirmed)
    return sort_array(array_distinct(confirmed.family))


class _ExampleGenerator:
    """Generates labelled paragraphs from templates and non-licence text."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], negatives: Sequence[str]
    ):
        self._templates = templates
        self._plain = negatives or [""]
        self._random = random.Random(0)
        self._words = [
            word for texts in templates.values() for t in texts for word in t.split()
        ]

    def examples(
        self, vocabulary: _NgramVocabulary, count: int
    ) -> tuple[SparseMatrix, np.ndarray]:
        texts = []
        targets = np.zeros((count, len(self._templates) + 1))
        for target in targets:
            texts.append(" ".join(self._parts(target)))
        return vocabulary.presence(pa.array(texts)), targets

    def _parts(self, target: np.ndarray) -> Iterator[str]:
        """Yield optional filler text and up to two notices, setting their labels in ``target``."""
        rng = self._random
        yield rng.choice(["", rng.choice(self._plain), self._chatter()])
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
            target[-1] = 1
            if rng.random() < 0.15:
                suffix = rng.choice(
                    ["", "License", "Public License", "License, Version 2.0", "4.0"]
                )
                yield rng.choice(GRANT_TEMPLATES).format(
                    f"{rng.choice(['the', 'a', ''])} Unheard {suffix}"
                )
            else:
                class_id, texts = rng.choice(list(enumerate(self._templates.values())))
                target[class_id] = 1
                yield self._reworded(rng.choice(texts))

    def _chatter(self) -> str:
        """Build a hard negative from short template fragments, which also occur in normal prose."""
        starts = self._random.choices(
            range(len(self._words)), k=self._random.randint(1, 6)
        )
        return " ".join(
            " ".join([*self._words[start : start + 2], "other"]) for start in starts
        )

    def _reworded(self, notice: str) -> str:
        """With probability 0.5, drop or replace one word in the first half of a long notice."""
        words = notice.split()
        if len(words) > 5 and self._random.random() < 0.5:
            words[self._random.randrange(len(words) // 2)] = self._random.choice(
                ["", "other"]
            )
        return " ".join(words)


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the paragraphs of all texts, the paragraph byte offsets and the text byte offsets."""
    data, text_offsets = arrow_to_ragged(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = np.maximum(newlines - 1 - (data[newlines - 1] == ord("\r")), 0)
    offsets = np.sort(
        np.concatenate([text_offsets, newlines[_ENDS_PARAGRAPH[data[line_ends]]] + 1])
    )
    offsets = offsets[run_offsets(offsets)[:-1]]
    return ragged_to_arrow(data, offsets, pa.large_string()), offsets, text_offsets


def _hash_ngrams(
    paragraphs: pa.Array, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of each n-gram (n >= 2) of words in ``word_mask``."""
    words = Words.of(paragraphs, LETTERS_AND_DIGITS)
    hashes = words.hashes()
    positions = np.flatnonzero(word_mask[hash_to_bucket(hashes, _WORD_BUCKETS)])
    hashes = hashes[positions]
    row_ids = np.searchsorted(words.offsets, positions, "right") - 1
    rows, ngram_hashes, ngrams = [], [], hashes
    for shift in range(1, _MAX_NGRAM_SIZE):
        ngrams = combine_hashes(ngrams[:-1], hashes[shift:])
        is_contiguous = (positions[shift:] - positions[:-shift] == shift) & (
            row_ids[shift:] == row_ids[:-shift]
        )
        rows.append(row_ids[shift:][is_contiguous])
        ngram_hashes.append(ngrams[is_contiguous])
    return np.concatenate(rows), np.concatenate(ngram_hashes)


def _fit_calibration_scales(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-odds scale factor that minimises log loss for each output."""
    factors = 2 ** np.arange(-2, 1.1, 0.125)
    margins = np.where(targets == 1, log_odds, -log_odds)
    losses = np.logaddexp(0, -factors[:, None, None] * margins).sum(axis=1)
    return factors[losses.argmin(axis=0)]
