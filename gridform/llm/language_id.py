"""Language identification with a linear softmax classifier over mean hashed subword embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). The training set
is augmented with short excerpts of the texts and with noise examples that have a uniform target.
Confidence scores are calibrated on held-out texts, so they can be compared with a threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridform.llm.arrays import hash_to_bucket, row_sums, softmax
from gridform.llm.sampling import SampleLimit
from gridform.llm.tasks import (
    Columns,
    map_texts,
    release_unused_memory,
    iter_text_chunks,
)
from gridform.llm.words import LETTERS, Words, subword_hashes

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=3_000, text_bytes=8 << 20)

_NUM_BUCKETS = 1 << 18
_SUBWORD_BYTES = (2, 3, 4)
_EMBEDDING_DIM = 16
_EPOCHS = 3
_MIN_STEPS = 10_000
_LEARNING_RATE = 0.1
_EXCERPT_WORDS = (1, 3, 8, 25)
_TEXTS_PER_NOISE_EXAMPLE = 2
_TEXTS_PER_CALIBRATION_TEXT = 6
_CHUNK_BYTES = 1 << 18


class _TrainingExample(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    size: int
    target: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts one of ``languages`` for texts that contain a letter, and ``und`` otherwise.

    A model fitted without labelled texts has no languages: it always predicts ``und`` and rejects
    only texts that contain no letters.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    # Logits are scaled by ``sharpness * n / (n + half_size)`` for a text of ``n`` subwords.
    sharpness: float = 1.0
    half_size: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Fit on ``text`` and non-null ``lang``, using a sample balanced across languages.

        Duplicate texts count once. Other columns are ignored.
        """
        model = cls.fit_texts(
            *sample_limit.draw(docs.select("text", col("lang").alias("label"))), seed
        )
        release_unused_memory()
        return model

    @classmethod
    def fit_texts(
        cls, texts: pa.Array, labels: list[str], seed: int = 0
    ) -> LanguageIdentifier:
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        rng = np.random.default_rng(seed)
        targets = np.eye(len(languages), dtype=np.float32)
        is_holdout = np.zeros(len(labels), bool)
        for class_id in range(len(languages)):
            step = _TEXTS_PER_CALIBRATION_TEXT
            is_holdout[np.flatnonzero(class_ids == class_id)[step - 1 :: step]] = True
        train_examples, holdout_examples = (
            _build_training_examples(texts.filter(mask), targets[class_ids[mask]], rng)
            for mask in (~is_holdout, is_holdout)
        )
        embeddings, output_weights = _train_sgd(train_examples, len(languages), rng)
        # The model is linear, so with few languages, multiplying its layers shrinks the embeddings.
        if len(languages) < _EMBEDDING_DIM:
            embeddings = embeddings @ output_weights
            output_weights = np.eye(len(languages))
        return cls(tuple(languages), embeddings, output_weights)._calibrated(
            holdout_examples
        )

    def predict(self, text: Column | str, min_confidence: float = 0.5) -> Column:
        """Return a struct of the predicted ``lang``, its calibrated ``score`` and ``rejected``.

        Ties go to the first language. A text that is null or has no letters scores 0 and is
        rejected. Any text scoring below ``min_confidence`` is also rejected. The default rejects
        predictions that are more likely wrong than right, so it keeps texts that quote another
        known language.
        """
        schema = "lang string, score double, rejected boolean"
        return map_texts(
            text, lambda texts: self.predict_texts(texts, min_confidence), schema
        )

    def predict_texts(self, texts: pa.Array, min_confidence: float) -> Columns:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letter
        probs = self._chances(*self._logits(texts))
        labels = pa.array([*self.languages, UNDETERMINED])
        class_ids = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        scores = np.where(has_letter, probs.max(axis=1), 0)
        return labels.take(class_ids), scores, ~has_letter | (scores < min_confidence)

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return raw logits and subword counts, embedding each distinct word only once."""
        words = Words.of(pc.utf8_lower(texts), LETTERS)
        vocabulary, word_ids = words.dictionary()
        buckets, offsets = _extract_subword_features(vocabulary)
        sizes = row_sums(np.diff(offsets)[word_ids], words.offsets)
        word_sums = (
            row_sums(column[buckets], offsets) for column in self.embeddings.T.copy()
        )
        text_sums = np.stack(
            [row_sums(column[word_ids], words.offsets) for column in word_sums], axis=1
        )
        return text_sums @ self.output / np.maximum(sizes, 1)[:, None], sizes

    def _chances(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        scale = self.sharpness * sizes / np.maximum(sizes + self.half_size, 1)
        return softmax(logits * scale[:, None])

    def _calibrated(self, examples: list[_TrainingExample]) -> LanguageIdentifier:
        """Return the model with the logit scaling that minimises log loss on held-out examples."""
        if not examples:
            return self
        means = np.array(
            [freqs @ self.embeddings[buckets] for buckets, freqs, _, _ in examples]
        )
        logits = means @ self.output
        sizes = np.array([example.size for example in examples])
        targets = np.array([example.target for example in examples])
        param_grid = product(2 ** np.arange(-2, 3.1, 0.25), (0, 2, 5, 10, 20, 50, 100))
        return max(
            (
                replace(self, sharpness=sharpness, half_size=half_size)
                for sharpness, half_size in param_grid
            ),
            key=lambda model: (
                targets * np.log(model._chances(logits, sizes) + 1e-12)
            ).sum(),
        )


def _extract_subword_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = subword_hashes(words, _SUBWORD_BYTES)
    return hash_to_bucket(hashes, _NUM_BUCKETS), offsets


def _build_training_examples(
    texts: pa.Array, targets: np.ndarray, rng: np.random.Generator
) -> list[_TrainingExample]:
    def make_example(buckets: np.ndarray, target: np.ndarray) -> _TrainingExample:
        unique_buckets, counts = np.unique(buckets.astype(np.int32), return_counts=True)
        return _TrainingExample(
            unique_buckets,
            (counts / len(buckets)).astype(np.float32),
            len(buckets),
            target,
        )

    examples, target_iter = [], iter(targets)
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        words = Words.of(pc.utf8_lower(chunk), LETTERS)
        buckets, offsets = _extract_subword_features(words.strings())
        for (text_start, text_end), target in zip(
            pairwise(words.offsets.tolist()), target_iter, strict=False
        ):
            num_words = text_end - text_start
            for length in sorted(
                {min(n, num_words) for n in (*_EXCERPT_WORDS, num_words)} - {0}
            ):
                start = rng.integers(text_start, text_end - length + 1)
                examples.append(
                    make_example(
                        buckets[offsets[start] : offsets[start + length]], target
                    )
                )
    for _ in range(math.ceil(len(texts) / _TEXTS_PER_NOISE_EXAMPLE)):
        noise = rng.integers(_NUM_BUCKETS, size=round(2 ** rng.uniform(3, 9)))
        examples.append(
            make_example(noise, np.full_like(targets[0], 1 / targets.shape[1]))
        )
    return examples


def _train_sgd(
    examples: list[_TrainingExample], num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with stochastic gradient descent, one example at a time.

    Embedding updates are scaled so that the mean embedding moves equally for long and short texts.
    Subwords unseen in training keep zero embeddings, so they do not favour any language.
    """
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_classes)
    ).astype(np.float32)
    epochs = max(_EPOCHS, math.ceil(_MIN_STEPS / len(examples))) if examples else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, freqs, _, target = examples[index]
        vectors = embeddings[buckets]
        mean = freqs @ vectors
        error = (softmax(mean @ output_weights) - target) * (
            _LEARNING_RATE * (1 - step / len(order))
        )
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), output_weights @ error
        )
        output_weights -= np.outer(mean, error)
    return embeddings, output_weights
