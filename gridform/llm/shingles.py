"""Word shingling and near-duplicate verification within a bounded batch of documents."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gridform.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from gridform.llm.setsketch import Banding, JointEstimate
from gridform.llm.words import Words

Counts = TypeVar("Counts", np.ndarray, Column)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as a ragged array of sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words.of(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that no shingle crosses into the next one.
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets, np.int64))


class Tile(NamedTuple):
    """Documents compared by one task: all pairs within one block, or across two blocks."""

    # Documents with the same label are already known to be in the same connected component.
    labels: np.ndarray
    blocks: np.ndarray
    # Bitmask of the bands that assigned the document to this tile.
    masks: np.ndarray
    registers: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    @classmethod
    def joined(cls, tiles: Sequence[Tile]) -> Tile:
        return cls(*map(np.concatenate, zip(*tiles, strict=True)))

    def connected_labels(self, banding: Banding, threshold: Fraction) -> np.ndarray:
        """Return the minimum label reachable from each document via verified edges in the tile.

        Already connected documents are skipped, so a cluster of true near-duplicates takes linear
        work. Each pair is compared only in the tile assigned by its first shared band.
        """
        labels = self.labels.copy()
        band_keys = banding.keys(self.registers)
        is_single_block = self.blocks.min() == self.blocks.max()
        counter = _IntersectionCounter(self.shingles, self.sizes)
        unvisited = np.ones(len(labels), bool)
        for row in np.flatnonzero(self.blocks == self.blocks.min()):
            unvisited[row], size = False, self.sizes[row]
            min_sizes = np.minimum(size, self.sizes)
            max_sizes = np.maximum(size, self.sizes)
            is_candidate = (
                unvisited
                & (labels != labels[row])
                & meets_threshold(min_sizes, max_sizes, threshold)
            )
            candidates = np.flatnonzero(
                is_candidate & (is_single_block | (self.blocks != self.blocks[row]))
            )
            if not len(candidates):
                continue
            shared_bands = band_keys[candidates] == band_keys[row]
            is_assigned = (
                (self.masks[row] | self.masks[candidates])
                >> shared_bands.argmax(axis=1)
            ) & 1 == 1
            candidates = candidates[shared_bands.any(axis=1) & is_assigned]
            estimate = JointEstimate(
                self.registers[row],
                size,
                self.registers[candidates],
                self.sizes[candidates],
            )
            candidates = candidates[estimate.may_reach(float(threshold))]
            overlaps = counter.between(row, candidates)
            matches = candidates[
                meets_threshold(
                    overlaps, size + self.sizes[candidates] - overlaps, threshold
                )
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


class _IntersectionCounter:
    """Computes exact intersection sizes between the rows of a ragged array."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        encoded = pa.array(shingles).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._marks[codes] = True
        is_shared = self._marks[
            self._codes[
                concat_ranges(self._offsets[other_rows], self._sizes[other_rows])
            ]
        ]
        self._marks[codes] = False
        return row_sums(
            is_shared, lengths_to_offsets(self._sizes[other_rows]), np.int64
        )


def meets_threshold(
    numerator: Counts, denominator: Counts, threshold: Fraction
) -> Counts:
    """Check ``numerator / denominator >= threshold`` without rounding error."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
