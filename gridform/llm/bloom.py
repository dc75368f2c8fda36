"""Log-frequency Bloom filter (Talbot and Osborne, ACL and EMNLP 2007).

A count is quantised to the code ``1 + floor(log2(count))``, and the key is inserted once for each
level up to that code. A lookup probes levels until the first miss, so it never underestimates the
code and overestimates it only on false positives. The filter is partitioned into segments by key.
Each segment is sized for its own insertions, so the error rate is independent of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridform.llm.arrays import hash_to_bucket, combine_hashes

# These settings give a false positive rate of about 1%.
BITS_PER_INSERTION = 10
NUM_HASHES = 5
MAX_CODE = 63

# Each code decodes to the geometric mean of the smallest and largest counts that map to it.
_CODE_LOWER_BOUNDS = 2.0 ** np.arange(MAX_CODE)
DECODED_COUNTS = np.concatenate(
    [[0.0], np.sqrt(_CODE_LOWER_BOUNDS * (2 * _CODE_LOWER_BOUNDS - 1))]
)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bit-packed filter segment from distinct keys and their counts."""
    codes = np.frexp(counts)[1]
    bits = np.zeros(8 * (int(codes.sum()) * BITS_PER_INSERTION // 8 + 8), bool)
    level = 1
    while len(keys):
        position, stride = _probe_sequence(keys, level)
        for _ in range(NUM_HASHES):
            bits[hash_to_bucket(position, len(bits))] = True
            position += stride
        keys = keys[codes > level]
        codes = codes[codes > level]
        level = level + 1
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter segments stored as a ragged byte array, with keys assigned by ``hash_to_bucket``."""

    data: np.ndarray
    offsets: np.ndarray

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Return the quantised count of each key, or 0 if the key is absent."""
        segments = hash_to_bucket(keys, len(self.offsets) - 1)
        starts = 8 * self.offsets[segments]
        sizes = 8 * np.diff(self.offsets)[segments]
        codes = np.zeros(len(keys), np.uint8)
        candidates = np.flatnonzero(sizes)
        for level in range(1, MAX_CODE + 1):
            position, stride = _probe_sequence(keys[candidates], level)
            for _ in range(NUM_HASHES):
                bit = starts[candidates] + hash_to_bucket(position, sizes[candidates])
                hits = np.flatnonzero(
                    self.data[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
                )
                candidates = candidates[hits]
                stride = stride[hits]
                position = position[hits] + stride
            if not len(candidates):
                break
            codes[candidates] = level
        return codes


def _probe_sequence(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's start and stride for double hashing at the given level."""
    start = combine_hashes(keys, np.uint64(level))
    return start, (start << np.uint64(32)) | (start >> np.uint64(32))
