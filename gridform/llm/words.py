"""Vectorised tokenisation and word hashing for batches of UTF-8 text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridform.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    ragged_to_arrow,
    concat_ranges,
    row_sums,
    arrow_to_ragged,
)

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
NOT_WHITESPACE = bytes(byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256))
LETTERS = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words as byte spans of ``data``. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> Words:
        """Lowercase ASCII letters and tokenise each text into maximal runs of word bytes."""
        data, text_offsets = arrow_to_ragged(pc.ascii_lower(texts))
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        stops = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        lengths = self.stops - self.starts
        block_counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, block_counts) << 3
        remaining = np.repeat(lengths, block_counts) - byte_offsets
        values = sliding_uint64(self.data)[
            np.repeat(self.starts, block_counts) + byte_offsets
        ]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        salted = mix64(values) + remaining.view(np.uint64) * GOLDEN_GAMMA
        return row_sums(mix64(salted), lengths_to_offsets(block_counts), np.uint64)

    def stem_hashes(self, sizes: tuple[int, ...]) -> list[np.ndarray]:
        """Hash word prefixes, returning one array per prefix size (at most 8 bytes)."""
        first_blocks = sliding_uint64(self.data)[self.starts]
        lengths = self.stops - self.starts
        stems = (
            first_blocks & _LOW_BYTE_MASKS[np.minimum(lengths, size)] for size in sizes
        )
        return [
            combine_hashes(stem, np.uint64(size))
            for stem, size in zip(stems, sizes, strict=True)
        ]

    def strings(self) -> pa.Array:
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.stops
        return ragged_to_arrow(self.data, bounds, pa.large_string()).take(
            np.arange(1, len(bounds) - 1, 2)
        )

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def subword_hashes(
    words: pa.Array, sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte n-gram hashes as a ragged array. ``sizes`` must not exceed 8.

    Words are padded with a space on both sides to distinguish prefix and suffix n-grams.
    """
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, offsets = arrow_to_ragged(
        pc.binary_join_element_wise(empty, words, empty, space)
    )
    lengths = np.diff(offsets)
    ngram_sizes = np.array(sizes)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ngrams = sliding_uint64(data)[:, None] & _LOW_BYTE_MASKS[ngram_sizes]
    counts = np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return mix64(ngrams[remaining[:, None] >= ngram_sizes]), lengths_to_offsets(counts)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)
