"""Batch tokenization using a vocabulary file from the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across those
boundaries. Texts are therefore split where that regex is guaranteed to split, and each distinct
piece is encoded only once. This gives the same token ids as encoding the whole text, at a fraction
of the cost. Other tokenizer types receive unsplit texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from gridform.llm.arrays import (
    lengths_to_offsets,
    ragged_to_arrow,
    concat_ranges,
    arrow_to_ragged,
)
from gridform.llm.tasks import release_unused_memory

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 40 << 20
_PIECES_PER_CALL = 1024
# Leading UTF-8 bytes of all characters that are whitespace, or that a regex engine may treat as such.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped to the tasks, and the end-of-document token id."""

    definition: str
    end_id: int
    # The narrowest little-endian dtype that fits every token id.
    id_type: str

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        release_unused_memory()
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of each text's token ids plus ``end_id``. Null counts as empty."""
        ids, offsets = _get_encoder(self.definition).encode(texts.fill_null(""))
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


class _PieceEncoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so the library must not start a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._splits_are_known = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrow_to_ragged(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = ragged_to_arrow(
            data, split_offsets, pa.large_string()
        ).dictionary_encode()
        slots = self._slots(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[piece_indices]
        ids = self._ids[concat_ranges(starts[piece_indices], lengths)]
        self._forget_if_full()
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Find split offsets: after ASCII letter runs and before spaces followed by non-whitespace."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_are_known:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_split[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[text_offsets[row] : text_offsets[row + 1]] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, encoding and caching any misses."""
        match_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        slots = np.full(len(pieces), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._remember(pieces.take(cache_misses))
        return slots

    def _remember(self, pieces: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.append(
            self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
        )
        self._ids = np.concatenate(ids)

    def _forget_if_full(self) -> None:
        """Evict the newest half of the cache until it fits. Earlier pieces tend to be frequent."""
        while (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_CACHE_BYTES
        ):
            new_size = len(self._pieces) // 2
            self._pieces, self._offsets = (
                self._pieces[:new_size],
                self._offsets[: new_size + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _PieceEncoder:
    return _PieceEncoder(definition)
