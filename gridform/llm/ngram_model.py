"""An n-gram language model that stores the counts of all corpus n-grams in a Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridform.llm.arrays import (
    hash_to_bucket,
    combine_hashes,
    lengths_to_offsets,
    ragged_to_arrow,
    concat_ranges,
    row_sums,
    run_offsets,
    arrow_to_ragged,
)
from gridform.llm.bloom import DECODED_COUNTS, LogFrequencyFilter, build_segment
from gridform.llm.tasks import (
    ROW_BYTES,
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    iter_chunks,
    iter_key_runs,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from gridform.llm.words import Words
from gridform.operators.sizing import get_shuffle_partitions
from gridform.sources.scratch import materialize

# Hash of the end-of-text token. It also precedes the first word, as its context.
_BOUNDARY_TOKEN = np.uint64(1)
_KEYS_PER_SPILL = 4 << 20
_COUNT_SCHEMA = "segment bigint, keys binary, counts binary"
_SEGMENT_SCHEMA = "segment bigint, size bigint, bits binary"
_PROBE_SCHEMA = "segment bigint, block bigint, payload binary"
# In shuffle-based scoring, this sentinel block id sorts a segment's bits ahead of its probes.
_FILTER_BLOCK_ID = -1


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating n-gram orders 1 to ``order``.

    The relative frequency given a context seen ``c`` times has weight
    ``max_weight * c / (c + half_trust)``, and the lower-order estimate gets the remainder.
    Unigrams are smoothed by adding 0.5 to every count.
    """

    order: int = 2
    max_weight: float = 0.8
    half_trust: float = 1000.0


@dataclass(frozen=True)
class BloomLanguageModel:
    """An interpolated n-gram model backed by a segmented Bloom filter.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text has only the end token. Duplicate rows are counted and scored once per occurrence.
    A model fitted on no rows has only the unknown token and gives every text probability 1.
    """

    segments: DataFrame
    segment_count: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_tokens: int,
        vocab_size: int,
        smoothing: Smoothing = Smoothing(),
        segment_tokens: int = 2_000_000,
    ) -> BloomLanguageModel:
        """Count the n-grams in ``text``, given the corpus token count and vocabulary size.

        Counts are pre-aggregated map-side, so a frequent n-gram is shuffled once per spill.
        """
        num_segments = max(1, math.ceil(num_tokens / segment_tokens))
        count_ngrams = partial(_count_ngrams, smoothing.order, num_segments)
        partial_counts = _partition_by_segment(
            map_batches(docs.select("text"), count_ngrams, _COUNT_SCHEMA)
        )
        segments = materialize(
            map_batches(partial_counts, _build_segments, _SEGMENT_SCHEMA)
        )
        return cls(segments, num_segments, _Scorer(smoothing, num_tokens, vocab_size))

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = 128 << 20,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Add or replace the ``score`` column with the log10 probability of each full text.

        The filter is broadcast if it fits in ``max_broadcast_bytes``. Otherwise it stays
        distributed and the probes are shuffled to it. Both strategies give the same scores.
        """
        filter_bytes = self.segments.agg(F.sum("size")).first()[0] or 0
        if filter_bytes > max_broadcast_bytes:
            return self._score_by_routing(docs, block_bytes)
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(self._gathered())
        scorer = self.scorer
        scores = map_texts(
            "text",
            lambda texts: [scorer(texts, broadcast_filter.value.codes)],
            "x double",
        )
        return docs.withColumn("score", scores.x)

    def _gathered(self) -> LogFrequencyFilter:
        sizes = np.zeros(self.segment_count, np.int64)
        for segment_id, size in self.segments.select("segment", "size").collect():
            sizes[segment_id] = size
        offsets = lengths_to_offsets(sizes)
        data = np.empty(offsets[-1], np.uint8)
        for segment_id, bits in self.segments.select(
            "segment", "bits"
        ).toLocalIterator():
            data[offsets[segment_id] : offsets[segment_id + 1]] = np.frombuffer(
                bits, np.uint8
            )
        return LogFrequencyFilter(data, offsets)

    def _score_by_routing(self, docs: DataFrame, block_bytes: int) -> DataFrame:
        """Score blocks of texts, shuffling their distinct keys to the segments to look up codes."""
        row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
        indexed_docs = docs.select(
            struct("*"), monotonically_increasing_id(), row_bytes
        )
        staged_docs = materialize(indexed_docs.toDF("doc", "number", "size"))
        num_blocks = (staged_docs.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
        doc_blocks = staged_docs.select(
            "doc", pmod(xxhash64("number"), lit(num_blocks)).alias("block")
        )
        scorer = self.scorer
        num_segments = self.segment_count
        arrow_schema = ddl_to_arrow_schema(_PROBE_SCHEMA)

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.unique(
                _Ngrams.of(_extract_texts(block), scorer.smoothing.order).keys
            )
            segment_ids, offsets = _segment_runs(keys, num_segments)
            block_ids = np.full(len(segment_ids), block["block"][0].as_py())
            return pa.table(
                to_record_batch(
                    [segment_ids, block_ids, ragged_to_arrow(keys, offsets)],
                    arrow_schema,
                )
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            codes, _ = arrow_to_ragged(
                responses.sort_by("segment")["payload"].combine_chunks()
            )
            scores = scorer(_extract_texts(block), lambda keys: codes)
            return block.select(["doc"]).append_column("score", [scores])

        filter_rows = self.segments.select("segment", lit(_FILTER_BLOCK_ID), "bits")
        requests = (
            doc_blocks.groupBy("block")
            .applyInArrow(build_requests, _PROBE_SCHEMA)
            .union(filter_rows)
        )
        responses = map_batches(
            _partition_by_segment(requests, "block"), _probe_segments, _PROBE_SCHEMA
        )
        schema = StructType([staged_docs.schema["doc"]]).add("score", "double")
        cogrouped = doc_blocks.groupBy("block").cogroup(responses.groupBy("block"))
        scored_doc = col("doc").withField("score", col("score")).alias("doc")
        return (
            cogrouped.applyInArrow(score_block, schema)
            .select(scored_doc)
            .select("doc.*")
        )


@dataclass(frozen=True)
class _Scorer:
    smoothing: Smoothing
    tokens: int
    types: int

    def __call__(
        self, texts: pa.Array, lookup_codes: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score each text. ``lookup_codes`` maps the sorted distinct keys to their count codes."""
        ngrams = _Ngrams.of(texts, self.smoothing.order)
        unique_keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        counts = DECODED_COUNTS[lookup_codes(unique_keys)][inverse]
        probs = (counts[0] + 0.5) / (self.tokens + 0.5 * (self.types + 1))
        for context_len in range(1, self.smoothing.order):
            context_counts = np.where(
                ngrams.positions >= context_len, np.roll(counts[context_len - 1], 1), 0
            )
            # Cap each count at its prefix and suffix counts, which corrects many false positives.
            counts[context_len] = np.minimum(
                counts[context_len], np.minimum(context_counts, counts[context_len - 1])
            )
            weight_per_count = self.smoothing.max_weight / (
                context_counts + self.smoothing.half_trust
            )
            probs = (
                weight_per_count * counts[context_len]
                + (1 - weight_per_count * context_counts) * probs
            )
        log_probs = np.where(ngrams.positions > 0, np.log10(np.minimum(probs, 1)), 0)
        return row_sums(log_probs, ngrams.offsets)


@dataclass(frozen=True)
class _Ngrams:
    """Hashed n-grams of texts padded with a boundary token at both ends.

    ``keys[n - 1]`` holds the hash of the n-gram ending at each position.
    """

    keys: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _Ngrams:
        words = Words.of(texts)
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(lengths + 2)
        positions = concat_ranges(0, lengths + 2)
        keys = np.full((order, offsets[-1]), _BOUNDARY_TOKEN)
        keys[0, concat_ranges(offsets[:-1] + 1, lengths)] = words.hashes()
        for context_len in range(1, order):
            ngram_hashes = combine_hashes(np.roll(keys[context_len - 1], 1), keys[0])
            np.copyto(keys[context_len], ngram_hashes, where=positions >= context_len)
        return cls(keys, positions, offsets)

    def occurrences(self) -> np.ndarray:
        """Return the keys of n-grams contained in one text, except the leading boundary unigram."""
        min_positions = np.maximum(np.arange(len(self.keys)), 1)
        return self.keys[self.positions >= min_positions[:, None]]


def _partition_by_segment(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Assign the equal-sized segments to partitions round-robin, as hashing would cause skew."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionById(
        num_partitions, (col("segment") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("segment", *sort_columns)


def _count_ngrams(
    order: int, segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def spill(buffer: list[np.ndarray]) -> Columns:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.uint32)
        segment_ids, offsets = _segment_runs(keys, segments)
        return (
            segment_ids,
            ragged_to_arrow(keys, offsets),
            ragged_to_arrow(counts, offsets),
        )

    buffer = []
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            buffer.append(_Ngrams.of(texts, order).occurrences())
            if sum(map(len, buffer)) >= _KEYS_PER_SPILL:
                yield spill(buffer)
    if buffer:
        yield spill(buffer)


def _segment_runs(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by segment and return the segment ids and run offsets."""
    segment_ids = hash_to_bucket(keys, segments)
    offsets = run_offsets(segment_ids)
    return segment_ids[offsets[:-1]], offsets


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for (segment_id,), runs in groupby(
        iter_key_runs(batches, "segment"), itemgetter(0)
    ):
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for _, run in runs:
            keys = np.append(keys, arrow_to_ragged(run["keys"], np.uint64)[0])
            counts = np.append(counts, arrow_to_ragged(run["counts"], np.uint32)[0])[
                np.argsort(keys)
            ]
            keys.sort()
            offsets = run_offsets(keys)
            keys = keys[offsets[:-1]]
            counts = row_sums(counts, offsets, np.int64)
        bits = build_segment(keys, counts)
        yield [segment_id], [len(bits)], [bits.tobytes()]


def _probe_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, runs in groupby(iter_key_runs(batches, "segment"), itemgetter(0)):
        bits = np.empty(0, np.uint8)
        for _, run in runs:
            if run["block"][0].as_py() == _FILTER_BLOCK_ID:
                bits = arrow_to_ragged(run["payload"][:1])[0]
                run = run[1:]
            segment_filter = LogFrequencyFilter(bits, np.array([0, len(bits)]))
            for requests in iter_chunks([run], "payload"):
                keys, offsets = arrow_to_ragged(requests["payload"], np.uint64)
                yield requests["segment"], requests["block"], ragged_to_arrow(
                    segment_filter.codes(keys), offsets
                )


def _extract_texts(block: pa.Table) -> pa.Array:
    return block["doc"].combine_chunks().field("text").fill_null("")
