"""A unigram language model with exact token counts and add-one-half smoothing.

Serves as the baseline for the Bloom filter model and supplies its corpus totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from gridform.llm.arrays import lengths_to_offsets, row_sums
from gridform.llm.tasks import Columns, map_batches, map_texts, iter_text_chunks
from gridform.llm.words import Words
from gridform.operators.joins import lookup
from gridform.sources.scratch import materialize

_BYTES_PER_SPILL = 16 << 20
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_common bigint, gain double, rare array<string>"
)


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over texts split on ASCII whitespace, with A-Z lowercased and an end token.

    A null or empty text yields only the end token. Duplicate rows are counted every time.
    """

    # One row per ``word``, with its ``count``.
    words: DataFrame
    texts: int
    tokens: int
    types: int

    @classmethod
    def fit(cls, docs_df: DataFrame) -> UnigramModel:
        partial_counts_df = map_batches(
            docs_df.select("text"), _count_words, "word string, count bigint"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        is_end_token = col("word").isNull()
        totals_df = counts_df.agg(
            F.sum(when(is_end_token, col("count"))), F.sum("count"), count("*")
        )
        return cls(
            counts_df.filter(~is_end_token),
            *(total or 0 for total in totals_df.first()),
        )

    def score(
        self,
        docs_df: DataFrame,
        *passthrough_cols: str,
        max_broadcast_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``base_score`` for each row.

        ``base_score`` sums ``log10((count + 0.5) / (tokens + 0.5 * (types + 1)))`` over a text.
        The most frequent words are broadcast, up to ``max_broadcast_bytes``. The remaining words
        are joined to their counts, so frequent in-vocabulary words cannot skew the join.
        """
        common = docs_df.sparkSession.sparkContext.broadcast(
            self._most_frequent(max_broadcast_bytes)
        )
        partial_score = map_texts(
            "text", partial(_score_common_words, common), _PARTIAL_SCORE_SCHEMA
        )
        columns = [
            monotonically_increasing_id(),
            struct(*passthrough_cols),
            partial_score,
        ]
        partial_df = materialize(
            docs_df.select(*columns).toDF("number", "carried", "partly")
        )

        rare_words_df = partial_df.select(
            "number", explode("partly.rare").alias("word")
        )
        rare_by_doc = lookup(rare_words_df, self.words, ["word"], "inner").groupBy(
            "number"
        )
        rare_gain = F.sum(log10(2 * col("count") + 1))
        joined_df = partial_df.join(
            rare_by_doc.agg(count("*").alias("n"), rare_gain.alias("gain")),
            "number",
            "left",
        )

        oov_log_prob = math.log10(0.5 / (self.tokens + 0.5 * (self.types + 1)))
        n_tokens = col("partly.n_tokens")
        n_known = col("partly.n_common") + coalesce("n", lit(0)) + int(self.texts > 0)
        total_gain = (
            col("partly.gain")
            + coalesce("gain", lit(0))
            + math.log10(2 * self.texts + 1)
        )
        return joined_df.select(
            "carried.*",
            n_tokens,
            n_known.alias("n_known"),
            (n_tokens * oov_log_prob + total_gain).alias("base_score"),
        )

    def _most_frequent(self, max_bytes: int) -> pa.Table:
        """Collect the most frequent words, taking whole log-frequency bins up to ``max_bytes``."""
        freq_bin = floor(4 * log2("count")).alias("rank")
        bin_sizes = (
            self.words.groupBy(freq_bin).agg(F.sum(octet_length("word") + 16)).collect()
        )
        min_bin, total_bytes = math.inf, 0
        for bin_id, bin_bytes in sorted(bin_sizes, reverse=True):
            if (total_bytes := total_bytes + bin_bytes) > max_bytes:
                break
            min_bin = bin_id
        table = self.words.filter(freq_bin >= min_bin).toArrow()
        return table.set_column(
            0, "word", table["word"].cast(pa.large_string())
        ).combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate word counts within a partition. End tokens are counted under the null word."""

    def flush(buffer: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(buffer).group_by("values", use_threads=False)
        totals = grouped.aggregate([("counts", "sum")])
        buffer.clear()
        return totals["values"].combine_chunks(), totals["counts_sum"].combine_chunks()

    buffer, n_texts = [], 0
    for batch in batches:
        n_texts += len(batch)
        for texts in iter_text_chunks(batch["text"]):
            buffer.append(
                pa.Table.from_struct_array(Words.of(texts).strings().value_counts())
            )
            if sum(table.nbytes for table in buffer) >= _BYTES_PER_SPILL:
                yield flush(buffer)
    if buffer:
        yield flush(buffer)
    if n_texts:
        yield [None], [n_texts]


def _score_common_words(common: Broadcast, texts: pa.Array) -> Columns:
    """Score the broadcast words. ``gain`` is their score above the out-of-vocabulary baseline."""
    words = Words.of(texts)
    distinct_words, word_indices = words.dictionary()
    match_indices = (
        pc.index_in(common.value["word"], value_set=distinct_words)
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.zeros(len(distinct_words), np.int64)
    counts[match_indices[match_indices >= 0]] = common.value["count"].to_numpy()[
        match_indices >= 0
    ]
    is_rare = (counts == 0)[word_indices]
    lengths = np.diff(words.offsets)
    n_rare = row_sums(is_rare, words.offsets, np.int64)
    return (
        lengths + 1,
        lengths - n_rare,
        row_sums(np.log10(2.0 * counts + 1)[word_indices], words.offsets),
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), distinct_words.take(word_indices[is_rare])
        ),
    )
