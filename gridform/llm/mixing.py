"""Mix sources to target weights by upsampling and downsampling documents, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridform.operators.indexing import add_row_index
from gridform.operators.joins import lookup
from gridform.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANDOM_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    words = coalesce(regexp_extract_all(text, lit(WORD_PATTERN), 0), array())
    return F.size(words).cast("bigint")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` as ``source_size`` per ``source``, including null, and materialize the result."""
    total = coalesce(F.sum(size), lit(0)).cast("bigint")
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def with_cyclic_weights(
    sources: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Add ``weight`` by cycling through ``weights``, with sources in code point order, null last."""
    flagged = sources.withColumn("is_null", col("source").isNull())
    indexed, _ = add_row_index(flagged, ["is_null", "source"], "place")
    weight = lit(list(map(float, weights)))[(col("place") % len(weights)).cast("int")]
    return indexed.select(*sources.columns, weight.alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """Per-source sampling rates for a data mixture.

    ``rates`` holds each ``source`` with its ``source_size``, ``target`` size and sampling ``rate``.
    It is never collected to the driver, so there may be any number of sources.
    """

    rates: DataFrame

    @classmethod
    def plan(
        cls, sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
    ) -> Mixture:
        """Allocate ``share`` of the total ``source_size`` across sources by ``weight``.

        Each target is capped at ``max_rate`` times the source size. The excess is redistributed by
        weight to any sources still below their cap. A null or negative weight is treated as 0.
        """
        size = col("source_size")
        weight = greatest(col("weight").cast("double"), lit(0.0))
        sources = materialize(sources.select("source", size, weight.alias("weight")))
        target = least(
            col("weight") * _solve_target_per_weight(sources, share, max_rate),
            size * max_rate,
        )
        rate = when(size > 0, least(target / size, lit(max_rate))).otherwise(0.0)
        return cls(
            sources.select("source", size, target.alias("target"), rate.alias("rate"))
        )

    def with_rates(self, docs: DataFrame) -> DataFrame:
        """Wrap each row in a ``doc`` struct and join it to its source's size, target and rate."""
        # Null-safe join key. The prefix distinguishes an empty source from a null one.
        join_key = coalesce(concat(lit("="), col("source")), lit("")).alias("key")
        keyed_docs = docs.select(join_key, "doc_id", struct("*").alias("doc"))
        keyed_rates = self.rates.select(join_key, "source_size", "target", "rate")
        return lookup(keyed_docs, keyed_rates, ["key"], "inner").drop("key", "doc_id")

    def apply(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

        Sampling uses a hash of ``doc_id`` and the seed, so it is deterministic across reruns and
        task retries. Rows with the same id, including null, get the same random value. All columns
        are preserved, whatever their names. Rows are dropped if their source is missing from the
        plan or has size 0.
        """
        doc_hash = xxhash64(lit(seed), col("doc.doc_id").cast("bigint"))
        random_value = shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / float(
            1 << _RANDOM_BITS
        )
        min_copies = floor("rate")
        num_copies = (
            min_copies + (random_value < col("rate") - min_copies).cast("int")
        ).cast("int")
        repeats = explode(array_repeat(lit(0), num_copies))
        return self.with_rates(docs).select("doc", repeats).select("doc.*")


def _solve_target_per_weight(
    sources: DataFrame, share: float, max_rate: float
) -> float:
    """Solve for the target size per unit of weight by water-filling.

    Each iteration caps the sources that reach ``max_rate`` under the previous estimate.
    """
    size = col("source_size")
    weight = col("weight")
    target_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = weight * target_per_weight >= size * max_rate
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return target_per_weight
        target_per_weight = max(
            target_per_weight,
            (total_size * share - capped_size * max_rate) / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped
