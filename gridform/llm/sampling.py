"""Size-bounded stratified sampling of full texts for classifier training."""

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from gridform.sources.literals import collect_at_most, create_literal_df
from gridform.sources.scratch import materialize, scratch_scope

MAX_LABELS = 1_000

_RANDOM_BITS = 53
# Oversample to compensate for the duplicate and oversized texts that are skipped.
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleLimit:
    """Maximum rows and text bytes to collect to the driver, split evenly across labels."""

    rows: int
    text_bytes: int

    @scratch_scope()
    def draw(self, labelled_df: DataFrame) -> tuple[pa.Array, list[str]]:
        """Sample distinct (``text``, ``label``) pairs, excluding nulls and empty texts.

        Sampling uses a hash of the pair, so it is independent of row order and partitioning.
        """
        spark = labelled_df.sparkSession
        string_columns = (col(name).cast("string") for name in ("text", "label"))
        df = labelled_df.select(*string_columns).dropna(subset="label")
        label_counts = collect_at_most(
            df.groupBy("label").count(), MAX_LABELS, "labels"
        )
        num_labels = max(1, len(label_counts))
        rates = [
            (label, _OVERSAMPLING_FACTOR * self.rows / num_labels / count)
            for label, count in label_counts
        ]
        rate = create_map(*map(lit, chain(*rates))).cast("map<string, double>")[
            col("label")
        ]
        sample_hash = shiftrightunsigned(xxhash64("label", "text"), 64 - _RANDOM_BITS)
        candidates = materialize(
            df.filter((sample_hash < rate * 2.0**_RANDOM_BITS) & (col("text") != ""))
            .select(
                sample_hash.alias("draw"),
                "label",
                octet_length("text").alias("size"),
                "text",
            )
            .distinct()
        )
        rows_by_label = Counter()
        bytes_by_label = Counter()
        selected_hashes = []
        for hash_value, label, size in (
            candidates.drop("text").orderBy("draw").take(2 * self.rows)
        ):
            within_byte_limit = (
                bytes_by_label[label] + size <= self.text_bytes // num_labels
            )
            if within_byte_limit and rows_by_label[label] < self.rows // num_labels:
                rows_by_label[label] += 1
                bytes_by_label[label] += size
                selected_hashes.append((hash_value,))
        selected_df = broadcast(
            create_literal_df(spark, selected_hashes, "draw bigint")
        )
        sample = (
            candidates.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")
        )
        return sample["text"].combine_chunks(), sample["label"].to_pylist()
