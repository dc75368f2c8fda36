"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from gridform.llm.exact_dedup import deduplicate
from gridform.llm.language_id import LanguageIdentifier
from gridform.llm.mixing import (
    Mixture,
    compute_source_sizes,
    with_cyclic_weights,
    word_count,
)
from gridform.llm.near_dedup import NearDeduplicator
from gridform.llm.packing import pack_sequences
from gridform.llm.reports import read_table
from gridform.llm.tokenizing import Vocabulary
from gridform.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    The model is fitted on the rows with a ``lang`` label, then applied to every row.
    """
    return docs.filter(~LanguageIdentifier.fit(docs).predict("text").rejected)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully duplicated rows, keeping one row with the largest id."""
    return deduplicate(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts are linked at a five-word shingle similarity threshold of 0.8. Rows with no id or no
    words are retained.
    """
    return NearDeduplicator().kept_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights 1, 2, 3, 1, 2, 3, ... (null source last)."""
    return Mixture.plan(
        with_cyclic_weights(compute_source_sizes(docs, word_count("text")))
    ).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, into 2048-token sequences with boundary records."""
    return pack_sequences(docs, Vocabulary.load(end_id=1))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``, storing each result in the shared folder."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
