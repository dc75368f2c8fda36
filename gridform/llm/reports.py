"""Reports that apply each operator to a full input table, with one row per document or result.

The data directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
Reports that train a model hold out a fixed fraction of the ids for unbiased evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    monotonically_increasing_id,
)

from gridform.llm.exact_dedup import deduplicate
from gridform.llm.language_id import LanguageIdentifier
from gridform.llm.licences import LicenceScanner, confirmed_families
from gridform.llm.mixing import (
    Mixture,
    compute_source_sizes,
    with_cyclic_weights,
    word_count,
)
from gridform.llm.near_dedup import NearDeduplicator
from gridform.llm.neighbours import find_nearest_neighbours
from gridform.llm.ngram_model import BloomLanguageModel
from gridform.llm.packing import pack_sequences, compute_piece_checksums
from gridform.llm.sieve import semi_join
from gridform.llm.tasks import select_id_and_text
from gridform.llm.token_files import write_token_files
from gridform.llm.tokenizing import Vocabulary
from gridform.llm.toxicity import ToxicityModel
from gridform.llm.unigram_model import UnigramModel
from gridform.sources.scratch import materialize, create_scratch_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on positive and unlabelled examples.

    Negative labels are only used to estimate the class prior. An id with any label 1 is toxic.
    """
    docs = select_id_and_text(read_table(spark, data_dir))
    is_held_out = held_out(1, of=3)
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").cast("bigint"), "toxic"
    )
    labels = labels.dropna().filter(~is_held_out).groupBy("doc_id")
    labels = materialize(labels.agg(F.max(col("toxic") == 1).alias("is_toxic")))
    prior = labels.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0
    toxic_docs = semi_join(docs, labels.filter("is_toxic"), ["doc_id"])
    model = ToxicityModel.fit(toxic_docs, docs.filter(~is_held_out), prior)
    scored_docs = docs.select("doc_id", is_held_out, model.score("text").alias("score"))
    return scored_docs.withColumn("predicted", (col("score") >= 0.7).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read back and checksum each document."""
    output_dir = str(create_scratch_folder(spark) / "corpus")
    files = write_token_files(
        read_table(spark, data_dir), output_dir, Vocabulary.load(end_id=2)
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest id marked as kept."""
    groups = deduplicate(read_table(spark, data_dir)).groups()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the Bloom filter and exact unigram models."""
    docs = select_id_and_text(read_table(spark, data_dir)).select(
        "*", held_out(1, of=5)
    )
    train_docs = docs.filter(~col("held_out"))
    unigrams = UnigramModel.fit(train_docs)
    model = BloomLanguageModel.fit(train_docs, unigrams.tokens, unigrams.types)
    train_tokens = lit(unigrams.tokens).cast("bigint").alias("train_tokens")
    return unigrams.score(model.score(docs), "doc_id", "held_out", "score").select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    size = word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("number")
    doc_sizes = materialize(
        read_table(spark, data_dir).select("doc_id", "source", size, row_id)
    )
    mixture = Mixture.plan(
        with_cyclic_weights(compute_source_sizes(doc_sizes, col("size")))
    )
    sampled_sizes = (
        mixture.apply(doc_sizes).groupBy("number").agg(F.sum("size").alias("taken"))
    )
    docs_with_targets = mixture.with_rates(doc_sizes).select(
        "doc.*", "source_size", "target"
    )
    return docs_with_targets.join(sampled_sizes, "number", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a shingle similarity threshold of 0.85."""
    return NearDeduplicator(threshold=0.85).groups(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence, and whether a filter rejects it."""
    docs = read_table(spark, data_dir)
    is_held_out = held_out(2, of=4)
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict("text")
    predictions = docs.select("doc_id", is_held_out, prediction.alias("guess"))
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token windows and return each document piece's location."""
    return compute_piece_checksums(
        pack_sequences(read_table(spark, data_dir), Vocabulary.load(end_id=1))
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and all candidate notice paragraphs."""
    docs = select_id_and_text(read_table(spark, data_dir))
    notices = docs.select(
        "doc_id", LicenceScanner.fit(docs).notices("text").alias("notices")
    )
    return notices.select(
        "doc_id", confirmed_families("notices").alias("licences"), "notices"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(fold: int, of: int) -> Column:
    """Flag rows where ``crc32(string(doc_id)) % of == fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
