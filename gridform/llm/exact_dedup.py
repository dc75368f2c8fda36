"""Incremental exact deduplication of a Parquet directory using stateful streaming.

One streaming query hashes each new text into a digest log. A second keeps the first document for
each digest in RocksDB, with no expiry: its ``doc_id`` and a locator (file path and row index).
When a later document has the same digest, both texts are fetched by locator and compared in full,
so a hash collision cannot merge different texts. Only texts with matching digests are shuffled.

The state is a streaming aggregation, so partial aggregation reduces heavily duplicated texts
before they reach the state store. Source files must not be moved or deleted once they are read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    struct,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridform.llm.arrays import arrow_to_ragged
from gridform.llm.sieve import prefilter_by_keys, anti_join
from gridform.llm.tasks import Columns, map_texts
from gridform.operators.joins import lookup, with_group_aggregates
from gridform.session import unless_configured
from gridform.sources.files import HadoopPath
from gridform.sources.scratch import materialize, create_scratch_folder, scratch_scope

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Batches are large and infrequent, so release executor memory between them.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_LOCATOR_COLUMNS = ["row", "file"]
_FIRST_LOCATOR_COLUMNS = ["first_row", "first_file"]
_DIGEST_LOG_SCHEMA = (
    "doc_id bigint, file string, row bigint, digest binary, delivery int"
)
_DEDUP_RESULT_SCHEMA = f"{_DIGEST_LOG_SCHEMA}, first_id bigint, first_file string, first_row bigint, variant string"
# By default, the file source skips files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def sha256(content: memoryview) -> bytes:
    return hashlib.sha256(content).digest()


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, checkpointing to ``folder``.

    Texts are compared after ASCII lowercasing, and null is treated as an empty string. Each row
    is a separate document, even if its ``doc_id`` is null or duplicated. Columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty results.

    If the texts that a batch must compare span at most ``max_named_files`` files, the scan is
    pruned to those files; otherwise all files are scanned. The result is the same either way.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[memoryview], bytes] = sha256
    bytes_per_batch: int = 1 << 40
    max_named_files: int = 10_000

    def catch_up(self) -> ExactDeduplicator:
        """Process files added since the last call, resuming from the checkpoint across restarts."""
        digest = map_texts(
            _text(), partial(_compute_digests, self.digest), "digest binary"
        ).digest
        delivery_id = lit(self._next_delivery()).alias("delivery")
        entries = _with_row_locator(self._arriving()).select(
            _doc_id(), *_LOCATOR_COLUMNS, digest.alias("digest"), delivery_id
        )
        log_path = str(self._path("ledger"))
        self._drain(
            entries.writeStream.format("parquet").option("path", log_path), "hashing"
        )

        digest_log = self.spark.readStream.schema(_DIGEST_LOG_SCHEMA).parquet(log_path)
        updates = digest_log.unionByName(
            _get_first_document_per_digest(digest_log), allowMissingColumns=True
        )
        self._drain(
            updates.writeStream.outputMode("update").foreachBatch(self._judge), "state"
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return each processed document paired with the first document that has its digest.

        The first document for a digest never changes. ``variant`` holds the normalised text if
        the two texts differ (a hash collision), and is null otherwise.
        """
        commits_dir = self._path("commits")
        batch_ids = [name for name in commits_dir.child_names() if name.isdigit()]
        result_paths = [
            str(self._path((commits_dir / name).read_text())) for name in batch_ids
        ]
        return self.spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(*result_paths)

    def groups(self) -> DataFrame:
        """Return processed documents with their locator, ``digest``, ``group_size``, ``keep_id``.

        Exactly one row per duplicate group is flagged as ``kept``: the one with the largest
        ``doc_id``. Null ids sort lowest, and the largest locator breaks ties.
        """
        # Wrap the variant in a struct to make key comparisons null-safe.
        results = self.verdicts().withColumn("variant", struct("variant"))
        sort_key = struct("doc_id", *_LOCATOR_COLUMNS)
        aggs = {"keeper": F.max(sort_key), "group_size": count("*")}
        return with_group_aggregates(
            results, [*_FIRST_LOCATOR_COLUMNS, "variant"], _LOCATOR_COLUMNS, **aggs
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == col("keeper")).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates found so far."""
        duplicates = materialize(
            self.groups().filter(~col("kept")).select(*_LOCATOR_COLUMNS)
        )
        return anti_join(
            _with_row_locator(self._stored()), duplicates, _LOCATOR_COLUMNS
        ).select("doc.*")

    def _next_delivery(self) -> int:
        """Allocate a sequence number greater than that of any earlier call, completed or not.

        Timestamps are not used because the system clock can move backwards.
        """
        deliveries_dir = self._path("deliveries")
        delivery_id = len(deliveries_dir.child_names())
        (deliveries_dir / str(delivery_id)).create_text("")
        return delivery_id

    @scratch_scope()
    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results idempotently. Replays update state but skip the write."""
        updates = materialize(batch_df, self.spark)
        commit_marker = self._path(f"commits/{batch_id}")
        if commit_marker.exists():
            return
        new_docs = updates.filter(col("first").isNull()).drop("first")
        first_docs = updates.filter(col("first").isNotNull()).select(
            "digest",
            "first.first_id",
            *(f"first.{name}" for name in _FIRST_LOCATOR_COLUMNS),
        )
        matched = materialize(lookup(new_docs, first_docs, ["digest"], "inner"))
        is_candidate = (col("file") != col("first_file")) | (
            col("row") != col("first_row")
        )
        compared = self._compared(matched.filter(is_candidate))
        result_path = f"verdicts/{batch_id}-{uuid.uuid4().hex}"
        compared.unionByName(
            matched.filter(~is_candidate), allowMissingColumns=True
        ).write.parquet(str(self._path(result_path)))
        commit_marker.create_text(result_path)

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Add ``variant`` by comparing each candidate's full text with its first document's."""
        locators = candidates.select(*_LOCATOR_COLUMNS).union(
            candidates.select(*_FIRST_LOCATOR_COLUMNS)
        )
        source_df = _with_row_locator(self._stored())
        files = locators.select("file").distinct().take(self.max_named_files + 1)
        if len(files) <= self.max_named_files:
            source_df = source_df.filter(col("file").isin([file for (file,) in files]))
        texts = materialize(
            prefilter_by_keys(
                source_df.select(*_LOCATOR_COLUMNS, _text()), locators, _LOCATOR_COLUMNS
            )
        )
        first_texts = texts.toDF(*_FIRST_LOCATOR_COLUMNS, "first_text")
        candidate_texts = candidates.join(texts, _LOCATOR_COLUMNS, "left")
        pairs = lookup(
            candidate_texts, first_texts, _FIRST_LOCATOR_COLUMNS, skewed_like=candidates
        )
        text = col("text")
        first_text = col("first_text")
        missing_file_error = raise_error(
            lit(f"a file of {self.source} has gone since it was read")
        )
        is_collision = (text != first_text) & (
            _ascii_lower(text) != _ascii_lower(first_text)
        )
        variant = when(text.isNull() | first_text.isNull(), missing_file_error).when(
            is_collision, _ascii_lower(text)
        )
        return pairs.select(*candidates.columns, variant.alias("variant"))

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", str(self._path(f"checkpoints/{name}"))
        )
        with unless_configured(self.spark, _STATE_SETTINGS):
            writer.trigger(availableNow=True).start().awaitTermination()

    def _arriving(self) -> DataFrame:
        source = HadoopPath(self.spark, self.source)
        reader = self.spark.readStream.schema(self._stored().schema).options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # The file stream source accepts a directory or a glob, so wrap a single file in a glob.
        parent, _, name = source.qualified().rpartition("/")
        return reader.parquet(
            self.source if source.is_folder() else f"{parent}/{{{name}}}"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def _path(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self.folder) / name


def deduplicate(docs: DataFrame) -> ExactDeduplicator:
    """Run a new deduplicator once over ``docs`` and return it.

    A plain Parquet scan is read in place. Any other input is first staged in the scratch directory.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_folder(spark)
    source = _get_parquet_source_path(docs)
    if source is None:
        source = str(scratch_dir / "documents")
        docs.write.parquet(source)
    return ExactDeduplicator(spark, source, str(scratch_dir)).catch_up()


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain scan of one Parquet path, otherwise None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    source = plan.relation().location().rootPaths().head().toString()
    source_df = docs.sparkSession.read.parquet(source)
    is_full_scan = source_df.schema == docs.schema and set(
        source_df.inputFiles()
    ) == set(docs.inputFiles())
    return source if is_full_scan else None


def _get_first_document_per_digest(digest_log: DataFrame) -> DataFrame:
    """Build the keyed state: the first document per digest, ordered by delivery, id and locator."""
    entry = struct(
        "delivery",
        col("doc_id").alias("first_id"),
        *(
            col(name).alias(alias)
            for name, alias in zip(
                _LOCATOR_COLUMNS, _FIRST_LOCATOR_COLUMNS, strict=True
            )
        ),
    )
    return digest_log.groupBy("digest").agg(F.min(entry).alias("first"))


def _compute_digests(digest: Callable[[memoryview], bytes], texts: pa.Array) -> Columns:
    data, offsets = arrow_to_ragged(pc.ascii_lower(texts))
    return [
        [digest(data.data[start:stop]) for start, stop in pairwise(offsets.tolist())]
    ]


def _with_row_locator(docs: DataFrame) -> DataFrame:
    """Nest each row of a file scan in a ``doc`` struct and add its locator columns."""
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        struct("*").alias("doc"),
        metadata.file_path.alias("file"),
        metadata.row_index.alias("row"),
    )


def _doc_id() -> Column:
    return col("doc.doc_id").cast("bigint").alias("doc_id")


def _text() -> Column:
    return coalesce(col("doc.text").cast("string"), lit("")).alias("text")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
