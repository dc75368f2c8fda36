"""Read and write a tokenized corpus as seekable Zstandard files, one frame per document.

Corpus directory layout:

    tokens/*.zst   the shards; when sorted by file name, documents are in ``doc_id`` order
    catalog/       Parquet: each document's ``shard`` and ``frame``
    shards/        Parquet: each shard's ``shard_start``, its global token offset
    format.json    the token id dtype; written last, so it also serves as the success marker

Each task attempt writes shards under unique names, and only shards from the committed attempt are
added to the catalog. A lost executor can leave an orphaned shard, but never an incorrect one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from gridform.llm.arrays import lengths_to_offsets, ragged_to_arrow, run_offsets
from gridform.llm.seekable import SeekableReader, SeekableWriter
from gridform.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    select_id_and_text,
    iter_key_runs,
    map_batches,
)
from gridform.llm.tokenizing import Vocabulary
from gridform.operators.indexing import add_cumulative_offsets
from gridform.operators.joins import lookup
from gridform.operators.sizing import get_shuffle_partitions
from gridform.sources.files import HadoopPath

_CATALOG_SCHEMA = "doc_id bigint, shard string, frame bigint, n_tokens bigint"
_SHARD_SCHEMA = "shard string, shard_tokens bigint, shard_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_WRITE_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = 1 << 30,
    level: int = 3,
) -> TokenFiles:
    """Tokenize each ``text`` in full and write the corpus to ``output_dir``, which must be new.

    The directory must be on a file system accessible to both Spark and PyArrow. Each task rolls
    over to a new shard after about ``shard_text_bytes`` of text.

    A null or empty text is encoded as just the end-of-document id. Rows with a null ``doc_id``
    sort first, and rows with duplicate ids are all written, ordered by text hash. Other columns
    are ignored. An empty input produces a corpus with no shards.
    """
    spark = docs_df.sparkSession
    corpus_path = HadoopPath(spark, output_dir).create_folder()
    location = (corpus_path / "tokens").create_folder().qualified()
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    write_partition = partial(
        _write_shards, location, vocabulary, shard_text_bytes, level
    )
    map_batches(sorted_df, write_partition, _CATALOG_SCHEMA).write.parquet(
        str(corpus_path / "catalog")
    )

    token_files = TokenFiles(corpus_path, vocabulary.id_type)
    sizes_df = (
        token_files.catalog()
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shards_df, total_tokens = add_cumulative_offsets(
        sizes_df, ["shard"], "shard_tokens", "shard_start"
    )
    shards_df.write.parquet(str(corpus_path / "shards"))
    metadata = {
        "id_type": vocabulary.id_type,
        "end_id": vocabulary.end_id,
        "tokens": total_tokens,
    }
    (corpus_path / "format.json").create_text(json.dumps(metadata))
    return token_files


@dataclass(frozen=True)
class TokenFiles:
    folder: HadoopPath
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        corpus_path = HadoopPath(spark, folder)
        if not (corpus_path / "format.json").exists():
            raise FileNotFoundError(f"{folder} holds no complete token corpus")
        return cls(
            corpus_path,
            json.loads((corpus_path / "format.json").read_text())["id_type"],
        )

    def catalog(self) -> DataFrame:
        return self._table("catalog", _CATALOG_SCHEMA)

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all documents, or only those in ``doc_ids_df`` without decompressing the rest.

        ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token
        ids as little-endian unsigned 32-bit integers. A corrupt frame raises an error.
        """
        catalog_df = self.catalog()
        if doc_ids_df is not None:
            catalog_df = catalog_df.join(
                doc_ids_df.select("doc_id"), "doc_id", "left_semi"
            )
        shards_df = self._table("shards", _SHARD_SCHEMA)
        sort_keys = ("shard_start", "frame")
        requests_df = (
            lookup(
                catalog_df, shards_df, ["shard"], "inner", skewed_like=self.catalog()
            )
            .select("doc_id", "shard", *sort_keys)
            .repartitionByRange(get_shuffle_partitions(self.folder.spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        read_partition = partial(
            _read_documents, (self.folder / "tokens").qualified(), self.id_type
        )
        return map_batches(requests_df, read_partition, _DOCUMENT_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(str(self.folder / name))


def _write_shards(
    location: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, folder = _resolve_file_system(location)
    for shard_number, chunks in groupby(
        _assign_shard_numbers(batches, shard_text_bytes), itemgetter(0)
    ):
        filename = f"{TaskContext.get().partitionId():07d}-{shard_number:05d}-{uuid.uuid4().hex[:12]}.zst"
        with fs.open_output_stream(
            f"{folder}/{filename}", None, _WRITE_BUFFER_BYTES
        ) as sink:
            writer, frames_written = SeekableWriter(sink, level), 0
            for _, chunk in chunks:
                ids, offsets = vocabulary.encode(chunk["text"])
                for start, stop in pairwise(offsets.tolist()):
                    writer.add_frame(ids[start:stop])
                frames = frames_written + np.arange(len(chunk))
                frames_written += len(chunk)
                yield chunk["doc_id"], [filename] * len(chunk), frames, np.diff(offsets)
            writer.finish()


def _assign_shard_numbers(
    batches: Iterator[pa.RecordBatch], shard_text_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_processed = 0
    for chunk in iter_chunks(batches, "text", min(CHUNK_BYTES, shard_text_bytes)):
        yield bytes_processed // shard_text_bytes, chunk
        bytes_processed += chunk.nbytes


def _read_documents(
    location: str, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, folder = _resolve_file_system(location)
    runs = (run for _, run in iter_key_runs(batches, "shard_start"))
    for shard, requests in groupby(runs, lambda run: run["shard"][0].as_py()):
        with fs.open_input_file(f"{folder}/{shard}") as source:
            reader = SeekableReader(source)
            id_offsets = reader.content_offsets // np.dtype(id_type).itemsize
            for request in requests:
                frames = request["frame"].to_numpy()
                starts = request["shard_start"].to_numpy() + id_offsets[frames]
                lengths = id_offsets[frames + 1] - id_offsets[frames]
                for start, stop in pairwise(
                    run_offsets(lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES)
                ):
                    row_slice = slice(start, stop)
                    ids = np.frombuffer(
                        b"".join(reader.frames(frames[row_slice])), id_type
                    )
                    uint32_ids = ragged_to_arrow(
                        ids.astype("<u4"), lengths_to_offsets(lengths[row_slice])
                    )
                    yield request["doc_id"][row_slice], starts[row_slice], lengths[
                        row_slice
                    ], uint32_ids


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow, mapping the ``s3a`` scheme to ``s3``."""
    scheme, _, path = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
