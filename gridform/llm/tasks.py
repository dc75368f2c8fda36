"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridform.llm.arrays import lengths_to_offsets, run_offsets
from gridform.workers import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
ROW_BYTES = 1 << 10

# Only glibc provides malloc_trim, and only glibc needs an explicit call to release freed memory.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

# The columns of a batch, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)
            release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Build a struct column by applying ``func`` to chunks of texts, treating null as empty."""
    _configure_arrow_batch_size(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(chunk), arrow_schema)
            for chunk in iter_text_chunks(texts)
        ]
        release_unused_memory()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(process_texts, schema)(text_col)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts. Only a chunk's last text may overrun its limit."""
    for start, stop in chunk_bounds(texts, chunk_bytes):
        yield texts[start:stop].fill_null("")


def chunk_bounds(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    return pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of a text or binary column."""
    for batch in batches:
        for start, stop in chunk_bounds(batch[column], chunk_bytes):
            yield batch[start:stop]


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield the key values and batch slice for each run of equal integer keys within a batch."""
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(run_offsets(*key_arrays).tolist()):
            yield tuple(int(key_array[start]) for key_array in key_arrays), batch[
                start:stop
            ]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size well below Spark's 64 MB default, unless already configured.

    The JVM and the Python worker each hold a batch off-heap, and tasks only need small chunks.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_unused_memory() -> None:
    """Release unused Arrow and malloc memory so reused Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)
