"""Sequence packing: concatenate documents into one token stream and split it into fixed windows.

The first pass tokenizes the texts and counts the tokens per partition. Prefix sums of those counts
give each document's position in the stream. In the second pass each task builds the windows
contained in its partition. Only tokens in windows that cross a partition boundary are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    substring,
)

from gridform.functions.numbers import integer_divide
from gridform.llm.arrays import ragged_to_arrow, arrow_to_ragged
from gridform.llm.tasks import Columns, iter_chunks, select_id_and_text, map_batches
from gridform.llm.tokenizing import Vocabulary
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import truncate_lineage

_ENCODED_SCHEMA = (
    "part int, part_offset bigint, doc_id bigint, doc_tokens bigint, ids binary"
)
_BOUNDARY_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    f" boundaries array<struct<{', '.join(f'{name}: bigint' for name in _BOUNDARY_FIELDS)}>>"
)


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Pack ``docs`` into a token stream in input order and return one row per window.

    ``ids`` holds little-endian uint32 token ids, of which the first ``n_tokens`` are valid.
    Only the last window can be short. It is padded, unless its length is a power of two.
    ``boundaries`` has a record for each document piece: its ``offset`` in the window, its
    ``length``, and its ``start`` within the ``doc_tokens`` tokens of document ``doc_id``.

    A null or empty text encodes to just the end token, and a long text can span many windows.
    Every row is packed, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored. Empty input produces no windows.
    """
    encoded = truncate_lineage(
        map_batches(
            select_id_and_text(docs),
            partial(_encode_documents, vocabulary),
            _ENCODED_SCHEMA,
        )
    )
    positioned_docs = encoded.join(
        broadcast(_compute_partition_spans(encoded)), "part"
    ).withColumn("doc_position", col("part_start") + col("part_offset"))
    part_start = col("part_start")
    part_stop = col("part_stop")
    inner_start = least(part_start + pmod(-part_start, lit(window)), part_stop)
    inner_stop = greatest(part_stop - part_stop % window, inner_start)

    inner_spans = _get_spans_in_ranges(
        positioned_docs, vocabulary, (inner_start, inner_stop)
    )
    boundary_spans = (
        _get_spans_in_ranges(
            positioned_docs,
            vocabulary,
            (part_start, inner_start),
            (inner_stop, part_stop),
        )
        .repartition(integer_divide(col("position"), window))
        .sortWithinPartitions("position")
    )
    split_windows = partial(_split_into_windows, vocabulary.id_type, window, pad_id)
    return map_batches(inner_spans, split_windows, _SEQUENCE_SCHEMA).union(
        map_batches(boundary_spans, split_windows, _SEQUENCE_SCHEMA)
    )


def compute_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return one row per boundary record, with the CRC-32 of the token ids it references."""
    ids = substring(
        "ids", 4 * col("offset").cast("int") + 1, 4 * col("length").cast("int")
    )
    checksum = crc32(ids).alias("ids_crc32")
    return sequences.select("sequence_id", "ids", inline("boundaries")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _encode_documents(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in iter_chunks(batches, "text"):
        ids, offsets = vocabulary.encode(chunk["text"])
        partition_ids = np.full(len(chunk), partition_id)
        yield partition_ids, token_offset + offsets[:-1], chunk["doc_id"], np.diff(
            offsets
        ), ragged_to_arrow(ids, offsets)
        token_offset += len(ids)


def _compute_partition_spans(encoded: DataFrame) -> DataFrame:
    """Return one row per partition with its start and stop offsets in the token stream."""
    totals = sorted(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect())
    stops = accumulate(total for _, total in totals)
    spans = [
        (part, stop - total, stop)
        for (part, total), stop in zip(totals, stops, strict=True)
    ]
    schema = "part int, part_start bigint, part_stop bigint"
    return create_literal_df(encoded.sparkSession, spans, schema)


def _get_spans_in_ranges(
    positioned_docs: DataFrame, vocabulary: Vocabulary, *ranges: tuple[Column, Column]
) -> DataFrame:
    """Clip documents to the given stream ranges and return each span with its ``position``."""
    doc_start = col("doc_position")
    id_bytes = vocabulary.id_bytes
    overlaps = (
        struct(
            greatest(range_start, doc_start).alias("position"),
            least(range_stop, doc_start + col("doc_tokens")).alias("stop"),
        )
        for range_start, range_stop in ranges
    )
    start = col("position") - doc_start
    length = col("stop") - col("position")
    ids = substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return (
        positioned_docs.select("*", inline(array(*overlaps)))
        .filter(length > 0)
        .select(
            "position", "doc_id", "doc_tokens", start.alias("start"), ids.alias("ids")
        )
    )


def _split_into_windows(
    id_type: str, window: int, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split sorted spans into windows. They must fill every window except the stream's last."""
    pending, consumed = [], 0
    for chunk in iter_chunks(batches, "ids"):
        spans = pa.concat_batches([*pending, chunk])
        ids, offsets = arrow_to_ragged(spans["ids"], id_type)
        window_bounds = np.arange(consumed, len(ids) + 1, window)
        yield _build_windows(spans, ids, offsets, window_bounds, window)
        first_pending = np.searchsorted(offsets, window_bounds[-1], "right") - 1
        pending = [spans[first_pending:]]
        consumed = window_bounds[-1] - offsets[first_pending]
    if pending and len(pending[0]):
        ids, offsets = arrow_to_ragged(pending[0]["ids"], id_type)
        length = int(len(ids) - consumed)
        padding = 0 if length.bit_count() == 1 else window - length
        window_bounds = np.array([consumed, len(ids)])
        padded_ids = np.append(ids, np.full(padding, pad_id))
        yield _build_windows(
            pending[0], padded_ids, offsets, window_bounds, window, padding
        )


def _build_windows(
    spans: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    window_bounds: np.ndarray,
    window: int,
    padding: int = 0,
) -> Columns:
    """Build the windows between consecutive ``window_bounds``.

    A new document piece starts at every window boundary and span offset.
    """
    piece_bounds = np.union1d(
        window_bounds,
        offsets[(offsets > window_bounds[0]) & (offsets < window_bounds[-1])],
    )
    span_idx = np.searchsorted(offsets, piece_bounds[:-1], "right") - 1
    offset_in_span = piece_bounds[:-1] - offsets[span_idx]
    positions = spans["position"].to_numpy()[span_idx] + offset_in_span
    fields = [
        spans["doc_id"].take(span_idx),
        spans["doc_tokens"].take(span_idx),
        spans["start"].to_numpy()[span_idx] + offset_in_span,
        np.diff(piece_bounds),
        positions % window,
    ]
    first_piece_idx = np.searchsorted(piece_bounds, window_bounds)
    pieces = pa.StructArray.from_arrays(fields, _BOUNDARY_FIELDS)
    return (
        positions[first_piece_idx[:-1]] // window,
        np.diff(window_bounds),
        ragged_to_arrow(
            ids.astype("<u4"),
            np.append(window_bounds[:-1], window_bounds[-1] + padding),
        ),
        pa.ListArray.from_arrays(first_piece_idx, pieces),
    )
