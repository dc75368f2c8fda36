"""Tests that token files and packed sequences round-trip every document's token IDs."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from gridform.llm.packing import pack_sequences, compute_piece_checksums
from gridform.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from gridform.llm.token_files import TokenFiles, write_token_files
from gridform.llm.tokenizing import Vocabulary
from tests.llm.made_up import documents, edge_case_rows, prose

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def encoded(tokenizer) -> list[tuple]:
    rows = edge_case_rows() + [(100 - n, prose(n, 3 * n)) for n in range(60)]
    return [
        (*row[:2], (*tokenizer.encode(row[1] or "").ids, EOS_TOKEN_ID)) for row in rows
    ]


def decode_token_ids(content: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(content, "<u4").tolist())


def make_seekable_buffer(*payloads: bytes) -> bytearray:
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, level=3)
    for payload in payloads:
        writer.add_frame(np.frombuffer(payload, np.uint8))
    writer.finish()
    return bytearray(sink.getvalue())


def test_seekable_file_is_readable_by_standard_zstd_reader():
    buffer = make_seekable_buffer(b"one", b"two" * 100)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(buffer, read_across_frames=True)
        .read()
    )
    assert decompressed == b"one" + b"two" * 100
    assert buffer[-9:] == bytes.fromhex("02000000 80 b1ea928f")


def test_reads_only_requested_frames_and_detects_corruption():
    buffer = make_seekable_buffer(b"one", b"two", b"three")
    # Corrupt the payload of the second frame.
    buffer[buffer.index(b"two")] ^= 1
    reader = SeekableReader(pa.BufferReader(buffer))
    assert list(reader.frames(np.array([2, 0]))) == [b"three", b"one"]
    with pytest.raises(CorruptFile, match="frame 1 fails its checksum"):
        list(reader.frames(np.array([0, 1])))
    with pytest.raises(CorruptFile, match="seek table"):
        SeekableReader(pa.BufferReader(buffer[:-1]))


def test_token_files_store_all_rows_in_doc_id_order(
    spark, vocabulary, encoded, tmp_path
):
    docs_df = documents(spark, [row[:2] for row in encoded], clashing=True)
    corpus_dir = str(tmp_path / "a corpus 100%")
    write_token_files(docs_df, corpus_dir, vocabulary, shard_text_bytes=5_000)
    assert len(list(Path(corpus_dir, "tokens").iterdir())) > 3

    rows = sorted(
        TokenFiles.open(spark, corpus_dir).read().collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, decode_token_ids(row.ids)) for row in rows) == Counter(
        (doc_id, ids) for doc_id, _, ids in encoded
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])


def test_selective_read_ignores_corruption_in_other_documents(
    spark, vocabulary, tokenizer, output_dir
):
    docs_df = documents(spark, [(n, prose(n, 50)) for n in range(30)])
    token_files = write_token_files(docs_df, output_dir, vocabulary)
    shard = min(Path(output_dir, "tokens").iterdir())
    # Corrupt the frame of the first document.
    shard.write_bytes(shard.read_bytes()[:20] + b"????" + shard.read_bytes()[24:])
    [row] = token_files.read(docs_df.filter("doc_id = 1")).collect()
    assert decode_token_ids(row.ids) == (
        *tokenizer.encode(prose(1, 50)).ids,
        EOS_TOKEN_ID,
    )
    assert row.start == len(tokenizer.encode(prose(0, 50))) + 1
    with pytest.raises(PySparkException, match="CorruptFile"):
        token_files.read().collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, vocabulary)


@pytest.mark.parametrize(("window", "partitions"), [(2048, 9), (100, 2)])
def test_packing_fills_windows_and_round_trips_all_rows(
    spark, vocabulary, encoded, window, partitions
):
    docs_df = documents(spark, [row[:2] for row in encoded], clashing=True).repartition(
        partitions
    )
    sequences = sorted(pack_sequences(docs_df, vocabulary, window).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {(row.n_tokens, len(row.ids)) for row in sequences[:-1]} == {
        (window, 4 * window)
    }

    unpacked = []
    for row in sequences:
        end_offsets = list(accumulate(piece.length for piece in row.boundaries))
        assert [*(piece.offset for piece in row.boundaries), row.n_tokens] == [
            0,
            *end_offsets,
        ]
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][2]),
            )
            unpacked[-1][2].extend(
                decode_token_ids(row.ids)[piece.offset : piece.offset + piece.length]
            )
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in unpacked
    ) == Counter((doc_id, len(ids), ids) for doc_id, _, ids in encoded)


@pytest.mark.parametrize(
    "rows, last", [(11, [2, 2, 2, *[9] * 5]), (12, [2] * 4), (16, [2] * 8)]
)
def test_pads_last_window_unless_length_is_power_of_two(spark, vocabulary, rows, last):
    packed_df = pack_sequences(
        documents(spark, [(n, "") for n in range(rows)]), vocabulary, 8, 9
    )
    assert [list(decode_token_ids(row.ids)) for row in sorted(packed_df.collect())] == [
        [EOS_TOKEN_ID] * 8,
        last,
    ]
    checksum = zlib.crc32(np.array([EOS_TOKEN_ID], "<u4"))
    expected = [(n, 0, 1, checksum, 1, *divmod(n, 8)) for n in range(rows)]
    assert sorted(compute_piece_checksums(packed_df).collect()) == expected


def test_empty_input_produces_empty_output(spark, vocabulary, output_dir):
    assert (
        write_token_files(documents(spark, []), output_dir, vocabulary).read().isEmpty()
    )
    assert pack_sequences(documents(spark, []), vocabulary).isEmpty()
