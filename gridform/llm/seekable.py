"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any ``zstd`` tool can decompress the whole file.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from gridform.llm.arrays import lengths_to_offsets, run_offsets

# Magic numbers, flag and record layouts of the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")  # magic, payload size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic

_BYTES_PER_READ = 4 << 20


class CorruptFile(OSError):
    """Raised when a file's seek table is invalid or does not match its contents."""


class SeekableWriter:
    def __init__(self, sink: pa.NativeFile, level: int):
        self._sink, self._entries = sink, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add_frame(self, content: np.ndarray) -> None:
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries += _ENTRY.pack(len(frame), content.nbytes, _checksum(content))

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        header = _HEADER.pack(_SKIPPABLE_MAGIC, len(self._entries) + len(footer))
        self._sink.write(header + self._entries + footer)


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = _read_seek_table(
            source
        ).T
        self._positions = lengths_to_offsets(compressed_sizes)
        # Start offset of each frame in the decompressed file, followed by the total size.
        self.content_offsets = lengths_to_offsets(decompressed_sizes)

    def frames(self, frame_indices: np.ndarray) -> Iterator[bytes]:
        """Yield the given frames, decompressed and verified. Adjacent reads are coalesced."""
        starts = self._positions[frame_indices]
        stops = self._positions[frame_indices + 1]
        read_bounds = run_offsets(
            frame_indices - np.arange(len(frame_indices)), starts // _BYTES_PER_READ
        )
        for first, last in pairwise(read_bounds):
            base = starts[first]
            buffer = memoryview(self._source.read_at(stops[last - 1] - base, base))
            for i in range(first, last):
                yield self._content(
                    frame_indices[i], buffer[starts[i] - base : stops[i] - base]
                )

    def _content(self, frame_idx: int, frame: memoryview) -> bytes:
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"frame {frame_idx} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame_idx]:
            raise CorruptFile(f"frame {frame_idx} fails its checksum")
        return content


def _read_seek_table(source: pa.NativeFile) -> np.ndarray:
    footer_offset = source.size() - _FOOTER.size
    if footer_offset >= _HEADER.size:
        num_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_offset)
        )
        size = num_frames * _ENTRY.size
        if (flags, magic) == (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) and size <= footer_offset - _HEADER.size:
            return np.frombuffer(
                source.read_at(size, footer_offset - size), "<u4"
            ).reshape(num_frames, 3)
    raise CorruptFile("the file does not end in a seek table with checksums")


def _checksum(content) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
