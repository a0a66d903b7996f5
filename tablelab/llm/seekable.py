"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any zstd tool can decompress the whole file. Each entry holds a
frame's compressed size, its uncompressed size and the low 32 bits of the XXH64 of its uncompressed data.
The last frame listed is also skippable and stores the caller's own index.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# The format's magic numbers, and the checksum flag in the seek table descriptor.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_HEADER, _FOOTER = "<II", "<IBI"
_HEADER_BYTES = 8
_FOOTER_BYTES = 9
_ENTRY_BYTES = 12


class CorruptFileError(ValueError):
    """Raised when a file is truncated, malformed or fails a checksum."""


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableWriter:
    """Appends frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, sink: BinaryIO, level: int):
        self._sink, self._entries = sink, array("I")
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        self._write(self._compressor.compress(data), data)

    def finish(self, index: bytes) -> None:
        """Finalize the file by writing ``index``, with its own checksum, followed by the seek table."""
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(index)
        self._write(
            struct.pack(_HEADER, INDEX_MAGIC, len(compressed_index)) + compressed_index,
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries) // 3, HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        seek_table = np.asarray(self._entries, "<u4").tobytes() + footer
        self._sink.write(
            struct.pack(_HEADER, SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries.extend([len(frame), len(uncompressed), _checksum(uncompressed)])


class SeekableReader:
    """Loads the seek table up front and reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = source.size() - _FOOTER_BYTES
        if footer_start < _HEADER_BYTES:
            raise CorruptFileError("The file is too short for a seek table.")
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, source.read_at(_FOOTER_BYTES, footer_start)
        )
        table_start = footer_start - n_frames * _ENTRY_BYTES
        if (
            (descriptor, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC)
            or not n_frames
            or table_start < _HEADER_BYTES
        ):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        entries = np.frombuffer(
            source.read_at(n_frames * _ENTRY_BYTES, table_start), "<u4"
        ).reshape(-1, 3)
        self._offsets = np.concatenate([[0], entries[:, 0].cumsum(dtype=np.int64)])
        if self._offsets[-1] != table_start - _HEADER_BYTES:
            raise CorruptFileError(
                "The seek table does not match the length of the file."
            )
        self.sizes = entries[:-1, 1].astype(np.int64)
        self._checksums = entries[:-1, 2]

    def index(self) -> bytes:
        return self._decompress(
            self._stored(len(self.sizes), len(self.sizes) + 1)[_HEADER_BYTES:]
        )

    def frames(self, first: int, stop: int) -> list[bytes]:
        """Fetch frames ``[first, stop)`` in a single read and return their decompressed, verified contents."""
        compressed = self._stored(first, stop)
        offsets = self._offsets[first : stop + 1] - self._offsets[first]
        contents = [
            self._decompress(compressed[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        for frame_index, data in enumerate(contents, first):
            if (
                len(data) != self.sizes[frame_index]
                or _checksum(data) != self._checksums[frame_index]
            ):
                raise CorruptFileError(f"Frame {frame_index} fails its checksum.")
        return contents

    def _stored(self, first: int, stop: int) -> bytes:
        return self._source.read_at(
            int(self._offsets[stop] - self._offsets[first]), int(self._offsets[first])
        )

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame cannot be decompressed: {error}"
            ) from error
