"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard tool can decompress the whole file. The seek table lets a reader fetch only the frames it needs.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

# Header: magic, size. Entry: compressed size, uncompressed size, checksum. Footer: entry count, flags, magic.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated, malformed or fails checksum verification."""


def write_seekable(sink: BinaryIO, chunks: Iterable[bytes], frame_bytes: int) -> None:
    """Compress a stream into frames of ``frame_bytes`` uncompressed bytes each, and append the seek table."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    entries: list[bytes] = []

    def write_frame(data: bytes) -> None:
        frame = compressor.compress(data)
        sink.write(frame)
        entries.append(struct.pack(_ENTRY, len(frame), len(data), _checksum(data)))

    remainder = b""
    for chunk in chunks:
        chunk = remainder + chunk
        aligned_size = len(chunk) - len(chunk) % frame_bytes
        for start in range(0, aligned_size, frame_bytes):
            write_frame(chunk[start : start + frame_bytes])
        remainder = chunk[aligned_size:]
    if remainder:
        write_frame(remainder)
    seek_table = b"".join(entries) + struct.pack(
        _FOOTER, len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
    )
    sink.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Random-access reader for a file's uncompressed content. Verifies the checksum of every frame it reads."""

    def __init__(self, source: BinaryIO):
        self._source = source
        compressed_sizes, raw_sizes, self._checksums = self._seek_table().T
        self._packed_starts, self._plain_starts = (
            np.append(0, np.cumsum(s)) for s in (compressed_sizes, raw_sizes)
        )
        self._last_frame: tuple[int, bytes] = (-1, b"")

    def read(self, start: int, size: int) -> bytes:
        """Read ``size`` bytes at offset ``start``. Reads in ascending order decompress each frame at most once."""
        if start + size > self._plain_starts[-1]:
            raise CorruptFileError("the file ends before the requested bytes")
        first, last = (
            self._plain_starts.searchsorted((start, start + size - 1), "right") - 1
        )
        offset = start - self._plain_starts[first]
        return b"".join(self._frame(index) for index in range(first, last + 1))[
            offset : offset + size
        ]

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._source.seek(0, 2) - struct.calcsize(_FOOTER)
        if footer_offset >= 0:
            n_frames, flags, magic = struct.unpack(
                _FOOTER, self._bytes(footer_offset, struct.calcsize(_FOOTER))
            )
            size = n_frames * struct.calcsize(_ENTRY)
            if (flags, magic) == (
                _HAS_CHECKSUMS,
                _SEEKABLE_MAGIC,
            ) and size <= footer_offset:
                return (
                    np.frombuffer(self._bytes(footer_offset - size, size), "<u4")
                    .reshape(-1, 3)
                    .astype(np.int64)
                )
        raise CorruptFileError("the file does not end with a seek table")

    def _frame(self, index: int) -> bytes:
        if self._last_frame[0] != index:
            start, stop = self._packed_starts[index : index + 2].tolist()
            try:
                data = zstandard.decompress(self._bytes(start, stop - start))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {index} cannot be decompressed"
                ) from error
            if _checksum(data) != self._checksums[index]:
                raise CorruptFileError(f"frame {index} does not match its checksum")
            self._last_frame = (index, data)
        return self._last_frame[1]

    def _bytes(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
