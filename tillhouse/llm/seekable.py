"""The seekable Zstandard format: independent frames followed by a skippable frame of their sizes and checksums.

Any zstd tool can decompress the whole file. The seek table lets a reader decompress only the frames it needs.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, the checksum flag, and the layouts of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails decompression or checksum validation."""


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _HEADER.pack(_SKIPPABLE_MAGIC, len(self._table) + len(footer))
            + self._table
            + footer
        )


class FrameReader:
    """Random-access reader for a file's decompressed content. ``size`` is the decompressed size in bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        compressed_sizes, raw_sizes, self._checksums = self._read_table().T
        self._stored_at, self._plain_at = (
            np.append(0, np.cumsum(sizes)) for sizes in (compressed_sizes, raw_sizes)
        )
        self._frame = lru_cache(maxsize=1)(self._decompress)
        self.size = int(self._plain_at[-1])

    def read(self, start: int, length: int) -> bytes:
        first_frame, last_frame = (
            np.searchsorted(self._plain_at, [start, start + length - 1], side="right")
            - 1
        )
        offset = start - self._plain_at[first_frame]
        return b"".join(map(self._frame, range(first_frame, last_frame + 1)))[
            offset : offset + length
        ]

    def _read_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        if end >= _HEADER.size:
            n_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, end)
            )
            length = n_frames * _ENTRY.size
            if (flags, magic) == (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) and length <= end:
                return (
                    np.frombuffer(self._file.read_at(length, end - length), "<u4")
                    .astype(np.int64)
                    .reshape(-1, 3)
                )
        raise CorruptFileError("the file does not end in a seek table")

    def _decompress(self, frame_index: int) -> bytes:
        start, end = self._stored_at[frame_index : frame_index + 2]
        try:
            content = zstandard.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
