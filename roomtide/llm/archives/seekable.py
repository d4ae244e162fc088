"""Zstandard's seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. A seekable reader locates the seek table from the
nine-byte footer and decompresses only the frame it needs.
"""

from __future__ import annotations

import struct
from io import SEEK_END
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptArchiveError(ValueError):
    """Raised when an archive file is malformed or does not match its seek table or digests."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class BundleWriter:
    """Buffers records into frames of about ``frame_bytes``, never splitting a record across frames."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self._open = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; return its frame index and its offset in the uncompressed frame."""
        if len(self._open) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._frames), len(self._open)
        self._open += record
        self.size += len(record)
        return location

    def _close_frame(self) -> None:
        if self._open:
            frame = self._compressor.compress(self._open)
            self._entries.append(
                struct.pack(
                    _ENTRY_FORMAT, len(frame), len(self._open), _checksum(self._open)
                )
            )
            self._frames.append(frame)
            self._open = bytearray()

    def finish(self) -> bytes:
        """Flush the last frame and return the complete file, including the seek table."""
        self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        return b"".join(
            [
                *self._frames,
                struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )


class BundleReader:
    """Reads individual frames from an open file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, SEEK_END) - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptArchiveError(
                "The file does not end with a seek table that has checksums."
            )
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptArchiveError("The file is shorter than its seek table.")
        self._file.seek(offset)
        return self._file.read(size)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its size and checksum against the seek table."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[index], compressed_size), size
            )
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"Frame {index} cannot be decompressed."
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptArchiveError(f"Frame {index} does not match its checksum.")
        return content
