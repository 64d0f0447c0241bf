"""Read and write Zstandard's seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file sequentially, while a reader that supports the format can seek directly to any frame.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the seek table's frame and for the file footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = struct.Struct("<II")  # magic, size
_ENTRY = struct.Struct("<II")  # compressed size, decompressed size
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic
_ENTRIES_HAVE_CHECKSUMS = 0x80


class SeekableWriter:
    """Appends frames to `file`, each with a checksum of its content."""

    def __init__(self, file: pa.NativeFile, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = []

    def add_frame(self, content: bytes) -> int:
        """Write `content` as a frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table to complete the file."""
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(_FRAME_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from `file`. Raises `ValueError` if the file is truncated."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_pos)
            if footer_pos >= 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        entry_size = _ENTRY.size + (4 if flags & _ENTRIES_HAVE_CHECKSUMS else 0)
        if magic != SEEKABLE_MAGIC or num_frames * entry_size > footer_pos:
            raise ValueError("the file does not end in a seek table")
        table = file.read_at(
            num_frames * entry_size, footer_pos - num_frames * entry_size
        )
        self._sizes = [
            _ENTRY.unpack_from(table, pos) for pos in range(0, len(table), entry_size)
        ]
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in self._sizes),
        ]

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame without reading the rest of the file."""
        compressed_size, decompressed_size = self._sizes[index]
        frame = self._file.read_at(compressed_size, self._starts[index])
        return self._decompressor.decompress(frame, max_output_size=decompressed_size)
