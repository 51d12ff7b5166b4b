"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can decompress the whole file. A reader that supports the seek table can also
fetch and decompress individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class SeekableWriter:
    """Writes compressed frames to a stream, followed by the seek table on ``finish``."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def write_frame(self, content: bytes) -> int:
        """Write the content as an independent compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames. Raises ValueError if the seek table is missing or invalid."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - _FOOTER_BYTES
        if footer_start < _HEADER_BYTES:
            raise ValueError("The file is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_start)
        )
        table_start = footer_start - num_frames * _ENTRY_BYTES
        if magic != _SEEKABLE_MAGIC or flags or table_start < _HEADER_BYTES:
            raise ValueError("The file does not end in a seek table")
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(footer_start - table_start, table_start)
        )
        self._offsets = list(accumulate((size for size, _ in entries), initial=0))
        if self._offsets[-1] != table_start - _HEADER_BYTES:
            raise ValueError("The seek table does not match the frames")

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def read_frame(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
