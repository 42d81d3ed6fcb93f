"""Read and write files of token ids in the seekable Zstandard format.

    data frames    independent frames, each holding the little-endian token ids of whole documents
    index frame    skippable: bytes per id, then each document's id, length and frame
    seek table     skippable: compressed size, decompressed size and checksum per frame, then a footer

Any Zstandard decoder can decompress the file to the raw stream of ids. A reader that starts from
the footer can fetch and verify only the frames it needs.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from coverline.llm import ragged

# The format's magic numbers, and the footer flag indicating that seek table entries have checksums.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_INDEX_HEADER = struct.Struct("<IB")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("frame", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


class TokenFileWriter:
    """Writes documents to a stream, flushing a frame once it holds at least ``frame_bytes`` of ids."""

    def __init__(
        self, stream: BinaryIO, id_bytes: int, frame_bytes: int, level: int = 3
    ) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Append one document."""
        self._documents.append((doc_id, len(ids), len(self._frames)))
        self._pending += ids.astype(f"<u{self._id_bytes}").tobytes()
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        """Write the last frame, the index and the seek table."""
        if self._pending:
            self._end_frame()
        index = np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        header = _INDEX_HEADER.pack(
            _checksum(bytes([self._id_bytes]) + index), self._id_bytes
        )
        self._write_frame(_pack_skippable_frame(_INDEX_MAGIC, header + index), b"")
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes() + footer
        self._stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))

    def _end_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._pending), self._pending)
        self._pending = bytearray()

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Random-access reader for a token file. ``documents`` lists ``doc_id`` and ``n_tokens``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        table_end = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._bytes(table_end, _FOOTER.size))
        _require(
            (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC) and n_frames,
            "no seek table",
        )
        table_start = table_end - n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._bytes(table_start, table_end - table_start), _FRAME_DTYPE
        )
        self._stored_at = ragged.lengths_to_offsets(self._frames["stored"])
        self._plain_at = ragged.lengths_to_offsets(self._frames["plain"])
        _require(
            self._stored_at[-1] + _SKIPPABLE_HEADER.size == table_start,
            "wrong frame sizes",
        )

        index = self._stored(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        checksum, self._id_bytes = _INDEX_HEADER.unpack_from(index)
        _require(checksum == _checksum(index[4:]), "the index fails its checksum")
        self.documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=_INDEX_HEADER.size
        )
        self.starts = ragged.lengths_to_offsets(self.documents["n_tokens"])
        _require(
            self.starts[-1] * self._id_bytes == self._plain_at[-1], "wrong frame sizes"
        )

    def read(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at ``positions``, decompressing only their frames."""
        decompressor = zstandard.ZstdDecompressor()
        cached_frame = None
        for position in positions:
            frame = self.documents["frame"][position]
            if frame != cached_frame:
                cached_frame = frame
                ids = self._ids(frame, decompressor)
            frame_token_offset = self._plain_at[frame] // self._id_bytes
            start, end = self.starts[position : position + 2] - frame_token_offset
            yield ids[start:end]

    def _ids(self, frame: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
        try:
            uncompressed = decompressor.decompressobj().decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(f"frame {frame}: {error}") from error
        _require(
            _checksum(uncompressed) == self._frames["checksum"][frame],
            f"frame {frame} has changed",
        )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _stored(self, frame: int) -> bytes:
        return self._bytes(
            int(self._stored_at[frame]), int(self._frames["stored"][frame])
        )

    def _bytes(self, start: int, size: int) -> bytes:
        _require(start >= 0, "the file is cut short")
        self._stream.seek(start)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CorruptTokenFileError(message)
