"""Read and write token files in the Zstandard seekable format.

A file contains one independent frame per document, a skippable frame with the token id width and the document ids,
and the seek table. Any zstd tool can decompress the whole file to raw little-endian token ids. The seek table stores
each frame's compressed and decompressed sizes and the low 32 bits of its content's XXH64 hash, so a reader can fetch
and verify a single document.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and layouts of the Zstandard frame and seekable formats.
_IDS_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("packed_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


class TokenFileStats(NamedTuple):
    """A file's document count, token count and document id range (``None`` if no document has an id)."""

    n_documents: int
    n_tokens: int
    min_doc_id: int | None
    max_doc_id: int | None


def write_frames(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    bytes_per_token: int,
) -> TokenFileStats:
    """Write a complete token file, using ``bytes_per_token`` bytes per token id, and return its statistics."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_entries = []
    doc_entries = []
    for doc_id, token_ids in documents:
        content = token_ids.astype(f"<u{bytes_per_token}").tobytes()
        seek_entries.append(
            (
                stream.write(compressor.compress(content)),
                len(content),
                _checksum(content),
            )
        )
        doc_entries.append((doc_id or 0, doc_id is None))
    metadata = (
        bytes([bytes_per_token]) + np.array(doc_entries, _DOCUMENT_DTYPE).tobytes()
    )
    payload = metadata + _checksum(metadata).to_bytes(4, "little")
    seek_entries.append(
        (
            stream.write(_build_skippable_frame(_IDS_FRAME_MAGIC, payload)),
            0,
            _checksum(b""),
        )
    )
    seek_table = np.array(seek_entries, _SEEK_ENTRY_DTYPE)
    footer = struct.pack(_FOOTER, len(seek_table), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    stream.write(
        _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
    )
    doc_ids = [doc_id for doc_id, is_null in doc_entries if not is_null]
    return TokenFileStats(
        len(doc_entries),
        int(seek_table["size"].sum()) // bytes_per_token,
        min(doc_ids, default=None),
        max(doc_ids, default=None),
    )


class FrameReader:
    """Random-access reader for an open token file. Initialization reads only the trailing metadata and seek table.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset within the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._table = _read_seek_table(file)
        self._offsets = (
            np.cumsum(self._table["packed_size"], dtype=np.int64)
            - self._table["packed_size"]
        )
        payload = self._packed(len(self._table) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        if _checksum(payload[:-4]) != int.from_bytes(payload[-4:], "little"):
            raise CorruptTokenFile("the list of documents does not match its checksum")
        self._width = payload[0]
        doc_entries = np.frombuffer(payload[1:-4], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            doc_entries["doc_id"].copy(), mask=doc_entries["unnamed"].copy()
        )
        token_counts = self._table["size"][:-1].astype(np.int64) // self._width
        self.starts = np.cumsum(token_counts) - token_counts

    def ids(self, frame_index: int) -> np.ndarray:
        """Return a frame's token ids, reading and decompressing only that frame."""
        _, size, checksum = self._table[frame_index].item()
        try:
            content = self._decompressor.stream_reader(self._packed(frame_index)).read(
                size + 1
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"frame {frame_index} cannot be unpacked") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptTokenFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(content, f"<u{self._width}")

    def _packed(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._table["packed_size"][frame_index]),
            int(self._offsets[frame_index]),
        )


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_size = struct.calcsize(_FOOTER)
    end = file.size() - footer_size
    num_frames, flags, magic = (
        struct.unpack(_FOOTER, file.read_at(footer_size, end)) if end > 0 else (0, 0, 0)
    )
    start = end - num_frames * _SEEK_ENTRY_DTYPE.itemsize
    if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not 0 < start < end:
        raise CorruptTokenFile("the file does not end with a seek table")
    seek_table = np.frombuffer(file.read_at(end - start, start), _SEEK_ENTRY_DTYPE)
    if seek_table["packed_size"].sum() + struct.calcsize(_SKIPPABLE_HEADER) != start:
        raise CorruptTokenFile("the seek table does not match the file's size")
    return seek_table


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
