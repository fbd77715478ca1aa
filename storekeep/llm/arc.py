"""Reader for the ARC web archive format, versions 1 and 2.

A file starts with a ``filedesc://`` record whose content specifies the version. Each record consists of a header
line, content of the length declared in that header, and a newline.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

# Old crawlers left spaces in URLs and content types, so the fields between those two are located by regex.
_SCHEME = re.compile(rb"[A-Za-z][\w+.-]*+:")
_ADDRESS_AND_DATE = re.compile(rb" (\S++) (\d{8,17}) ")
# Trailing header fields: status, checksum, location, offset and file name (version 2 only), then the length.
_TRAILING_FIELDS = {
    1: [rb"\d{1,18}"],
    2: [rb"\d+|-", rb"\S+", rb"\S+", rb"\d+|-", rb"\S+", rb"\d{1,18}"],
}
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_DECOMPRESSION_ERRORS = (EOFError, BadGzipFile, zlib.error)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record and its ``offset`` in the decompressed file. ``truncated`` flags content shorter than declared."""

    offset: int
    version: int
    url: str
    ip: str
    date: datetime
    content_type: str
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the ``filedesc`` record at the start of a file."""
        return self.url.startswith("filedesc:")


@dataclass(frozen=True)
class ArcCorruption:
    """The offset and cause of a corrupt section in an ARC file."""

    offset: int
    reason: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | ArcCorruption]:
    """Yield the records of an ARC file, or of several concatenated files.

    Records are delimited by their declared lengths, so content that resembles a header is not parsed as one. After
    an invalid header line, the reader resumes at the next valid header and reports the skipped range once.
    """
    version, offset, resyncing = None, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            record = _read_record(line, stream, start, version)
            if record:
                version, offset = record.version, offset + len(record.content)
                yield record
                if record.truncated:
                    yield ArcCorruption(start, "the file ends inside the record")
            elif not resyncing:
                yield ArcCorruption(
                    start, "no header line" if version else "no file description"
                )
            resyncing = not record
    except _DECOMPRESSION_ERRORS:
        yield ArcCorruption(offset, "the compressed data is broken or cut off")


def _read_record(
    line: bytes, stream: BinaryIO, offset: int, version: int | None
) -> ArcRecord | None:
    if line.startswith(b"filedesc:"):
        version = 2 if _parse_header_fields(line, 2) else 1
    if not (fields := version and _parse_header_fields(line, version)):
        return None
    url, ip, raw_date, content_type, length = (
        field.decode(errors="surrogateescape") for field in fields
    )
    if not (date := _parse_date(raw_date)):
        return None
    # Read in chunks, since a corrupt header may declare a length far larger than the file.
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return ArcRecord(
        offset, version, url, ip, date, content_type, b"".join(chunks), remaining > 0
    )


def _parse_header_fields(line: bytes, version: int) -> tuple[bytes, ...] | None:
    """Parse the URL, IP address, date, content type and length from a header line in linear time."""
    patterns = _TRAILING_FIELDS[version]
    prefix, *trailing = (
        line.removesuffix(b"\n").removesuffix(b"\r").rsplit(b" ", len(patterns))
    )
    if (
        not line.endswith(b"\n")
        or len(trailing) < len(patterns)
        or not all(map(re.fullmatch, patterns, trailing))
    ):
        return None
    match = _SCHEME.match(prefix) and _ADDRESS_AND_DATE.search(prefix)
    return match and (
        prefix[: match.start()],
        *match.groups(),
        prefix[match.end() :],
        trailing[-1],
    )


def _parse_date(digits: str) -> datetime | None:
    """Parse a ``YYYYMMDDhhmmss`` UTC timestamp, allowing for crawlers that wrote fewer or more digits."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return None
