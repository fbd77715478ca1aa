"""The WARC 1.1 web archive format: writing records, and reading a folder of files as a DataFrame."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substr, substring_index, when

from storekeep.llm.batches import MEGABYTE, ddl_to_arrow_schema
from storekeep.llm.storage import repartition_files, open_file
from storekeep.operators.skew import balanced_join
from storekeep.sources.files import SharedPath
from storekeep.workspace import write_through

_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORDS_SCHEMA = f"file string, {' string, '.join(_HEADER_FIELDS)} string, http_head string, payload binary"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 * MEGABYTE


def digest(content: bytes) -> str:
    """Return the SHA-256 digest with its algorithm prefix, as used in WARC headers."""
    return f"sha256:{sha256(content).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, adding its length and block digest and omitting None headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"".join([f"WARC/1.1\r\n{head}\r\n".encode(), block, b"\r\n\r\n"]),
        compresslevel=3,
        mtime=0,
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed in lower case) and block. Raise on a truncated block or SHA-256 mismatch."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        lines = iter(lambda: stream.readline().decode(errors="replace").strip(), "")
        headers = {
            name.lower(): value.strip()
            for name, _, value in (field.partition(":") for field in lines)
        }
        block, checksum = stream.read(
            length := int(headers["content-length"])
        ), headers.get("warc-block-digest", "")
        if len(block) < length or (
            re.fullmatch("sha256:[0-9a-f]{64}", checksum) and checksum != digest(block)
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} is cut off or altered"
            )
        yield headers, block


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Open a file as a stream, decompressing it if it starts with the gzip magic bytes."""
    with open_file(address) as file:
        stream = io.BufferedReader(file, MEGABYTE)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def list_archives(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the ``path`` and folder-relative ``file`` name of each file with this suffix, gzipped or not."""
    root = SharedPath(spark, folder).absolute()
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{suffix}{{,.gz}}"
    )
    return reader.load(root).select(
        "path", substr("path", lit(len(root) + 2)).alias("file")
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files under a folder as one row per record: its main headers, ``http_head`` and ``payload``.

    Files are streamed, so a task holds a few megabytes or one record at a time, whichever is larger.
    """
    files = repartition_files(list_archives(spark, folder, "warc"))
    records = files.mapInArrow(
        partial(_read_files, schema=ddl_to_arrow_schema(_RECORDS_SCHEMA)),
        _RECORDS_SCHEMA,
    )
    return records.withColumn("date", col("date").try_cast("timestamp_ntz"))


def resolve_revisits(records: DataFrame, page_id: Column) -> DataFrame:
    """Resolve each response and revisit record from :func:`read_warc` to its payload's size and digest.

    ``page_id`` identifies a record, for example by URL. A revisit gets the ``payload_bytes`` of the response that it
    ``refers_to``, or nulls if that response is not in ``records``. ``payload_digest`` has no algorithm prefix.
    """
    captures = write_through(
        records.filter(col("record_type").isin("response", "revisit")).select(
            page_id.alias("page_id"),
            F.length("payload").cast("bigint").alias("stored_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            coalesce("refers_to", "record_id").alias("response_id"),
            "record_type",
        )
    )
    responses = captures.filter(col("record_type") == "response").select(
        "response_id",
        col("page_id").alias("response_page"),
        col("stored_bytes").alias("payload_bytes"),
    )
    refers_to = when(col("record_type") == "revisit", col("response_page")).alias(
        "refers_to"
    )
    return balanced_join(captures, responses, ["response_id"], "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(archive["path"]) as stream:
            for headers, block in parse_warc(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                rows.append(
                    (
                        archive["file"],
                        *map(headers.get, _HEADER_FIELDS.values()),
                        head.decode("latin-1"),
                        payload,
                    )
                )
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
