"""Convert legacy ARC archives to WARC, deduplicating repeated payloads.

The files are read twice to avoid shuffling payloads. The first pass lists each file's distinct payload digests, and
Spark selects the original record for each digest. The second pass rewrites each file, pointing duplicates to it.
"""

import ipaddress
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from storekeep.llm.arc import ArcRecord, ArcCorruption, read_arc
from storekeep.llm.batches import ddl_to_arrow_schema
from storekeep.llm.storage import repartition_files, new_file, resolve_new_output_path
from storekeep.llm.warc import (
    digest,
    list_archives,
    open_archive,
    serialize_record,
    split_http,
)
from storekeep.operators.skew import balanced_join
from storekeep.workspace import write_through

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOADS_SCHEMA = """
    file string, digest string, copies bigint,
    first struct<sequence: bigint, date: string, record_id: string, url: string>"""
_REPORT_SCHEMA = """
    file string, warc_file string, records bigint, revisits bigint, damaged_places bigint, first_damage string"""
_MAX_INT64 = (1 << 63) - 1


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    sequence_header: str | None = None,
) -> DataFrame:
    """Convert each ARC file under ``arc_folder`` to a WARC file in a new folder, and return a per-file report.

    File descriptions become ``warcinfo`` records, HTTP and DNS captures ``response``, and all others ``resource``.
    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the earliest is kept
    and the rest become ``revisit`` records with only their HTTP headers. ``sequence_header`` optionally names a
    numeric HTTP header that takes precedence over the date when ordering captures. Ties are broken by record id.

    Record ids are derived from the file name and the record's offset and content, so retries and reruns write
    identical bytes. Corruption is reported without blocking other records, and truncated records are marked
    ``WARC-Truncated``. The report is committed last, to ``_report``, and is empty if the folder has no archives.
    """
    converter = _Converter(
        resolve_new_output_path(spark, warc_folder), min_revisit_bytes, sequence_header
    )
    files = write_through(list_archives(spark, arc_folder, "arc"))
    payloads = write_through(
        repartition_files(files).mapInArrow(converter.list_payloads, _PAYLOADS_SCHEMA)
    )
    originals = payloads.groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    # Each digest appears once per file, so the collected list is bounded by the file's record count.
    duplicates = balanced_join(
        payloads.select("file", "digest"),
        originals.filter(col("copies") > 1),
        ["digest"],
    )
    file_originals = duplicates.groupBy("file").agg(
        collect_list(struct("digest", "first.*")).alias("originals")
    )
    report_path = f"{warc_folder}/_report/files"
    repartition_files(files.join(file_originals, "file", "left")).mapInArrow(
        converter.rewrite, _REPORT_SCHEMA
    ).write.parquet(report_path)
    return spark.read.schema(_REPORT_SCHEMA).parquet(report_path)


@dataclass
class _Capture:
    """An ARC record enriched with the additional fields that WARC requires."""

    file: str
    record: ArcRecord

    def __post_init__(self):
        self.scheme, content = (
            self.record.url.partition(":")[0].lower(),
            self.record.content,
        )
        self.head, self.payload = (
            split_http(content) if self.scheme in ("http", "https") else (b"", content)
        )
        self.digest, self.date = (
            digest(self.payload),
            f"{self.record.date.isoformat()}Z",
        )
        self.url = quote(self.record.url, safe=punctuation, errors="surrogateescape")

    @cached_property
    def record_id(self) -> str:
        name = f"{self.file} {self.record.offset} {self.url} {self.date} {self.digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def as_warc(self, original: dict | None) -> bytes:
        """Serialize as a WARC record of the appropriate type, or as a revisit of ``original`` if given."""
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if self.record.describes_file:
            headers |= {
                "WARC-Type": "warcinfo",
                "Content-Type": "application/warc-fields",
            }
            origin = (
                f"converted from {quote(self.file)}, ARC version {self.record.version}"
            )
            return serialize_record(
                headers,
                f"format: WARC File Format 1.1\r\ndescription: {origin}\r\n".encode(),
            )
        headers |= {
            "WARC-Target-URI": self.url,
            "WARC-IP-Address": _parse_ip_address(self.record.ip),
            "WARC-Payload-Digest": self.digest,
            "WARC-Truncated": "unspecified" if self.record.truncated else None,
            "Content-Type": (
                "application/http;msgtype=response"
                if self.head
                else _normalize_media_type(self.record.content_type)
            ),
        }
        if original:
            headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
        elif not self.head and self.scheme != "dns":
            headers["WARC-Type"] = "resource"
        return serialize_record(headers, self.head if original else self.record.content)


class _Converter:
    """Runs the two conversion passes over the files assigned to a task."""

    def __init__(self, root: str, min_revisit_bytes: int, sequence_header: str | None):
        self._root = root
        self._min_revisit_bytes = min_revisit_bytes
        self._sequence = sequence_header and re.compile(
            rb"(?im)^%b:[ \t]*(-?\d{1,19})\s" % re.escape(sequence_header).encode()
        )
        self._payloads = ddl_to_arrow_schema(_PAYLOADS_SCHEMA)
        self._report = ddl_to_arrow_schema(_REPORT_SCHEMA)

    def list_payloads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for archive in _rows(batches):
            earliest, counts = {}, Counter()
            for capture in filter(self._may_revisit, _read_captures(archive)):
                header_match = self._sequence and self._sequence.search(capture.head)
                sequence = (
                    max(-_MAX_INT64 - 1, min(int(header_match[1]), _MAX_INT64))
                    if header_match
                    else _MAX_INT64
                )
                sort_key = (sequence, capture.date, capture.record_id, capture.url)
                earliest[capture.digest] = min(
                    sort_key, earliest.get(capture.digest, sort_key)
                )
                counts[capture.digest] += 1
            columns = [
                [archive["file"]] * len(earliest),
                list(earliest),
                list(counts.values()),
                list(earliest.values()),
            ]
            yield pa.record_batch(columns, schema=self._payloads)

    def rewrite(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _rows(batches):
            originals = {
                original["digest"]: original for original in archive["originals"] or ()
            }
            warc_file = f"{archive['file']}.warc.gz"
            counts = Counter()
            first_error = None
            with new_file(f"{self._root}/{warc_file}") as stream:
                for item in _read_captures(archive):
                    if isinstance(item, ArcCorruption):
                        counts["damage"] += 1
                        first_error = (
                            first_error or f"{item.reason} at byte {item.offset}"
                        )
                        continue
                    original = (
                        originals.get(item.digest) if self._may_revisit(item) else None
                    )
                    is_revisit = (
                        original is not None and original["record_id"] != item.record_id
                    )
                    stream.write(item.as_warc(original if is_revisit else None))
                    counts.update(records=1, revisits=int(is_revisit))
            row = (
                archive["file"],
                warc_file,
                counts["records"],
                counts["revisits"],
                counts["damage"],
                first_error,
            )
            yield pa.record_batch([[value] for value in row], schema=self._report)

    def _may_revisit(self, item: _Capture | ArcCorruption) -> bool:
        is_complete_response = (
            isinstance(item, _Capture) and bool(item.head) and not item.record.truncated
        )
        return is_complete_response and len(item.payload) >= self._min_revisit_bytes


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _read_captures(archive: dict) -> Iterator[_Capture | ArcCorruption]:
    with open_archive(archive["path"]) as stream:
        for item in read_arc(stream):
            yield (
                item
                if isinstance(item, ArcCorruption)
                else _Capture(archive["file"], item)
            )


def _parse_ip_address(text: str) -> str | None:
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None


def _normalize_media_type(text: str) -> str:
    return text if re.fullmatch(r"[!-~]+/[ -~]+", text) else "application/octet-stream"
