"""Tests for ARC and WARC parsing and conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
import random
import time
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import regexp_extract

from storekeep.llm.arc import ArcRecord, ArcCorruption, read_arc
from storekeep.llm.arc_conversion import convert_archives
from storekeep.llm.warc import serialize_record, parse_warc, read_warc, resolve_revisits
from storekeep.plans.expected import read_expected_sql
from tests.build import make_df, collect_sorted
from tests.compare import assert_matches_sql

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE, SMALL = b"L" * 100, b"s" * 99


def record(version, url, content, date="19961104142103", content_type="text/html"):
    v2_fields = " 200 0123abcd - 209 a.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_archive(version, *records):
    file_header = record(
        version,
        "filedesc://a.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        content_type="text/plain",
    )
    return file_header + b"".join(record(version, *fields) for fields in records)


def parse_archive(data):
    return list(read_arc(io.BytesIO(data)))


def make_archive_dir(tmp_path, files):
    for name, data in files.items():
        (path := tmp_path / "old archives" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(data)
    return str(tmp_path / "old archives")


@pytest.mark.parametrize("version", [1, 2])
def test_declared_lengths_determine_record_boundaries(version):
    embedded_record = b"\n" + record(version, "http://inner.example/", b"x")
    data = make_archive(
        version,
        (
            "http://a.example/x y 1",
            embedded_record,
            "199611041421",
            "text/html; charset=x",
        ),
        ("dns:a.example", b""),
    )
    file_header, page, empty_record = parse_archive(data)
    assert file_header.describes_file and empty_record.content == b""
    assert page == ArcRecord(
        offset=data.index(b"http://a."),
        version=version,
        url="http://a.example/x y 1",
        ip="192.0.2.7",
        date=datetime(1996, 11, 4, 14, 21),
        content_type="text/html; charset=x",
        content=embedded_record,
        truncated=False,
    )


def test_concatenated_archives_can_mix_versions():
    page = ("http://a.example/", b"x")
    assert [
        entry.version
        for entry in parse_archive(make_archive(2, page) + make_archive(1, page))
    ] == [2, 2, 1, 1]


def test_corruption_is_reported_once_and_parsing_continues():
    corrupt_data = b"rubbish\nmore\n" + record(
        1, "http://b.example/", b"no such day", "19961399000000"
    )
    entries = parse_archive(
        make_archive(1) + corrupt_data + record(1, "http://c.example/", b"cut off")[:-4]
    )
    assert [type(entry) for entry in entries] == [
        ArcRecord,
        ArcCorruption,
        ArcRecord,
        ArcCorruption,
    ]
    assert entries[1] == ArcCorruption(len(make_archive(1)), "no header line") and (
        entries[2].content,
        entries[2].truncated,
    ) == (b"cut ", True)
    assert parse_archive(record(1, "http://a.example/", b"x")) == [
        ArcCorruption(0, "no file description")
    ]


def test_rejects_modified_or_truncated_warc_record():
    data = gzip.decompress(
        serialize_record({"WARC-Type": "resource", "Absent": None}, b"content")
    )
    assert data.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block"
    ) and data.endswith(b"\r\n\r\ncontent\r\n\r\n")
    assert [block for _, block in parse_warc(io.BytesIO(data * 2))] == [b"content"] * 2
    for corrupt_data in (data.replace(b"\ncontent", b"\ncontest"), data[:-6]):
        with pytest.raises(ValueError, match="cut off or altered"):
            list(parse_warc(io.BytesIO(corrupt_data)))


def test_conversion_generates_ids_dates_types_digests_and_revisits(
    spark, tmp_path, out_dir
):
    huge_payload = bytes(range(256)) * 20_000
    v1_archive = make_archive(
        1,
        ("http://late.example/é", HTTP_HEADER + LARGE, "20010101000000"),
        ("http://small.example/", HTTP_HEADER + SMALL),
        ("ftp://files.example/a", LARGE, "19970101000000", "no-type"),
        ("dns:a.example", b"a.example. IN A 192.0.2.7", "19970101000000", "text/dns"),
    )
    v2_archive = make_archive(
        2,
        ("http://early.example/", b"HTTP/1.0 200 OK\n\n" + LARGE),
        ("http://small.example/2", HTTP_HEADER + SMALL),
        ("http://huge.example/", HTTP_HEADER + huge_payload),
    )
    source_dir = make_archive_dir(
        tmp_path,
        {
            "a.arc": v1_archive,
            "deeper/a.arc.gz": gzip.compress(v2_archive),
            "notes.txt": b"no archive",
        },
    )
    assert collect_sorted(convert_archives(spark, source_dir, out_dir)) == [
        ("a.arc", "a.arc.warc.gz", 5, 1, 0, None),
        ("deeper/a.arc.gz", "deeper/a.arc.gz.warc.gz", 4, 0, 0, None),
    ]
    rows = read_warc(spark, out_dir).collect()
    assert len({row.record_id for row in rows}) == 9 and all(
        row.record_id.startswith("<urn:uuid:") for row in rows
    )
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, bytes(row.payload)) for url, row in by_url.items()
    } == {
        "http://late.example/%C3%A9": ("revisit", b""),
        "http://early.example/": ("response", LARGE),
        "http://small.example/": ("response", SMALL),
        "http://small.example/2": ("response", SMALL),
        "http://huge.example/": ("response", huge_payload),
        "ftp://files.example/a": ("resource", LARGE),
        "dns:a.example": ("response", b"a.example. IN A 192.0.2.7"),
    }
    revisit = by_url["http://late.example/%C3%A9"]
    assert revisit.refers_to == by_url["http://early.example/"].record_id
    assert (revisit.date, revisit.http_head) == (
        datetime(2001, 1, 1),
        HTTP_HEADER.decode(),
    )
    assert revisit.payload_digest == f"sha256:{sha256(LARGE).hexdigest()}"

    convert_archives(spark, source_dir, f"{out_dir} again")
    assert (
        Path(out_dir, "a.arc.warc.gz").read_bytes()
        == Path(f"{out_dir} again", "a.arc.warc.gz").read_bytes()
    )


def test_deduplicates_payload_across_files_in_sequence_header_order(
    spark, tmp_path, out_dir
):
    def make_page(seq):
        return f"http://a.example/{seq}", b"HTTP/1.0 200 OK\r\nx-seq: %d\r\n\r\n%b" % (
            seq,
            LARGE,
        )

    files = {
        f"{n}.arc": make_archive(1 + n % 2, *map(make_page, [100 - n, 9 + n, 9 + n]))
        for n in range(12)
    }
    convert_archives(
        spark, make_archive_dir(tmp_path, files), out_dir, sequence_header="X-Seq"
    )
    rows = read_warc(spark, out_dir).filter("record_type <> 'warcinfo'").collect()
    (response,) = (row for row in rows if row.record_type == "response")
    assert (
        response.url.endswith("/9")
        and [row.refers_to for row in rows].count(response.record_id) == 35
    )


def test_corrupt_file_does_not_block_other_files(spark, tmp_path, out_dir):
    valid_archive = make_archive(1, ("http://a.example/", HTTP_HEADER + LARGE))
    files = {
        "cut.arc": valid_archive[:-9],
        "cut.arc.gz": gzip.compress(make_archive(1))
        + gzip.compress(valid_archive)[:30],
        "ok.arc": valid_archive,
    }
    report_df = convert_archives(spark, make_archive_dir(tmp_path, files), out_dir)
    assert collect_sorted(report_df, "file", "records", "damaged_places") == [
        ("cut.arc", 2, 1),
        ("cut.arc.gz", 1, 1),
        ("ok.arc", 2, 0),
    ]
    assert collect_sorted(
        read_warc(spark, out_dir).filter("truncated IS NOT NULL"), "file"
    ) == [("cut.arc.warc.gz",)]


def test_directory_without_archives_produces_empty_output(spark, tmp_path, out_dir):
    assert (
        convert_archives(
            spark, make_archive_dir(tmp_path, {"notes.txt": b"x"}), out_dir
        ).collect()
        == []
    )
    assert read_warc(spark, out_dir).collect() == []


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize(
    "junk", [b" 1.1.1.1 19990101 t", b" x", b"1", b" 200 - - 0 f 1234567"]
)
def test_long_malformed_header_line_is_skipped_quickly(version, junk):
    start_time = time.perf_counter()
    malformed_header = b"http://a.example/" + junk * 200_000
    entries = parse_archive(
        make_archive(version)
        + malformed_header
        + b"\n"
        + record(version, "http://b.example/", b"ok")
    )
    assert [type(entry) for entry in entries] == [
        ArcRecord,
        ArcCorruption,
        ArcRecord,
    ] and time.perf_counter() - start_time < 5


def test_converted_pages_match_brute_force_and_reference_sql(spark, tmp_path, out_dir):
    rng = random.Random(3)
    bodies = ["", "s" * 99, "é" * 50, *(f"{n} " * 70 for n in range(9))]
    pages = [
        (page_id, rng.choice(bodies)) for page_id in rng.sample(range(-99, 99), 80)
    ]
    captures = [
        ("http://a.example/", f"HTTP/1.0 200 OK\r\nPage: {n}\r\n\r\n{html}".encode())
        for n, html in pages
    ]
    files = {f"{n}.arc": make_archive(1 + n % 2, *captures[n::5]) for n in range(5)}
    convert_archives(
        spark, make_archive_dir(tmp_path, files), out_dir, sequence_header="Page"
    )
    resolved_df = resolve_revisits(
        read_warc(spark, out_dir),
        regexp_extract("http_head", r"Page: (\S+)", 1).cast("bigint"),
    )

    expected = []
    for page_id, html in sorted(pages):
        payload = html.encode()
        first_id = min(n for n, other_html in pages if other_html == html)
        dedup_fields = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *dedup_fields)
        )
    assert collect_sorted(resolved_df) == expected
    make_df(spark, "page_id bigint, html string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_sql(resolved_df, str(tmp_path), read_expected_sql("page_records"))
