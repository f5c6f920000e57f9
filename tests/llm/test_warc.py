"""Tests for WARC round trips and recovery. All pages are synthetic; corruption is deliberate."""

from __future__ import annotations

import gzip
import random
from datetime import datetime
from hashlib import sha1, sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwright.llm import warc_records
from fleetwright.llm.queries import warc_gaps, warc_round_trip
from fleetwright.llm.tables import SCHEMAS
from fleetwright.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import documents
from tests.support import collect_rows

NOON = datetime(2023, 8, 19, 12)
LARGE, SMALL = "é" * 500, "x" * 999


def pages(spark, rows):
    return documents(spark, rows, SCHEMAS["pages"])


def make_record(
    page_id: int, compress: bool, block: bytes | None = None, **extra_fields: str
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "2023-08-19T12:00:00Z",
        "WARC-Page-ID": page_id,
    }
    block = f"Made-up page {page_id}. ".encode() * 9 if block is None else block
    return warc_records.encode(fields | extra_fields, block, compress)


def salvage_records(data: bytes, range_bytes: int = 1 << 30) -> list[tuple]:
    """Return each segment's byte offsets with its first page ID or its quarantine reason."""
    return [
        (
            segment.start,
            segment.stop,
            segment.reason or int(segment.records[0].fields["warc-page-id"]),
        )
        for offset in range(0, len(data), range_bytes)
        for segment in warc_records.recover_records(
            pa.BufferReader(data), offset, min(offset + range_bytes, len(data))
        )
    ]


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


PLAIN = make_record(2, False)
ZIPPED = make_record(2, True)


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (corrupt_byte(ZIPPED, 40), "corrupt member"),
        (corrupt_byte(ZIPPED, -6), "corrupt member"),
        (corrupt_byte(ZIPPED, 0), "no version line"),
        (gzip.compress(b""), "no version line"),
        (b"\x00" * 20_000 + b"\x1f\x8b\x08 WARC/1.0\r\n", "no version line"),
        (corrupt_byte(PLAIN, -10), "wrong block digest"),
        (
            corrupt_byte(PLAIN, -10).replace(b"Block-Digest", b"Payload-Digest"),
            "wrong payload digest",
        ),
        (PLAIN[:-30], "wrong length"),
        (PLAIN.replace(b"Length: ", b"Length: 99999999"), "wrong length"),
        (PLAIN.replace(b"Length: ", b"Length: -"), "malformed header"),
        (PLAIN.replace(b"WARC-Date", b"WARC-Data"), "malformed header"),
        (PLAIN[:25], "malformed header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("compress", [False, True])
def test_recovers_records_after_corruption_and_reports_gap(damaged, reason, compress):
    parts = [
        make_record(1, compress),
        damaged,
        make_record(3, False),
        make_record(4, compress),
    ]
    end_offsets = list(accumulate(map(len, parts)))
    expected = list(zip([0, *end_offsets], end_offsets, [1, reason, 3, 4]))
    for range_bytes in (97, end_offsets[0], end_offsets[1], 1 << 30):
        assert salvage_records(b"".join(parts), range_bytes) == expected


def test_reports_corruption_at_start_and_end_of_file():
    assert salvage_records(b"junk" + ZIPPED + ZIPPED[:-1]) == [
        (0, 4, "no version line"),
        (4, 4 + len(ZIPPED), 2),
        (4 + len(ZIPPED), 3 + 2 * len(ZIPPED), "truncated member"),
    ]
    assert salvage_records(PLAIN[:40], 7) == [(0, 40, "truncated header")]


@settings(deadline=None)
@given(
    st.booleans(),
    st.lists(st.tuples(st.integers(0, 7), st.integers(1, 150), st.binary())),
)
def test_recovery_covers_every_byte_and_keeps_intact_records(compress, corruptions):
    parts = [make_record(page_id, compress) for page_id in range(8)]
    for page_id, length, junk in corruptions:
        parts[page_id] = parts[page_id][:length] + junk
    segments = salvage_records(b"".join(parts))
    assert [start for start, _, _ in segments] == [0] + [
        stop for _, stop, _ in segments[:-1]
    ]
    assert segments[-1][1] == sum(map(len, parts))
    assert {outcome for _, _, outcome in segments} >= set(range(8)) - {
        page_id for page_id, _, _ in corruptions
    }
    assert salvage_records(b"".join(parts), 211) == segments


def test_parses_records_from_third_party_writers():
    block = b"HTTP/1.0 200 OK\n\nBody\r\n\r\nWARC/1.0\r\n"
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:a>\r\nWARC-Date: 2023\r\n"
        b"Content-Type: Application/HTTP\r\nWARC-Block-Digest: SHA256:%b\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (sha256(block).hexdigest().encode(), len(block), block)
    (member,) = warc_records.recover_records(
        pa.BufferReader(gzip.compress(third_party_record + PLAIN)), 0, 1
    )
    assert [record.fields["warc-record-id"] for record in member.records] == [
        "<urn:a>",
        "<urn:test:2>",
    ]
    assert member.records[0].payload == b"Body\r\n\r\nWARC/1.0\r\n"


@pytest.mark.parametrize("range_bytes", [1_500, 1 << 20])
def test_nested_archive_is_treated_as_payload(spark, tmp_path, range_bytes):
    random_bytes = random.Random(0).randbytes
    inner = b"".join(
        make_record(90 + n, n % 2 == 0, random_bytes(700)) for n in range(6)
    )
    parts = [
        make_record(1, False, inner),
        b"junk",
        make_record(2, True, inner),
        ZIPPED[:50],
    ]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a b.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("not an archive")

    archive = read_warc(spark, str(tmp_path), range_bytes)
    assert collect_rows(archive.records, "page_id", "payload") == [
        (1, inner),
        (2, inner),
    ]
    assert collect_rows(archive.gaps) == [
        ("deep/a b.warc", len(parts[0]), 4, "no version line"),
        ("deep/a b.warc", sum(map(len, parts[:3])), 50, "truncated member"),
    ]


def test_stores_only_requested_content_columns(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_record(1, False, b"abc") + b"junk" + make_record(2, True, b"")
    )
    archive = read_warc(
        spark, str(tmp_path), content=[F.octet_length("payload").alias("size")]
    )
    assert collect_rows(archive.records, "page_id", "size") == [(1, 3), (2, 0)]
    assert collect_rows(archive.gaps, "length", "reason") == [(4, "no version line")]
    stored_df = spark.read.parquet(*archive.records.inputFiles(), mergeSchema=True)
    assert "size" in stored_df.columns and not {"payload", "fields"} & set(
        stored_df.columns
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    long_html = "<p>漢</p>" * 600_000
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        *[(n, "http://a/", LARGE) for n in (None, 1, 3, 3)],
        *[(n, "http://b/ é\r\nX: y", SMALL) for n in (4, 5, 5)],
        (6, None, None),
        (7, "", ""),
        (8, "http://c/", long_html),
        (None, "http://d/WARC/1.1", delimiter_html),
    ]
    output_dir = tmp_path / "crawl"
    write_warc(
        pages(spark, rows), str(output_dir), NOON, file_bytes=600, compress=compress
    )
    (output_dir / "left-by-a-lost-task.warc.gz").write_bytes(ZIPPED)

    archive = read_warc(spark, str(output_dir))
    resolved_df = resolve_revisits(archive.records, "page_id", "payload")
    short_pages_df = resolved_df.filter("page_id IS DISTINCT FROM 8")
    assert collect_rows(
        short_pages_df, "page_id", "url", "record_type", "original"
    ) == [
        (None, "http://a/", "revisit", (3, LARGE.encode())),
        (None, "http://d/WARC/1.1", "response", (None, delimiter_html.encode())),
        (1, "http://a/", "revisit", (3, LARGE.encode())),
        (3, "http://a/", "response", (3, LARGE.encode())),
        (3, "http://a/", "revisit", (3, LARGE.encode())),
        *[
            (n, "http://b/%20é%0D%0AX:%20y", "response", (n, SMALL.encode()))
            for n in (4, 5, 5)
        ],
        *[(n, "about:blank", "response", (n, b"")) for n in (6, 7)],
    ]
    digests_df = archive.records.filter("page_id = 8").selectExpr("sha1(payload)")
    assert collect_rows(digests_df) == [(sha1(long_html.encode()).hexdigest(),)]
    assert archive.records.select("record_id").distinct().count() == len(rows)
    assert archive.gaps.isEmpty()

    orphans_df = resolve_revisits(
        archive.records.filter("record_type = 'revisit'"), "page_id"
    )
    assert collect_rows(orphans_df, "original") == [(None,)] * 3
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(output_dir), NOON)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path), NOON)
    assert read_warc(spark, str(tmp_path)).records.isEmpty()
    assert warc_gaps(spark, str(tmp_path)).isEmpty()


def test_round_trip_query_reports_archive_contents(spark, tmp_path):
    bodies = [LARGE, LARGE, SMALL, None, LARGE + "!"]
    rows = [(n, f"http://site/{n}", bodies[n % 5]) for n in range(-3, 40)]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    last_id_by_html = {html: page_id for page_id, _, html in rows}

    def build_expected_row(page_id: int, _: str, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1_000 and page_id != last_id_by_html[html]
        type_and_original = (
            ("revisit", last_id_by_html[html]) if is_revisit else ("response", None)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_original

    result = warc_round_trip(spark, str(tmp_path), folder=f"{tmp_path}/crawl")
    assert collect_rows(result) == [build_expected_row(*row) for row in rows]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("crawl/*.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(rows)
        and decompressed.count(LARGE.encode()) == 2
    )
