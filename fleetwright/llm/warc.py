"""Write pages as WARC files, and read WARC files with recovery from corrupt records.

The reader splits each file into byte ranges, one per task. When a record fails validation, it scans
for the next valid record and logs the skipped bytes as a quarantined gap.

Every write task attempt uses unique file names, and Spark commits only the successful attempt's
``manifest`` rows. A lost executor may therefore leave orphan files, which the reader ignores.
Archives must be on a filesystem that PyArrow can access.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright.llm import warc_records
from fleetwright.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    split_text_batches,
    select_text_bytes,
)
from fleetwright.llm.scratch import stage_and_release_shuffle, skew_join
from fleetwright.llm.tables import among, anti_join_keys
from fleetwright.operators.joins import salted_join
from fleetwright.sources.inventory import list_entries
from fleetwright.sources.locations import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"

_ENTRY_COLUMNS = {
    "file": "string",
    "range_start": "bigint",
    "offset": "bigint",
    "length": "bigint",
    "reason": "string",
    "fields": "map<string, string>",
    "payload": "binary",
}

# WARC header fields that are promoted to top-level columns.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


@dataclass(frozen=True)
class WarcReadResult:
    """The parsed records and unreadable byte ranges of a set of WARC files.

    Both DataFrames have ``file``, ``offset`` and ``length`` columns, and together they cover every
    byte. ``records`` adds ``record_type``, ``record_id``, ``url``, ``refers_to``, ``page_id`` and
    the requested content columns. ``gaps`` adds ``reason``.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    file_bytes: int = 1 << 30,
    compress: bool = True,
) -> None:
    """Write one record per row to a new folder, with the UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest
    (``page_id``, ``url``) becomes the response, and the rest, including exact duplicates of that
    row, become revisits. ``captured_at`` is in UTC. The writer rolls to a new file at ``file_bytes``.

    Null ``html`` is treated as empty. A null ``page_id`` sorts lowest and is omitted from the header.
    A null or empty URL is written as ``about:blank``; spaces and control characters in other URLs
    are percent-encoded. Each page is held fully in memory by a single task. Other columns are
    ignored, and empty input produces an empty archive.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()
    crawl_id = uuid.uuid4()
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_text_batches(batches)
        )
        records = (_encode_record(row, crawl_id, warc_date, compress) for row in rows)
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}.warc{'.gz' * compress}"
            size = _write_file(uri, name, chain([first_record], records), file_bytes)
            yield {"file": [name], "size_bytes": [size]}

    captures_df = _build_capture_rows(pages, min_revisit_bytes)
    with stage_and_release_shuffle(
        map_batches(captures_df, write_partition, "file string, size_bytes bigint")
    ) as staged:
        staged.rows.write.parquet(f"{folder}/manifest")


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int = 64 << 20,
    content: Sequence[Column | str] = ("fields", "payload"),
) -> WarcReadResult:
    """Read the files in a folder's manifest, falling back to all ``.warc`` and ``.warc.gz`` files.

    A valid record has a version line, the mandatory fields, its declared length, and a correct gzip
    checksum and digest. The result does not depend on ``range_bytes``. Each gzip member is held fully
    in memory by a single task, so files should use one per record, as the standard recommends.

    ``content`` lists the columns to project from a record's header ``fields`` and ``payload``. They
    are evaluated during the read, so audits and extractions don't stage a second copy of the archive.
    """
    root = Location(spark, folder)
    if (root / "manifest").exists():
        files_df = spark.read.parquet(f"{folder}/manifest")
    else:
        is_archive = ~F.col("is_dir") & F.col("path").rlike(r"\.warc(\.gz)?\z")
        files_df = (
            list_entries(spark, folder)
            .filter(is_archive)
            .withColumnRenamed("path", "file")
        )
    range_starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(range_bytes))
    ranges_df = files_df.filter("size_bytes > 0").select(
        "file", F.explode(range_starts).alias("range_start")
    )
    partitioned_df = ranges_df.repartitionByRange(
        max(ranges_df.count(), 1), "file", "range_start"
    )
    uri = root.uri()
    schema = ", ".join(map(" ".join, _ENTRY_COLUMNS.items()))
    raw_df = map_batches(
        partitioned_df, lambda batches: _read_ranges(batches, uri, range_bytes), schema
    )

    location_cols = ["file", "offset", "length"]
    fields = F.col("fields")
    projected_df = raw_df.select(
        *location_cols,
        "range_start",
        "reason",
        *[fields[field].alias(name) for name, field in _FIELD_COLUMNS.items()],
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        *content,
    )
    entries_df = _drop_nested_entries(stage_and_release_shuffle(projected_df).rows)
    records_df = entries_df.filter(F.isnull("reason")).drop("range_start", "reason")
    return WarcReadResult(
        records_df,
        entries_df.filter(F.isnotnull("reason")).select(*location_cols, "reason"),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the record or, for a revisit, its response.

    It is null for a revisit whose response is missing. Any number of revisits may share a response.
    """
    original = F.struct(*columns).alias("original")
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = records.filter(is_revisit)
    non_revisits_df = records.filter(~is_revisit)
    lookup_df = non_revisits_df.select(F.col("record_id").alias("refers_to"), original)
    resolved_df = salted_join(
        revisits_df, lookup_df.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return non_revisits_df.select("*", original).unionByName(resolved_df)


def _build_capture_rows(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per record. Revisits reference their ``original`` and have an empty ``text``.

    Revisits are built from payload-free rows, and payloads are joined by row key, never by content.
    """
    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    url = F.make_valid_utf8("url").alias("url")
    rows_df = select_text_bytes(html_df, ["page_id", url]).withColumn(
        "size", F.octet_length("text")
    )
    is_large = F.col("size") >= min_revisit_bytes
    capture_key = F.struct("page_id", "url")
    # A cheap second hash serves as part of the row key and guards against crafted SHA-1 collisions.
    # It is null for small payloads, so they match no duplicate and can share a scan with unique ones.
    rows_df = rows_df.withColumn("hash", F.when(is_large, F.xxhash64("text")))
    large_df = rows_df.filter(is_large)
    hash_cols = ["sha1", "hash"]

    staged_hashes = stage_and_release_shuffle(
        large_df.withColumn("sha1", F.unhex(F.sha1("text"))).drop("text")
    )
    duplicate_groups_df = stage_and_release_shuffle(
        staged_hashes.rows.groupBy(*hash_cols, "size")
        .agg(F.max(capture_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    ).rows
    duplicates_df = stage_and_release_shuffle(
        skew_join(
            staged_hashes, duplicate_groups_df.select(*hash_cols, "original"), hash_cols
        )
    ).rows
    originals_df = duplicate_groups_df.select("*", "original.*").select(
        duplicates_df.columns
    )
    row_key = F.struct("hash", "page_id", "url")
    capture_dfs = [
        anti_join_keys(rows_df, row_key, duplicates_df.select(row_key)),
        among(large_df, row_key, originals_df.select(row_key)).distinct(),
        duplicates_df.exceptAll(originals_df).withColumn("text", F.lit(b"")),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), capture_dfs)


def _encode_record(
    row: dict, crawl_id: uuid.UUID, warc_date: str, compress: bool
) -> bytes:
    original = row["original"]
    digest = warc_records.format_sha1_digest(
        row["sha1"] if original else hashlib.sha1(row["text"]).digest()
    )
    # Responses that can be revisited get a content-derived id, so revisits need no lookup.
    content_id = uuid.uuid5(crawl_id, f"{digest} {row['hash']}")
    record_id = uuid.uuid4() if original or row["hash"] is None else content_id
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{content_id.urn}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return warc_records.encode(
        fields, _HTTP_HEADER_TEMPLATE % row["size"] + row["text"], compress
    )


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _write_file(uri: str, name: str, records: Iterable[bytes], file_bytes: int) -> int:
    """Write records to a new file until it reaches ``file_bytes``, and return its size."""
    filesystem, folder = FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{name}", None, SLICE_BYTES) as output:
        for record in records:
            output.write(record)
            if output.tell() >= file_bytes:
                break
        return output.tell()


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str, range_bytes: int
) -> Iterator[Columns]:
    filesystem, folder = FileSystem.from_uri(uri)
    entries, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        name = byte_range["file"]
        start = byte_range["range_start"]
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            for span in warc_records.recover_records(
                file, start, min(start + range_bytes, file.size())
            ):
                metadata = name, start, span.start, span.stop - span.start, span.reason
                contents = [(record.fields, record.payload) for record in span.records]
                entries += [
                    (*metadata, *content) for content in contents or [(None, None)]
                ]
                buffered_bytes += (
                    span.stop
                    - span.start
                    + sum(len(payload) for _, payload in contents)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield dict(zip(_ENTRY_COLUMNS, zip(*entries)))
                    entries, buffered_bytes = [], 0
    if entries:
        yield dict(zip(_ENTRY_COLUMNS, zip(*entries)))


def _drop_nested_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that start inside a record from an earlier range, such as a nested archive."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping_ranges_df = (
        entries.groupBy("file", "range_start")
        .agg(
            F.min("offset").alias("first"),
            F.max(F.col("offset") + F.col("length")).alias("end"),
        )
        .withColumn("covered", F.max("end").over(preceding_window))
        .filter("first < covered")
    )
    overlaps_df = stage_and_release_shuffle(
        overlapping_ranges_df.select("file", "range_start", "covered")
    ).rows
    same_range = [
        entries[name] == overlaps_df[name] for name in ("file", "range_start")
    ]
    return entries.join(
        overlaps_df,
        [*same_range, entries["offset"] < overlaps_df["covered"]],
        "left_anti",
    )
