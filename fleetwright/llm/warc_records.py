"""Encode, validate and recover WARC records (ISO 28500) at the byte level."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_RECORD_START_BYTES = len(b"WARC/1.1\r\n")

_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_CHUNK_BYTES = 8 << 10
_BUFFER_BYTES = 4 << 20


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without any HTTP headers. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            header_end = re.search(rb"\r?\n\r?\n", self.block)
            return self.block[header_end.end() :] if header_end else b""
        return self.block


@dataclass(frozen=True)
class FileSegment:
    """A byte range holding either valid ``records`` or corrupt data with a failure ``reason``."""

    start: int
    stop: int
    records: tuple[Record, ...] = ()
    reason: str | None = None


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def encode(fields: Mapping[str, object], block: bytes, compress: bool = True) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    headers = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def recover_records(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[FileSegment]:
    """Yield the valid segments that start in a byte range, and any corrupt segment after each.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. A range that starts mid-file locates its first record the same way.
    """
    reader = _BufferedReader(file)
    segment = (
        _find_next_valid_segment(reader, start, stop) if start else FileSegment(0, 0)
    )
    while segment.start < stop:
        if segment.records:
            yield segment
        if (offset := segment.stop) == reader.size:
            return
        try:
            segment = _read_segment(reader, offset)
        except CorruptRecordError as error:
            segment = _find_next_valid_segment(reader, offset + 1, reader.size)
            yield FileSegment(offset, segment.start, reason=str(error))


class _BufferedReader:
    """A file reader with a large read-ahead buffer, suited to mostly sequential access."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._held = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if (
            not self._start
            <= offset
            <= offset + length
            <= self._start + len(self._held)
        ):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._held = offset, self._file.read_at(read_size, offset)
        return self._held[offset - self._start : offset - self._start + length]

    def find(self, pattern: re.Pattern[bytes], start: int, stop: int) -> int:
        """Return the offset of a short pattern's first match in the range, or ``stop`` if none."""
        for offset in range(start, stop, _CHUNK_BYTES):
            if match := pattern.search(
                self.read(offset, _CHUNK_BYTES + _RECORD_START_BYTES)
            ):
                return min(offset + match.start(), stop)
        return stop


def _find_next_valid_segment(
    reader: _BufferedReader, offset: int, stop: int
) -> FileSegment:
    """Return the first valid segment that starts in the range, or an empty one at ``stop``."""
    while (offset := reader.find(_RECORD_START_PATTERN, offset, stop)) < stop:
        try:
            return _read_segment(reader, offset)
        except CorruptRecordError:
            offset += 1
    return FileSegment(stop, stop)


def _read_segment(reader: _BufferedReader, start: int) -> FileSegment:
    if reader.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record, stop = _read_record(reader, start)
        return FileSegment(start, stop, (record,))
    content, stop = _decompress_gzip_member(reader, start)
    member_reader = _BufferedReader(pa.BufferReader(content))
    offset = 0
    records = []
    while offset < member_reader.size or not records:
        record, offset = _read_record(member_reader, offset)
        records.append(record)
    return FileSegment(start, stop, tuple(records))


def _decompress_gzip_member(reader: _BufferedReader, offset: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verify its checksum, and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while not decompressor.eof:
        if not (compressed := reader.read(offset, _CHUNK_BYTES)):
            raise CorruptRecordError("truncated member")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        offset += len(compressed)
    return b"".join(chunks), offset - len(decompressor.unused_data)


def _read_record(reader: _BufferedReader, start: int) -> tuple[Record, int]:
    if not _VERSION_LINE.match(reader.read(start, _RECORD_START_BYTES)):
        raise CorruptRecordError("no version line")
    header_start = start + _RECORD_START_BYTES
    header_stop = reader.find(re.compile(_RECORD_TERMINATOR), header_start, reader.size)
    if header_stop == reader.size:
        raise CorruptRecordError("truncated header")
    fields = _parse_fields(reader.read(header_start, header_stop - header_start))
    block_start = header_stop + len(_RECORD_TERMINATOR)
    length = int(fields["content-length"])
    # Check the terminator first so that a corrupt length cannot make a task read gigabytes.
    if reader.read(block_start + length, len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise CorruptRecordError("wrong length")
    record = Record(fields, reader.read(block_start, length))
    if not _digest_matches(fields.get("warc-block-digest"), record.block):
        raise CorruptRecordError("wrong block digest")
    # Crawlers differ on what the payload digest covers, so only use it if there is no block digest.
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and "warc-block-digest" not in fields:
        if not _digest_matches(fields.get("warc-payload-digest"), record.payload):
            raise CorruptRecordError("wrong payload digest")
    return record, block_start + length + len(_RECORD_TERMINATOR)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which produces duplicate fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    has_length = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    if not has_length or _REQUIRED_FIELDS - fields.keys():
        raise CorruptRecordError("malformed header")
    return fields


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    """Check a base32 or hex digest against ``data``. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
