"""Encode and validate individual WARC records (ISO 28500), and resynchronize after corrupt data."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
# A gzip member that decompresses to more than this is treated as a decompression bomb and quarantined.
MAX_MEMBER_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION.pattern)
_RECORD_START_BYTES = 10
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, its byte offsets are those of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range containing unrecoverable data, with the reason for its first validation failure."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and content length. Fields set to None are omitted."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**fields, **integrity_fields}.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION.fullmatch(stream.read(_RECORD_START_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate required fields.
        if (
            not colon
            or not line.endswith("\r\n")
            or name in _REQUIRED_FIELDS
            and name in fields
        ):
            raise _CorruptRecordError("bad_header")
        fields[name] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _read_uncompressed_record(
    stream: BinaryIO, size: int
) -> tuple[dict[str, str], bytes]:
    fields = _read_header_fields(stream)
    start = stream.tell()
    length = int(fields["content-length"])
    if start + length + len(BLANK_LINE) > size:
        raise _CorruptRecordError("truncated")
    # Check the terminator first to avoid loading a block with an invalid length into memory.
    stream.seek(start + length)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    stream.seek(start)
    block = stream.read(length)
    stream.seek(start + length + len(BLANK_LINE))

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (
            base32(digest).lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError("bad_digest")
    return fields, block


def _inflate(stream: BinaryIO, max_bytes: int) -> tuple[bytes, str | None]:
    """Decompress as much of a gzip member as possible. Return the content and the failure reason, if any."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            return content.getvalue(), "truncated"
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error:
            return content.getvalue(), "bad_member"
        if content.tell() > max_bytes:
            return content.getvalue(), "oversized_member"
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return content.getvalue(), None


def _find_next_start(
    stream: BinaryIO, position: int, size: int, pattern: re.Pattern
) -> int:
    for start in range(position, size, _READ_BYTES):
        stream.seek(start)
        if match := pattern.search(stream.read(_READ_BYTES + _RECORD_START_BYTES)):
            return start + match.start()
    return size


def _skip_embedded_records(stream: BinaryIO, start: int, end: int, size: int) -> int:
    """Return the resume offset after a record ending at ``end`` that has a valid length but a bad digest.

    Records inside that range are part of its payload and are skipped. The exception is a contiguous run of records that
    reaches or passes ``end``: in that case the outer record was truncated and its length matched by coincidence.
    """
    run_start = position = _find_next_start(stream, start + 1, end, _VERSION)
    while position < end:
        stream.seek(position)
        try:
            _read_uncompressed_record(stream, size)
            position = stream.tell()
        except _CorruptRecordError:
            run_start = position = _find_next_start(stream, position + 1, end, _VERSION)
    return min(run_start, end)


def _recover_uncompressed_record(
    stream: BinaryIO, start: int, size: int, resync_pattern: re.Pattern
) -> Record | CorruptRange:
    stream.seek(start)
    try:
        fields, block = _read_uncompressed_record(stream, size)
    except _CorruptRecordError as error:
        if (reason := str(error)) == "bad_digest":
            return CorruptRange(
                start,
                _skip_embedded_records(stream, start, stream.tell(), size),
                reason,
            )
        return CorruptRange(
            start, _find_next_start(stream, start + 1, size, resync_pattern), reason
        )
    return Record(start, stream.tell(), fields, block)


def _scan_member_content(content: bytes) -> Iterator[Record | CorruptRange]:
    stream, position = io.BytesIO(content), 0
    while position < len(content):
        yield (
            item := _recover_uncompressed_record(
                stream, position, len(content), _VERSION
            )
        )
        position = item.end


def _recover_gzip_member(
    stream: BinaryIO, start: int, size: int, max_bytes: int
) -> tuple[list[Record | CorruptRange], int]:
    """Return a gzip member's recoverable records, plus a corrupt range if data was lost, and the resume offset."""
    stream.seek(start)
    content, reason = _inflate(stream, max_bytes)
    if reason:
        # The member's checksum is unverified, so keep only records that precede any corruption and are followed by a version line.
        end = _find_next_start(stream, start + 1, size, _RECORD_START)
        items = takewhile(
            lambda item: isinstance(item, Record) and _VERSION.match(content, item.end),
            _scan_member_content(content),
        )
    else:
        end, items = stream.tell(), [*_scan_member_content(content)]
        reason = next(
            (item.reason for item in items if isinstance(item, CorruptRange)), None
        )
    records = [
        item._replace(start=start, end=end)
        for item in items
        if isinstance(item, Record)
    ]
    return [*records, CorruptRange(start, end, reason)] if reason else records, end


def _scan_stream(
    stream: BinaryIO, position: int, size: int, max_member_bytes: int
) -> Iterator[Record | CorruptRange]:
    while position < size:
        stream.seek(position)
        if stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            items, position = _recover_gzip_member(
                stream, position, size, max_member_bytes
            )
            yield from items
        else:
            yield (
                item := _recover_uncompressed_record(
                    stream, position, size, _RECORD_START
                )
            )
            position = item.end


def _merge_corrupt_ranges(
    items: Iterable[Record | CorruptRange],
) -> Iterator[Record | CorruptRange]:
    pending_range = None
    for item in items:
        if isinstance(item, CorruptRange):
            pending_range = (
                pending_range._replace(end=item.end) if pending_range else item
            )
            continue
        if pending_range:
            yield pending_range
        pending_range = None
        yield item
    if pending_range:
        yield pending_range


def recover_records(
    stream: BinaryIO,
    size: int,
    max_member_bytes: int = MAX_MEMBER_BYTES,
    start: int = 0,
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or compressed file, from byte offset ``start``.

    After a validation failure, reading resumes at the next gzip member or version line that starts a valid record.
    Multi-record members are scanned the same way; if the member itself is corrupt, the records before the corruption
    are recovered. A member with any data loss is also reported as a corrupt range.
    """
    return _merge_corrupt_ranges(_scan_stream(stream, start, size, max_member_bytes))
