import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from clinicatlas.llm import jobs, warc
from clinicatlas.llm.warc_records import (
    CorruptRange,
    Record,
    encode_record,
    gzip_member,
    recover_records,
)
from clinicatlas.sources.stored import SnapshotTable
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_df,
    load,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_record_with_block(block, number):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return encode_record(headers, block)


def make_record(number, compressed):
    record = make_record_with_block(
        f"payload {number} WARC/1.1\r\n".encode() * 20, number
    )
    return gzip_member(record, 6) if compressed else record


def scan_archive(content, **options):
    return list(recover_records(io.BytesIO(content), len(content), **options))


def test_all_pages_round_trip_through_warc(spark, corpus_dir):
    pages = [
        (row["page_id"], (row["html"] or "").encode())
        for row in load(corpus_dir, "pages")
    ]
    latest_id_by_payload = {payload: page_id for page_id, payload in sorted(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if latest_id_by_payload[payload] == page_id
            else ("revisit", latest_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]
    assert_same_rows(collect_dicts(jobs.warc_round_trip(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    ("gzip_level", "min_revisit_bytes", "responses"), [(1, 0, 4), (None, 5, 9)]
)
def test_edge_case_pages_round_trip_through_valid_warc_files(
    spark, tmp_path, gzip_level, min_revisit_bytes, responses
):
    nested_record = make_record(0, False).decode()
    large_html = "é" * (2**23 + 1)
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x", nested_record),
        (4, "http://a/é", large_html),
    ]
    pages += [(5, "u", "same")] * 3 + [
        (None, "u", "same"),
        (5, "v", "same"),
        (6, "u", nested_record),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages))
    archive_dir = str(tmp_path / "a b")
    warc.write_archives(
        pages_df,
        archive_dir,
        NOON,
        gzip_level=gzip_level,
        min_revisit_bytes=min_revisit_bytes,
    )

    opener, pattern = (
        (open, "*.warc") if gzip_level is None else (gzip.open, "*.warc.gz")
    )
    content = b"".join(
        opener(path, "rb").read() for path in Path(archive_dir).glob(pattern)
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert content.count(b"WARC-Type: response\r\n") == responses

    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, str(tmp_path / "gaps")), "payload"
    )
    result_df = records_df.selectExpr(
        "page_id", "md5(coalesce(payload, original.payload))"
    )
    assert_same_rows(
        collect_dicts(result_df),
        [
            (page_id, hashlib.md5((html or "").encode()).hexdigest())
            for page_id, _, html in pages
        ],
    )
    url_by_record_id = dict(collect_sorted_tuples(records_df, "record_id", "url"))
    assert len(url_by_record_id) == len(pages)
    assert {"urn:page:1", "http://a/%0D%0AWARC-Type:%20x", "http://a/é"} <= set(
        url_by_record_id.values()
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_corruption_is_isolated_to_affected_record(compressed):
    # Simulate corruption in the middle record: a flipped byte, truncation, or garbage bytes.
    first, middle, last = (make_record(number, compressed) for number in range(3))
    garbage = random.Random(0).randbytes(20_000)
    for offset in range(1, len(middle) - 4):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (flipped, middle[:offset], middle[:offset] + garbage):
            results = scan_archive(first + corrupted + last)
            assert [(item.start, item.end) for item in results] == [
                (0, len(first)),
                (len(first), len(first + corrupted)),
                (len(first + corrupted), len(first + corrupted + last)),
            ]
            assert results[2].fields["warc-record-id"] == "<urn:2>"
            assert (
                isinstance(results[1], CorruptRange)
                or corrupted is flipped
                and results[1].block == scan_archive(middle)[0].block
            )


def test_corrupt_ranges_report_failure_reason():
    uncompressed = make_record(1, False)
    compressed = make_record(1, True)
    cases = {
        "no_version_line": b"junk",
        "bad_header": uncompressed.replace(b"WARC-Date", b"Date"),
        "bad_digest": uncompressed.replace(b"payload", b"PAYLOAD"),
        "bad_length": uncompressed.replace(b"payload", b"payloads", 1),
        "truncated": compressed[:-3],
        "bad_member": compressed[:-8] + bytes(8),
    }
    assert {reason: scan_archive(content) for reason, content in cases.items()} == {
        reason: [CorruptRange(0, len(content), reason)]
        for reason, content in cases.items()
    }
    assert scan_archive(compressed, max_member_bytes=10) == [
        CorruptRange(0, len(compressed), "oversized_member")
    ]
    assert [
        type(item)
        for item in scan_archive(
            gzip_member(uncompressed + uncompressed, 1) + uncompressed
        )
    ] == [Record] * 3


def scan_ids_and_errors(content):
    return [
        item.fields["warc-record-id"] if isinstance(item, Record) else item.reason
        for item in scan_archive(content)
    ]


def test_recovers_valid_records_from_gzip_member_with_corrupt_record():
    # Corrupt the middle record before compressing the archive as a single gzip member.
    member = gzip_member(
        make_record(0, False)
        + make_record(1, False).replace(b"payload", b"PAYLOAD")
        + make_record(2, False),
        6,
    )
    assert scan_ids_and_errors(member + make_record(3, True)) == [
        "<urn:0>",
        "<urn:2>",
        "bad_digest",
        "<urn:3>",
    ]
    assert {(item.start, item.end) for item in scan_archive(member)} == {
        (0, len(member))
    }


def test_reads_single_member_archive_up_to_truncation_point():
    blocks = [random.Random(number).randbytes(10_000) for number in range(10)]
    member = gzip_member(b"".join(map(make_record_with_block, blocks, range(10))), 6)
    # Simulate truncation partway through the sixth record.
    truncated = member[: len(member) * 55 // 100]
    assert [item.block for item in scan_archive(truncated)[:-1]] == blocks[:5]
    assert scan_archive(truncated)[-1] == CorruptRange(0, len(truncated), "truncated")
    assert scan_ids_and_errors(truncated + make_record(10, True))[-1] == "<urn:10>"


@pytest.mark.parametrize("compressed", [True, False])
def test_ignores_record_embedded_in_corrupt_payload(compressed):
    # Corrupt the payload bytes that precede the embedded archive.
    outer_record = make_record_with_block(
        b"download: " + make_record(7, compressed), 1
    ).replace(b"download", b"DOWNLOAD")
    assert scan_ids_and_errors(
        make_record(0, False) + outer_record + make_record(2, False)
    ) == ["<urn:0>", "bad_digest", "<urn:2>"]


def test_recovers_records_after_truncation_when_content_length_matches_by_chance():
    trailing_records = make_record(2, False) + make_record(3, False)
    assert scan_ids_and_errors(
        make_record_with_block(bytes(5000), 1)[: -len(trailing_records)]
        + trailing_records
    ) == ["bad_digest", "<urn:2>", "<urn:3>"]


def test_corrupt_ranges_are_logged_and_streamed_scan_matches_inline_scan(
    spark, tmp_path
):
    archive_dir = tmp_path / "100% archives"
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, [(n, "u", f"page {n}") for n in range(20)]),
        str(archive_dir),
        NOON,
    )
    # Corrupt one byte in place, leaving Spark's sidecar checksum file unchanged.
    path = max(archive_dir.glob("*.gz"), key=lambda file: file.stat().st_size)
    content = bytearray(path.read_bytes())
    first_record_end = scan_archive(bytes(content))[0].end
    content[40] ^= 0xFF
    path.write_bytes(content)

    assert (
        warc.read_archives(spark, str(archive_dir), str(tmp_path / "gaps")).count()
        == 19
    )
    assert collect_sorted_tuples(
        SnapshotTable(spark, str(tmp_path / "gaps")).read(), "start", "end"
    ) == [(0, first_record_end)]
    streamed_df = warc.scan_archives(spark, str(archive_dir), inline_bytes=0)
    assert_same_rows(
        collect_dicts(streamed_df),
        collect_dicts(warc.scan_archives(spark, str(archive_dir))),
    )


def test_writer_rolls_over_before_exceeding_max_file_size(spark, tmp_path):
    pages = [(n, "u", random.Random(n).randbytes(150_000).hex()) for n in range(100)]
    archive_dir = tmp_path / "rolled"
    max_file_bytes = 4 * 2**20
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, pages),
        str(archive_dir),
        NOON,
        gzip_level=None,
        file_bytes=max_file_bytes,
    )
    assert (
        max_file_bytes / 2
        < max(path.stat().st_size for path in archive_dir.glob("*.warc"))
        <= max_file_bytes
    )
    result_df = warc.scan_archives(spark, str(archive_dir)).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert_same_rows(collect_dicts(result_df), pages)


def test_splitting_files_across_tasks_preserves_records_and_corrupt_ranges(
    spark, tmp_path
):
    # Simulate corruption. Some split boundaries fall inside corrupt ranges and inside an archive embedded in a payload.
    rng = random.Random(1)
    for filename in ("a.warc", "b.warc.gz"):
        parts = [make_record(number, rng.random() < 0.5) for number in range(30)]
        parts += [
            make_record_with_block(b"".join(parts[:10]), 30),
            gzip_member(make_record(31, False) * 3, 0),
            rng.randbytes(2500),
        ]
        parts += [
            parts[0][:-20],
            make_record(32, False).replace(b"payload", b"PAYLOAD"),
        ]
        rng.shuffle(parts)
        (tmp_path / filename).write_bytes(
            b"junk" + b"".join(parts) + make_record(33, True)[:-9]
        )
    (tmp_path / "small.warc").write_bytes(make_record(34, True))

    unsplit_rows = collect_dicts(warc.scan_archives(spark, str(tmp_path)))
    assert sum(row["damage"] is None for row in unsplit_rows) == 69
    assert_same_rows(
        collect_dicts(
            warc.scan_archives(spark, str(tmp_path), inline_bytes=0, split_bytes=900)
        ),
        unsplit_rows,
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), NOON)
    assert warc.scan_archives(spark, str(tmp_path / "none")).isEmpty()
