"""Write pages as WARC archives, and read archives back even if they are partly corrupt."""

import hashlib
import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import dropwhile, takewhile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinicatlas.llm.batches import batch_rows, iter_rows
from clinicatlas.llm.frames import stage_bulk
from clinicatlas.llm.warc_records import (
    BLANK_LINE,
    MAX_MEMBER_BYTES,
    CorruptRange,
    Record,
    base32,
    encode_record,
    gzip_member,
    recover_records,
)
from clinicatlas.operators.joins import join_lookup, repartition_by_keys
from clinicatlas.operators.sequences import latest_per_key, with_preceding_aggregates
from clinicatlas.sources import files
from clinicatlas.sources.scratch import materialize
from clinicatlas.sources.stored import publish

log = logging.getLogger(__name__)

# Spark loads files up to this size whole. Larger files are streamed by the task.
INLINE_BYTES = 64 * 2**20
# Keep output files well below INLINE_BYTES, so they can be read back from any storage that Spark supports.
FILE_BYTES = 48 * 2**20
# Files above this size are split across tasks. Crawlers usually rotate files at about half this size.
SPLIT_BYTES = 2 * 2**30

_BUNDLE_BYTES = 2 * 2**20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")

# Maps column names to the WARC header fields they are read from.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        **dict.fromkeys(_FIELDS, pa.string()),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# A task reads the items that start in the byte range [``entry``, ``stop``). The next item starts at ``exit``.
_SPLIT_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        **dict.fromkeys(["length", "entry", "stop", "exit"], pa.int64()),
    }
)


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or f"urn:page:{page['page_id']}"
    )


def _record_id(page: dict, sha1: str, date: str, duplicate_index: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], sha1, date, duplicate_index))).urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"], date, page["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['sha1']))}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(fields, _HTTP_HEAD % page["bytes"] + (page["payload"] or b""))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page: a response with its ``payload``, or a revisit with its ``original``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    pages = pages.withColumns(
        {
            "bytes": F.length("payload"),
            "sha1": F.sha1("payload"),
            "content": F.unhex(F.sha2("payload", 256)),
        }
    )

    def with_duplicate_index(df: DataFrame) -> DataFrame:
        """Number duplicate rows so that each gets a unique record id."""
        df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
        return with_preceding_aggregates(
            df, ["content", "page_id", "url"], ["row"], counts={"repeat": F.lit(True)}
        ).drop("row")

    large_pages = pages.where(F.col("bytes") >= min_revisit_bytes)
    responses = latest_per_key(large_pages, ["content"], ["page_id", "url"]).withColumn(
        "repeat", F.lit(0)
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            with_duplicate_index(pages.where(F.col("bytes") < min_revisit_bytes))
        )

    page_metadata = with_duplicate_index(large_pages.drop("payload"))
    page_key = F.struct("page_id", "url")
    originals = page_metadata.groupBy("content").agg(
        F.max(page_key).alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_lookup(
        page_metadata, originals.where("pages > 1").drop("pages"), ["content"], "inner"
    )
    revisits = duplicates.where((page_key != F.col("original")) | (F.col("repeat") > 0))
    return responses.unionByName(revisits, allowMissingColumns=True).drop("content")


def _bundle_records(records: Iterable[bytes], max_bytes: int) -> Iterator[bytearray]:
    """Concatenate records into bundles of at most ``max_bytes``. An oversized record gets its own bundle."""
    bundle = bytearray()
    for record in records:
        if bundle and len(bundle) + len(record) > max_bytes:
            yield bundle
            bundle = bytearray()
        bundle += record
    if bundle:
        yield bundle


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 4,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``output_dir``, which must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the highest id, then URL (nulls lowest), becomes the response, and all others, including
    its exact duplicates, become revisits of it. Whitespace and control characters in a URL are percent-encoded, and a
    missing URL becomes ``urn:page:<id>``. Other columns are ignored, and an empty input writes no records. Each record
    is a separate gzip member, or uncompressed if ``gzip_level`` is None. Pages are never split, so a file can exceed
    ``file_bytes`` if it contains a record above that size or above 2 MiB.

    Files are written by Spark's text writer, so any storage backend works and failed tasks leave no partial output.
    The writer appends a line separator to each value, which is set to the bytes that every record ends with anyway.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix, terminator = (
        (".warc", BLANK_LINE) if gzip_level is None else (".warc.gz", b"\0")
    )
    bundle_bytes = min(file_bytes, _BUNDLE_BYTES)

    def encode_page(page: dict) -> bytes:
        record = _encode_page_record(page, date)
        if gzip_level is None:
            return record
        member = gzip_member(record, gzip_level)
        # A gzip member ends with the high byte of its uncompressed size. From 16 MiB, an empty member supplies the zero.
        return (
            member
            if member.endswith(terminator)
            else member + gzip_member(b"", gzip_level)
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _bundle_records(
            map(encode_page, iter_rows(batches)), bundle_bytes
        ):
            yield pa.record_batch(
                {"value": pa.array([bundle.removesuffix(terminator)], pa.binary())}
            )

    bundles = _plan_records(pages, min_revisit_bytes).mapInArrow(
        encode_partition, "value binary"
    )
    writer = bundles.selectExpr("string(value)").write.option(
        "maxRecordsPerFile", file_bytes // bundle_bytes
    )
    writer.text(output_dir, compression="none", lineSep=terminator.decode())
    for name in files.children(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            files.rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
            )


def _to_entry(item: Record | CorruptRange) -> dict:
    entry = {"start": item.start, "end": item.end}
    if isinstance(item, CorruptRange):
        return entry | {"damage": item.reason}
    entry |= {column: item.fields.get(header) for column, header in _FIELDS.items()}
    if entry["record_type"] == "revisit":
        return entry | {
            "payload_digest": item.fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None
        }
    is_http = item.fields.get("content-type", "").startswith("application/http")
    payload = item.block.partition(BLANK_LINE)[2] if is_http else item.block
    return entry | {
        "payload": payload,
        "payload_digest": base32(hashlib.sha1(payload).digest()),
    }


def _open_archive(file: dict) -> BinaryIO:
    if file.get("content") is not None:
        return io.BytesIO(file["content"])
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file["uri"]))
    return io.BufferedReader(filesystem.open_input_file(path), 2**22)


def _with_exit_offsets(
    splits: DataFrame, max_member_bytes: int, *, guess: bool
) -> DataFrame:
    """Scan each split for its ``exit`` offset. With ``guess``, first advance ``entry`` to the next intact record."""

    def scan_split(split: dict) -> dict:
        length = split["length"]
        with _open_archive(split) as stream:
            items = recover_records(stream, length, max_member_bytes, split["entry"])
            start_offsets = (
                item.start
                for item in dropwhile(
                    lambda item: guess and isinstance(item, CorruptRange), items
                )
            )
            entry_offset = position = next(start_offsets, length)
            while position < split["stop"]:
                position = next(start_offsets, length)
        return split | {"entry": entry_offset, "exit": position}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            map(scan_split, iter_rows(batches)),
            _SPLIT_SCHEMA,
            lambda split: len(split["uri"]),
        )

    return repartition_by_keys(splits, "uri", "stop").mapInArrow(
        scan_partition, from_arrow_schema(_SPLIT_SCHEMA)
    )


def _plan_splits(
    archives: DataFrame, split_bytes: int, max_member_bytes: int
) -> DataFrame:
    """Divide files into input splits, each with the ``entry`` offset at which a sequential reader would enter it.

    That is nearly always the split's first intact record, unless corrupt bytes precede it or it is embedded in another
    record's payload. Each estimate is therefore checked against the previous split's exit offset, and mismatched
    splits are rescanned until all offsets agree.
    """
    byte_ranges = archives.selectExpr(
        "uri", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS entry"
    )
    byte_ranges = byte_ranges.withColumn(
        "stop", F.least("length", F.col("entry") + split_bytes)
    )
    splits = materialize(_with_exit_offsets(byte_ranges, max_member_bytes, guess=True))
    while True:
        with_previous_exit = splits.withColumn(
            "reached",
            F.lag("exit", 1, 0).over(Window.partitionBy("uri").orderBy("stop")),
        )
        misaligned = with_previous_exit.where("entry != reached").selectExpr(
            "uri", "length", "reached AS entry", "stop"
        )
        if misaligned.isEmpty():
            return repartition_by_keys(
                splits.where("entry < stop").drop("exit"), "uri", "stop"
            )
        aligned = with_previous_exit.where("entry = reached").drop("reached")
        splits = materialize(
            aligned.union(_with_exit_offsets(misaligned, max_member_bytes, guess=False))
        )


def scan_archives(
    spark: SparkSession,
    path: str,
    *,
    inline_bytes: int = INLINE_BYTES,
    split_bytes: int = SPLIT_BYTES,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Return one row per intact record or corrupt range in the ``.warc`` and ``.warc.gz`` files under ``path``.

    Each row has its ``file`` and byte range [``start``, ``end``). A corrupt range names the failed check in ``damage``.
    A record has the header fields ``record_type``, ``record_id``, ``refers_to``, ``date``, ``url`` and ``page_id``, its
    ``payload`` without HTTP headers (null for a revisit) and the payload's SHA-1 in base32. The result is empty if
    there are no files or only empty ones. Files above ``inline_bytes`` must be on a filesystem that PyArrow supports.
    Those also above ``split_bytes`` are split across tasks, which takes a second pass and returns the same rows.
    """
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.{warc,warc.gz}",
        # Bypass Hadoop's checksums for local files, which would reject a partly corrupt file entirely.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    archives = spark.read.format("binaryFile").options(**options).load(path)
    archives = archives.selectExpr(
        "_metadata.file_path AS uri",
        "length",
        "0L AS entry",
        "length AS stop",
        "content",
    )
    streamed = archives.where(F.col("length") > inline_bytes).drop("content")
    if not (oversized := streamed.where(F.col("length") > split_bytes)).isEmpty():
        streamed = streamed.where(F.col("length") <= split_bytes).union(
            _plan_splits(oversized, split_bytes, max_member_bytes)
        )
    splits = archives.where(F.col("length") <= inline_bytes).unionByName(
        streamed, allowMissingColumns=True
    )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in iter_rows(batches):
            with _open_archive(split) as stream:
                items = recover_records(
                    stream, split["length"], max_member_bytes, split["entry"]
                )
                for item in takewhile(lambda item: item.start < split["stop"], items):
                    yield {"file": split["uri"], **_to_entry(item)}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_entries(batches),
            _ENTRY_SCHEMA,
            lambda entry: len(entry.get("payload", b"")),
        )

    entries = splits.mapInArrow(scan_partition, from_arrow_schema(_ENTRY_SCHEMA))
    return entries.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def read_archives(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Read the intact records under ``path``, publishing corrupt ranges as a new ``quarantine`` table version."""
    entries = stage_bulk(scan_archives(spark, path))
    corrupt_ranges = publish(
        entries.where("damage IS NOT NULL").select("file", "start", "end", "damage"),
        quarantine,
    )
    corrupt_count, skipped_bytes = corrupt_ranges.selectExpr(
        "count(*)", "sum(end - start)"
    ).first()
    if corrupt_count:
        log.warning(
            "Skipped %d bytes in %d gaps of %s; they are listed in %s.",
            skipped_bytes,
            corrupt_count,
            path,
            quarantine,
        )
    return entries.where("damage IS NULL").drop("damage")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add the struct ``original``, with the ``columns`` of the response that a revisit refers to, or null."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = join_lookup(
        records.drop("original").where(is_revisit), originals, ["refers_to"]
    )
    return revisits.unionByName(
        records.drop("original").where(~is_revisit), allowMissingColumns=True
    )
