"""Incremental exact deduplication against a persistent digest index, using only native Spark expressions."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.llm.frames import (
    ASCII_WHITESPACE,
    document_key,
    select_documents_by_key,
)
from clinicatlas.operators.joins import join_lookup, get_shuffle_partitions
from clinicatlas.sources import files
from clinicatlas.sources.scratch import materialize

_BUCKET_LAYOUT_PREFIX = "buckets-"


def normalised_sha256(text: Column | str = "text") -> Column:
    """Return the SHA-256 hex digest after collapsing whitespace runs to one space. Null is treated as empty."""
    # Skip single spaces, which make up most whitespace and need no replacement.
    whitespace_pattern = rf"[{ASCII_WHITESPACE}](?:[{ASCII_WHITESPACE}]+|(?<!\x20))"
    return F.sha2(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " "), 256
    )


class DigestIndex:
    """Maps the ``digest`` of every ingested text to the ``keep_id`` of its canonical row.

    Stored under ``path`` as a Parquet table bucketed and sorted by digest, so joining a batch does not shuffle the
    index. Later sessions can reopen it by path. The number of ``buckets`` is fixed at creation and defaults to the
    session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        existing_buckets = [
            int(name.removeprefix(_BUCKET_LAYOUT_PREFIX))
            for name in files.children(spark, path)
            if name.startswith(_BUCKET_LAYOUT_PREFIX)
        ]
        if existing_buckets and buckets not in (None, *existing_buckets):
            raise ValueError(f"The index at {path} has {existing_buckets[0]} buckets.")
        self.spark = spark
        self.buckets = (
            existing_buckets[0]
            if existing_buckets
            else buckets or get_shuffle_partitions(spark.range(0))
        )
        table_dir = f"{path}/{_BUCKET_LAYOUT_PREFIX}{self.buckets}"
        files.touch(spark, f"{table_dir}/_INDEX")
        self._table = (
            f"digest_index_{hashlib.sha256(table_dir.encode()).hexdigest()[:32]}"
        )
        location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", "left_anti"
        )

    def compact_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path`` with one file per bucket, optionally changing the number of ``buckets``.

        Every batch adds a file to each bucket, so compaction is worthwhile after many batches. The source index is
        unchanged, and an interrupted copy can be resumed by calling this method again.
        """
        compacted = DigestIndex(self.spark, path, buckets or self.buckets)
        compacted.unseen(self.read()).write.insertInto(compacted._table)
        return compacted

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return the deduplication result for each input row.

        Texts are duplicates if their ``normalised_sha256`` matches. The row from the earliest batch is kept, with ties
        broken by the smallest ``doc_id``, nulls last. Output columns are ``doc_id``, ``keep_id`` (the canonical row),
        ``group_size`` (within this batch), ``kept``, ``text_sha256`` and ``document_key``.

        Exactly one of a set of identical rows is kept. The operation is idempotent: rerunning a batch, even after a
        partial failure, adds only missing digests and returns the same results. Null and empty texts are equal, and
        texts are always hashed in full. Other columns are ignored, and an empty batch is a no-op.
        """
        docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        sort_key = F.struct(
            document_key().alias("key"), F.monotonically_increasing_id().alias("row")
        )
        hashed = materialize(
            docs.select(
                F.unhex(normalised_sha256()).alias("digest"), sort_key.alias("place")
            )
        )
        digests = materialize(
            hashed.groupBy("digest").agg(
                F.min("place").alias("first"), F.count("*").alias("group_size")
            )
        )

        new_digests = self.unseen(
            digests.selectExpr("digest", "first.key.doc_id AS keep_id")
        )
        new_digests.write.insertInto(self._table)

        groups = digests.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest"
        )
        return join_lookup(hashed, groups, ["digest"], "inner").selectExpr(
            "place.key.doc_id",
            "keep_id",
            "group_size",
            "place = first AND place.key.doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
            "place.key AS document_key",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return its deduplicated rows with all original columns."""
    return select_documents_by_key(
        docs, index.add(docs).filter("kept").select("document_key")
    )
