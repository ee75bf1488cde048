"""Convert texts to sets of hashed word shingles, and prune the shingles that no other text shares.

Most shingles occur in only one text. They increase its set size but never contribute to an overlap, so the join needs
only their count. To find them, texts are hash-partitioned into chunks; each chunk pre-aggregates its shingle counts and
shuffles them to buckets, and each bucket returns the totals above one. Even a frequent shingle is therefore shuffled
only once per chunk.

Counts are keyed by a shingle's bucket and 32 more bits of its hash. Colliding shingles share a total, which only
overestimates their frequency; the sets keep all 64 bits.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinicatlas.llm.batches import (
    from_binary,
    lengths_to_offsets,
    split_words,
    to_binary,
)
from clinicatlas.llm.frames import stage_bulk

# Approximate amount of text that a task holds in memory at a time.
CHUNK_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 100
# Odd multipliers, each of which permutes the 64-bit hashes.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_COUNT_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_SET_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "digest": pa.binary(),
        "first_id": pa.int64(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "tokens": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text of fewer than ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad between texts so that a short text still fills one shingle.
    padding = width - 1
    lengths = np.diff(words.offsets)
    shifts = np.arange(len(texts)) * padding
    num_positions = len(words.ids) + padding * len(texts)
    padded = np.zeros(num_positions + padding, np.uint64)
    padded[np.arange(len(words.ids)) + np.repeat(shifts, lengths)] = hashes[words.ids]
    shingles = padded[:num_positions].copy()
    for word_offset in range(1, width):
        shingles ^= shingles >> 29
        shingles *= _HASH_MULTIPLIERS[0]
        shingles += padded[word_offset : word_offset + num_positions]
    sizes = np.maximum(lengths - padding, np.minimum(lengths, 1))
    return [
        _distinct(shingles[start : start + size])
        for start, size in zip(words.offsets[:-1] + shifts, sizes)
    ]


def _count_shared_shingles(counted: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each chunk's keys whose total exceeds one, in the input schema."""
    keys, offsets = from_binary(counted["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, from_binary(counted["counts"], np.uint32)[0])[
        key_indices
    ]
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared, offsets)
    totals = np.minimum(totals[shared], np.iinfo(np.uint32).max).astype(np.uint32)
    columns = [
        counted["chunk"],
        counted["bucket"],
        to_binary(keys[shared], offsets),
        to_binary(totals, offsets),
    ]
    return pa.table(columns, schema=_COUNT_SCHEMA).filter(np.diff(offsets) > 0)


def build_shared_shingle_sets(
    docs: DataFrame,
    digests: DataFrame,
    width: int,
    threshold: Fraction,
    chunk_bytes: int,
) -> DataFrame:
    """Stage one row per distinct text in ``docs``. ``digests`` holds their ``doc_id``, ``digest`` and ``bytes``.

    Each row has a ``text_id``, the text's ``digest``, the ``first_id`` and number of its ``copies``, and the ``size``
    of its shingle set. ``tokens`` are the shingles it may share with other texts, rarest first, and ``signature`` is
    their MinHash signature. Both are null if too few shingles are shared to reach the similarity ``threshold``.
    """
    estimated_bytes = F.sum(F.zeroifnull("bytes").cast("bigint") + _ROW_OVERHEAD_BYTES)
    doc_stats = digests.groupBy("doc_id", "digest").agg(
        estimated_bytes.alias("weight"), F.count("*").alias("rows")
    )
    total_bytes, has_skew = doc_stats.selectExpr(
        "nvl(sum(weight), 0)", f"bool_or(rows > 1 AND weight > {chunk_bytes})"
    ).first()
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    dropped_bits = 32 - int(math.log2(num_chunks))

    def assign_chunk(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col, "digest"), F.lit(num_chunks))

    def shingle_texts(texts: pa.Table, representatives: pa.Table) -> list[np.ndarray]:
        selected_texts = texts["text"].take(
            pc.index_in(representatives["digest"], texts["digest"])
        )
        return shingle_sets(selected_texts.combine_chunks().fill_null(""), width)

    def count_shingles(texts: pa.Table, representatives: pa.Table) -> pa.Table:
        if not len(representatives):
            return _COUNT_SCHEMA.empty_table()
        prefixes, counts = np.unique(
            np.concatenate(shingle_texts(texts, representatives)) >> dropped_bits,
            return_counts=True,
        )
        buckets, lengths = np.unique(prefixes >> 32, return_counts=True)
        packed = [
            to_binary(values.astype(np.uint32), lengths_to_offsets(lengths))
            for values in (prefixes, counts)
        ]
        return pa.table(
            [
                pa.repeat(representatives["chunk"][0], len(buckets)),
                buckets.view(np.int64),
                *packed,
            ],
            schema=_COUNT_SCHEMA,
        )

    def filter_shared_shingles(texts: pa.Table, chunk_metadata: pa.Table) -> pa.Table:
        if not len(chunk_metadata):
            return _SET_SCHEMA.empty_table()
        representatives = chunk_metadata.filter(
            chunk_metadata["digest"].is_valid()
        ).sort_by("digest")
        shared_counts = chunk_metadata.filter(
            chunk_metadata["bucket"].is_valid()
        ).sort_by("bucket")
        keys, offsets = from_binary(shared_counts["keys"], np.uint32)
        shared_prefixes = (
            np.repeat(
                shared_counts["bucket"].to_numpy().astype(np.uint64) << 32,
                np.diff(offsets),
            )
            | keys
        )
        shared_prefixes = np.append(shared_prefixes, np.uint64(2**64 - 1))
        totals = from_binary(shared_counts["counts"], np.uint32)[0]

        rows = representatives.select(
            ["chunk", "digest", "first_id", "copies"]
        ).to_pylist()
        for row_index, (row, shingles) in enumerate(
            zip(rows, shingle_texts(texts, representatives))
        ):
            row |= {"text_id": row["chunk"] << 32 | row_index, "size": len(shingles)}
            prefixes = shingles >> dropped_bits
            positions = shared_prefixes.searchsorted(prefixes)
            is_shared = shared_prefixes[positions] == prefixes
            tokens = shingles[is_shared]
            if (
                len(tokens)
                and len(tokens) * threshold.denominator
                >= len(shingles) * threshold.numerator
            ):
                row["tokens"] = tokens[
                    np.argsort(totals[positions[is_shared]], kind="stable")
                ].tobytes()
                row["signature"] = (
                    (_HASH_MULTIPLIERS[:, None] * tokens).min(axis=1).view(np.int64)
                )
        return pa.Table.from_pylist(rows, _SET_SCHEMA)

    # Both passes reuse one shuffle of the texts. Copies are partitioned by their own ids, so only duplicate rows cause skew.
    texts = docs.select("doc_id", text_digest().alias("digest"), "text")
    texts = texts.dropDuplicates(["doc_id", "digest"]) if has_skew else texts
    texts = texts.select(
        assign_chunk("doc_id").alias("chunk"), "digest", "text"
    ).groupBy("chunk")
    representatives = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    representatives = stage_bulk(
        representatives.withColumn("chunk", assign_chunk("first_id"))
    )
    partial_counts = texts.cogroup(representatives.groupBy("chunk")).applyInArrow(
        count_shingles, from_arrow_schema(_COUNT_SCHEMA)
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _count_shared_shingles, from_arrow_schema(_COUNT_SCHEMA)
    )
    chunk_metadata = representatives.unionByName(
        shared_counts, allowMissingColumns=True
    )
    return stage_bulk(
        texts.cogroup(chunk_metadata.groupBy("chunk")).applyInArrow(
            filter_shared_shingles, from_arrow_schema(_SET_SCHEMA)
        )
    )
