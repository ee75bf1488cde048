"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

A document is split into chunks only if it exceeds the context window. The packing plan is built from a histogram of
chunk lengths, whose size is bounded by the window regardless of corpus size. The plan is a list of patterns with repeat
counts, where each pattern is a multiset of lengths that fills a sequence as fully as possible. Chunks are then assigned
to sequences by their rank among chunks of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.llm.batches import lengths_to_offsets, slice_by_bytes, to_binary
from clinicatlas.llm.frames import row_hash, stage_bulk, sanitize_text, row_struct
from clinicatlas.llm.tokens import Encoder, supports_wordwise_encoding
from clinicatlas.operators.sequences import with_preceding_aggregates

WINDOW = 2048
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
_TEXT_BYTES_PER_BATCH = 4 * 2**20

_CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "uses", "repeats", "first_sequence", "at"], pa.int64()
    )
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = WINDOW,
    eos_id: int = EOS_TOKEN_ID,
    passthrough_columns: Sequence[str] = ("doc_id",),
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_id``, and split into ``window``-sized chunks plus a remainder.

    Each chunk has the ``passthrough_columns``, its ``start`` offset within the document's ``doc_tokens`` tokens, its
    ``length``, and its token ``ids`` as little-endian uint32. A null or empty text yields only the EOS token. Every row
    is treated as a document, including duplicates. The tokenizer file is read in the calling process, by default from
    the ``TOKENIZER_DIR`` folder. Special token strings in a text are encoded as special tokens unless
    ``specials_as_text`` is set. Texts are never truncated. Other columns are ignored, and empty input returns no chunks.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    by_word = supports_wordwise_encoding(tokenizer_json)
    texts = docs.select(
        F.struct(*passthrough_columns).alias("carried"), sanitize_text().alias("text")
    )
    schema = StructType([texts.schema["carried"], *StructType.fromDDL(_CHUNK_SCHEMA)])

    def chunk_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // window)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = (
            np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
        ) * window
        lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
        columns = [
            starts,
            lengths,
            doc_tokens[doc_idx],
            to_binary(ids, lengths_to_offsets(lengths)),
        ]
        return pa.record_batch(
            [batch["carried"].take(doc_idx), *columns], names=schema.names
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, by_word, specials_as_text)
            for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield chunk_batch(batch[row_slice], encoder)

    return texts.mapInArrow(chunk_partition, schema).select(
        "carried.*", *schema.names[1:]
    )


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths from ``histogram`` that best fills ``capacity``, preferring longer lengths.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Backtracking through the bitsets from
    the highest sum recovers the count of each length.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in histogram if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(histogram[length], capacity // length)):
            reachable |= reachable << length & mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def plan_patterns(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that together cover all chunks.

    Each pattern starts with the longest remaining chunk (Fleszar and Hindi, 2002), which saves short chunks for the
    end. It repeats until too few chunks of one of its lengths remain, which keeps the number of patterns close to the
    number of distinct lengths.
    """
    remaining = dict(sorted(histogram.items()))
    while remaining:
        longest = max(remaining)
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _runs(histogram: Mapping[int, int], window: int) -> pa.Table:
    """Build a lookup table mapping chunk rank ranges to sequence positions, with one row per pattern and length."""
    runs = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan_patterns(histogram, window):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append(
                dict(
                    zip(
                        _RUN_SCHEMA.names,
                        (
                            length,
                            next_rank[length],
                            count,
                            repeats,
                            next_sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
    return pa.Table.from_pylist(runs, _RUN_SCHEMA)


def pack_sequences(chunks: DataFrame, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """Pack chunks by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks of equal length are assigned in the order of a seeded row hash, so the result is deterministic. Duplicate
    rows each get their own position. Empty input returns no rows. A length that is null, below 1 or above ``window``
    raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    columns = [
        row_hash(chunks, seed).alias("draw"),
        row_struct(chunks, "sequence_id", "offset").alias("row"),
    ]
    staged = stage_bulk(
        chunks.select(
            F.monotonically_increasing_id().alias("piece"), "length", *columns
        )
    )
    histogram = dict(staged.groupBy("length").count().take(window + 1))
    if not histogram.keys() <= set(range(1, window + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {window}.")
    # Each pattern at least halves one length's remaining count, so this table scales with the window, not the corpus.
    runs = F.broadcast(chunks.sparkSession.createDataFrame(_runs(histogram, window)))

    # There are at most ``window`` distinct lengths, so in a large corpus every length is a hot key.
    ranked = with_preceding_aggregates(
        staged.drop("row"),
        ["length"],
        ["draw", "piece"],
        counts={"rank": F.lit(True)},
        hot=True,
    )
    candidates = ranked.join(runs, "length").withColumn(
        "nth", F.expr("rank - first_rank")
    )
    assignments = candidates.filter("nth >= 0 AND nth < uses * repeats").selectExpr(
        "piece",
        "first_sequence + nth % repeats AS sequence_id",
        "at + nth div repeats * length AS offset",
    )
    return (
        staged.select("piece", "row")
        .join(assignments, "piece")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id``.

    Each row has the token count in ``tokens``, chunk metadata in ``pieces`` (offset, doc_id, start, length) and the
    concatenated ``ids``. The ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = f"if(bit_count(tokens) = 1, 0, int({window} - tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return sequences.select(
        "sequence_id",
        "tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.expr(
            f"concat(aggregate(pieces, X'', (done, piece) -> concat(done, piece.ids)), {padding})"
        ).alias("ids"),
    )
