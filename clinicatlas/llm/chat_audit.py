"""Parse formatted conversations and compute digests for reconciliation against the source data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinicatlas.llm.batches import batch_rows, iter_rows
from clinicatlas.llm.chat import ChatTemplate, content_part, format_conversations

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digest_conversation(sections: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for section in sections:
        counts["formatted_chars"] += len(section["text"])
        for role, text in template.read_turns(section["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in section["loss_spans"]:
            text = template.unescape(section["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation, using only the text and loss spans from ``format_conversations``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Partial digests cannot be merged, so all sections of a
    conversation stream through one task, which holds only one batch in memory at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), lambda section: section["conv_id"])
        rows = (
            {"conv_id": conv_id, **_digest_conversation(sections, template)}
            for conv_id, sections in conversations
        )
        return batch_rows(rows, _DIGEST_SCHEMA, lambda row: 0)

    sections = formatted.select("conv_id", "section", "text", "loss_spans").repartition(
        "conv_id"
    )
    return sections.sortWithinPartitions("conv_id", "section").mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def audit_text_conversations(turns: DataFrame) -> DataFrame:
    """Format turns that have a plain ``text`` column instead of ``parts``, and return their round-trip digests."""
    with_parts = turns.withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )
    return digest_conversations(format_conversations(with_parts))
