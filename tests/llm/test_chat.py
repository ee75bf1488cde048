"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clinicatlas.llm.chat import PartVisitor, ChatTemplate, format_conversations
from clinicatlas.llm.chat_audit import audit_text_conversations
from tests.helpers import assert_same_rows, make_df, load, collect_dicts
from tests.llm.corpus import assert_native_plan, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_SCHEMA = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"


def compute_expected_digests(turns):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, rows in groupby(sorted(turns, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256("".join(f"{r}\n{t}\n" for r, t in messages)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return expected


def run_conversation_audit(spark, turns):
    return collect_dicts(
        audit_text_conversations(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns))
        ).drop("formatted_chars")
    )


def test_full_table_round_trips(spark, corpus_dir):
    turns = [tuple(row.values()) for row in load(corpus_dir, "conversations")]
    assert_same_rows(
        run_conversation_audit(spark, turns), compute_expected_digests(turns)
    )


def test_adversarial_text_edge_cases_and_large_conversation_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "é",
        "\N{GRINNING FACE}",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            rng.choice([None, 1, 1, 1, 1, 1, 1, rng.randrange(200)]),
            rng.choice([None, 0, turn_no, turn_no]),
            rng.choice(
                ["user", "assistant", "assistant", "system", None, random_text()]
            ),
            rng.choice([None, random_text(), random_text()]),
        )
        for turn_no in range(7000)
    ]
    turns += [*turns[:50], (500, 0, "assistant", "long </s> " * 100_000)]
    assert_same_rows(
        run_conversation_audit(spark, turns), compute_expected_digests(turns)
    )


def test_attachments_render_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "é</"},
        {"text": "s> "},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "text", "text": "[IMG]"},
        {"type": "document", "uri": "chart.pdf", "pages": 3},
        {"type": "video"},
    ]
    answer = [
        {"type": "text", "text": "A"},
        {"type": "image", "uri": "x.png"},
        None,
        {"type": "text", "text": "cat"},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "tool", None),
    ]
    formatted = format_conversations(
        make_df(
            spark, f"conv_id bigint, turn int, role string, parts {PARTS_SCHEMA}", turns
        )
    )
    assert_native_plan(formatted)
    (row,) = collect_dicts(formatted)
    assert row["text"] == (
        r"<s>[INST]é<\/s> [IMG][AUDIO][\IMG][DOC][DOC][/INST][ANSWER]A[IMG]cat</s>[ROLE]tool[/ROLE][END]"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "A",
        "cat",
    ]
    assert [
        (a["type"], a["uri"], a["tokens"], row["text"][a["start"] :][:4])
        for a in row["attachments"]
    ] == [
        ("image", "cat.png", 6, "[IMG"),
        ("audio", "purr.wav", 51, "[AUD"),
        ("document", "chart.pdf", 768, "[DOC"),
        ("document", None, 256, "[DOC"),
        ("image", "x.png", 1, "[IMG"),
    ]
    assert row["attachment_tokens"] == 1082


def test_turn_with_many_parts_preserves_order_and_offsets(spark):
    num_images = 20_000
    parts = [
        part
        for n in range(num_images)
        for part in ({"text": "<"}, {"text": "s>"}, {"type": "image", "uri": str(n)})
    ]
    turns = make_df(
        spark,
        f"conv_id bigint, turn int, role string, parts {PARTS_SCHEMA}",
        [(1, 0, "assistant", parts)],
    )
    (row,) = collect_dicts(format_conversations(turns))
    assert row["text"] == "<s>[ANSWER]" + r"<\s>[IMG]" * num_images + "</s>"
    assert row["loss_spans"] == [
        {"start": 11 + 9 * n, "end": 15 + 9 * n} for n in range(num_images)
    ]
    assert [(a["uri"], a["start"]) for a in row["attachments"]] == [
        (str(n), 15 + 9 * n) for n in range(num_images)
    ]


def test_custom_visitor_overrides_image_token_count(spark):
    class FixedImageTokenVisitor(PartVisitor):
        def visit_image(self, part):
            return self.attachment("image", part, F.lit(576))

    ddl = "conv_id bigint, turn int, role string, parts array<struct<type:string>>"
    turns = make_df(spark, ddl, [(1, 0, "user", [{"type": "image"}] * 2)])
    assert (
        format_conversations(turns, FixedImageTokenVisitor()).first().attachment_tokens
        == 1152
    )


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin="<<s>")


def test_empty_input_returns_no_rows(spark):
    assert run_conversation_audit(spark, []) == []
