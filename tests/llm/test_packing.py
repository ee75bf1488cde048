import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinicatlas.llm import jobs
from clinicatlas.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_sequences,
    plan_patterns,
)
from clinicatlas.llm.tokens import Encoder, supports_wordwise_encoding
from tests.helpers import make_df, load, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents,
    create_edge_case_documents,
    with_conflicting_columns,
)


def read_tokenizer_definition(filename=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def compute_expected_token_ids(texts, filename=TOKENIZER_FILE):
    encodings = Tokenizer.from_str(read_tokenizer_definition(filename)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(chunks, max_length):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *[" ", "\n"] * 12,
        *"aZ.,'é©1-日\0",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    texts += [f"a {chr(code_point)} b{chr(code_point)}s" for code_point in range(0x300)]
    assert supports_wordwise_encoding(read_tokenizer_definition(name)) == by_word
    encoder = Encoder(read_tokenizer_definition(name), by_word)
    actual = []
    for start in range(0, len(texts), 2000):
        token_ids, offsets = encoder.encode(pa.array(texts).slice(start, 2000))
        actual += [token_ids[a:b].tolist() for a, b in itertools.pairwise(offsets)]
    assert actual == compute_expected_token_ids(texts, name)


def test_subset_sum_minimizes_unused_capacity():
    rng = random.Random(1)
    for _ in range(300):
        length_counts, capacity = {
            rng.randint(1, 40): rng.randint(0, 3) for _ in range(5)
        }, rng.randrange(90)
        reachable_sums = {
            sum(np.multiply(list(length_counts), counts))
            for counts in itertools.product(
                *(range(count + 1) for count in length_counts.values())
            )
        }
        selected = solve_subset_sum(length_counts, capacity)
        assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
            total for total in reachable_sums if total <= capacity
        )


def test_packing_plan_size_is_bounded_for_billions_of_chunks():
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(1, 10**10 // length) for length in range(1, 2049)
    }
    patterns = list(plan_patterns(histogram, 2048))
    planned_counts = Counter()
    for pattern, repeats in patterns:
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == histogram and len(patterns) < 4 * 2048


def test_packing_covers_all_tokens_with_high_utilization(spark, corpus_dir):
    docs = load(corpus_dir, "documents")
    token_ids_by_doc = {
        row["doc_id"]: [*encoded_ids, 1]
        for row, encoded_ids in zip(
            docs, compute_expected_token_ids(row["text"] for row in docs)
        )
    }
    chunks = collect_dicts(jobs.pack_documents(spark, corpus_dir))
    packed_token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_token_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(token_ids[chunk["start"] :][: chunk["length"]], "<u4").tobytes()
        )
        packed_token_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(chunks, 2048)) > 0.995 * 2048


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    packed_df = pack_sequences(
        with_conflicting_columns(
            tokenize_and_chunk(create_edge_case_documents(spark), window=100)
        ),
        100,
    )
    unpacked_chunks = defaultdict(list)
    for sequence in collect_dicts(assemble_sequences(packed_df, 100, pad_id=7)):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        token_count = sequence["tokens"]
        assert token_ids[token_count:] == (
            [] if token_count.bit_count() == 1 else [7] * (100 - token_count)
        )
        for chunk in sequence["pieces"]:
            unpacked_chunks[chunk["doc_id"], chunk["start"]].append(
                token_ids[chunk["offset"] :][: chunk["length"]]
            )
    for (doc_id, *_), expected_ids in zip(
        EDGE_CASE_DOCUMENTS,
        compute_expected_token_ids(row[1] for row in EDGE_CASE_DOCUMENTS),
    ):
        for start in range(0, len(expected_ids) + 1, 100):
            unpacked_chunks[doc_id, start].remove(
                [*expected_ids, 1][start : start + 100]
            )
    assert not any(unpacked_chunks.values())


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(15_000).selectExpr(
        "id", "if(id % 3 = 0, id % 64 + 1, 5) AS length"
    )
    packed_df = pack_sequences(chunks_df, 64)
    assert np.mean(get_sequence_lengths(collect_dicts(packed_df), 64)) > 0.95 * 64
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_sequences(chunks_df.repartition(3), 64)
    )


def test_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="length"):
        pack_sequences(make_df(spark, "length bigint", [(9,)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_packing_manifest(create_documents(spark, [])).isEmpty()
