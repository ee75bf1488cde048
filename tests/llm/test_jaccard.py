import random
import re
from fractions import Fraction

import pytest

from clinicatlas.llm import jobs
from clinicatlas.llm.jaccard import drop_near_duplicates, jaccard_join
from clinicatlas.llm.token_groups import GroupLimits, TokenGroupMatrix
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    create_documents,
    create_edge_case_documents,
    run_duckdb_query,
    generate_words,
)


def brute_force_components(texts, threshold, width):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    ]


def generate_overlapping_texts():
    """Generate near-duplicates of varying similarity, a transitive chain, texts with shared passages, and exact duplicates."""
    rng, texts = random.Random(3), []
    for seed in range(12):
        base_words = generate_words(rng.randrange(3, 90), seed)
        for _ in range(60 if seed == 0 else rng.randrange(1, 9)):
            mutation_rate = rng.choice([0, 0.01, 0.03, 0.08])
            texts.append(
                [
                    f"x{rng.randrange(3)}" if rng.random() < mutation_rate else word
                    for word in base_words
                ]
            )
    chain_words = generate_words(200, 20)
    passages = [generate_words(40, seed) for seed in (21, 22, 23)]
    texts += [chain_words[start : start + 60] for start in range(0, 140, 7)]
    texts += [
        sum(rng.sample(passages, rng.choice([1, 2])), [])
        + generate_words(n % 25, 100 + n)
        for n in range(70)
    ]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


def test_near_duplicates_match_reference_sql(spark, corpus_dir):
    actual = collect_dicts(jobs.near_duplicate_classes(spark, corpus_dir))
    assert_same_rows(actual, run_duckdb_query("near_duplicate_classes", corpus_dir))


@pytest.mark.parametrize(
    ("threshold", "width", "group_size"),
    [(0.75, 5, GroupLimits(4, 300)), (0.4, 2, GroupLimits())],
)
def test_link_counts_and_components_match_brute_force(
    spark, threshold, width, group_size
):
    texts = generate_overlapping_texts()
    result_df = jaccard_join(
        create_documents(spark, texts),
        threshold,
        width,
        group_size=group_size,
        chunk_bytes=2000,
    )
    columns = ("doc_id", "n_shingles", "component_id", "n_links")
    assert sorted(collect_sorted_tuples(result_df, *columns)) == brute_force_components(
        texts, threshold, width
    )


def test_components_match_brute_force_without_link_counting(spark):
    texts = generate_overlapping_texts()
    result_df = jaccard_join(
        create_documents(spark, texts), count_links=False, group_size=GroupLimits(2)
    )
    expected = [row[:3] for row in brute_force_components(texts, 0.75, 5)]
    assert (
        sorted(collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id"))
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = TokenGroupMatrix.links

    def links_spy(matrix, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(matrix, pairs_df)

    monkeypatch.setattr(TokenGroupMatrix, "links", links_spy)
    base_words = generate_words(120, 1)
    texts = [
        " ".join([*base_words[: n % 120], f"own{n}", *base_words[n % 120 + 1 :]])
        for n in range(2000)
    ]
    result_df = jaccard_join(
        create_documents(spark, texts), count_links=False, group_size=GroupLimits(8)
    )
    assert set(collect_sorted_tuples(result_df, "component_id")) == {(0,)}
    assert sum(pair_counts) < 0.15 * 250**2 / 2


def test_similarity_threshold_is_inclusive(spark):
    base_words = generate_words(104, 1)
    other_words = generate_words(104, 2)
    texts = [
        " ".join(text)
        for text in (base_words, base_words[:79], other_words, other_words[:78])
    ]
    assert collect_sorted_tuples(
        jaccard_join(create_documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("chunk_bytes", [2**20, 200])
def test_handles_edge_case_documents(spark, chunk_bytes):
    result_df = jaccard_join(create_edge_case_documents(spark), chunk_bytes=chunk_bytes)
    result_df = result_df.select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept"
    )
    singletons = [
        (1, 0),
        (2, 0),
        (3, 0),
        (8, 1),
        (8, 2),
        (None, 1),
        (9, 1),
        (10, 29_996),
        (11, 1),
    ]
    linked_rows = [
        (4, 1, 4, 2, True),
        (5, 1, 4, 2, False),
        (None, 1, 4, 2, False),
        (7, 2, 6, 2, False),
    ]
    expected = (
        [(doc_id, n_shingles, doc_id, 0, True) for doc_id, n_shingles in singletons]
        + linked_rows
        + [(6, 2, 6, 2, True)] * 2
    )
    assert_same_rows(collect_dicts(result_df), expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = create_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_dicts(deduped_df.select("doc_id")),
        [(n,) for n in (1, 2, 3, 4, 6, 8, 8, None, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents(spark, [])).isEmpty()
