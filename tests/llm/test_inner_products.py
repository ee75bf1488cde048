import math

import numpy as np
import pyarrow as pa
import pytest

from clinicatlas.llm import inner_products, jobs
from clinicatlas.llm.inner_products import top_inner_products
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

INTEGER_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, vectors, k, skip_own_id=True):
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    actual = collect_sorted_tuples(jobs.nearest_embeddings(spark, corpus_dir))
    assert sorted(actual) == sorted(run_duckdb_query("nearest_embeddings", corpus_dir))


@pytest.mark.parametrize(
    ("block_components", "max_tiers"), [(500, 4096), (500, 3), (200, 4096)]
)
def test_matches_brute_force_with_many_blocks_ties_and_duplicate_vectors(
    spark, monkeypatch, block_components, max_tiers
):
    monkeypatch.setattr(inner_products, "_MAX_TIERS", max_tiers)
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.choice([1, 1, 5, 40], (900, 1))
    matrix[::3], matrix[10] = [9, 9, -9, 0, 1, 2], 0
    vectors = list(enumerate(matrix.tolist(), -450))
    result_df = top_inner_products(
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors[::5]),
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors),
        5,
        block_components=block_components,
    )
    assert sorted(collect_sorted_tuples(result_df)) == brute_force_top_k(
        vectors[::5], vectors, 5
    )


def test_wave_plan_covers_all_blocks_with_bounded_tier_count(spark):
    blocks_df = spark.range(10**6).selectExpr(
        "int(id) AS block", "double(-id) AS length"
    )
    waves = spark.range(1).select(*inner_products._plan_waves(blocks_df, 10**6)).first()
    tiers = [tier for wave in waves for tier in wave]
    assert len(waves) == 4 and len(tiers) <= inner_products._MAX_TIERS
    assert [tier.first for tier in tiers] + [10**6] == [0] + [
        tier.last + 1 for tier in tiers
    ]


def test_search_terminates_before_scanning_low_norm_vectors(spark, monkeypatch):
    waves = []
    original_visits = inner_products._visits
    monkeypatch.setattr(
        inner_products,
        "_visits",
        lambda *args: waves.append(original_visits(*args)) or waves[-1],
    )
    vectors = [(n, [1000 - n if n < 3 else 1, 1]) for n in range(400)]
    vectors_df = make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors)
    result_df = top_inner_products(
        vectors_df.filter("vec_id >= 398"), vectors_df, 3, block_components=20
    )
    assert sorted(collect_sorted_tuples(result_df)) == brute_force_top_k(
        vectors[398:], vectors, 3
    )
    assert [wave.count() for wave in waves] == [2, 0]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [0.5, -2.0]), (2, [1.5]), (3, []), (4, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
        (2, [7.0]),
        valid_rows[0],
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
        )
    )
    assert sorted(
        collect_sorted_tuples(
            top_inner_products(vectors_df, vectors_df, 9, skip_own_id=False)
        )
    ) == brute_force_top_k(valid_rows, valid_rows, 9, False)


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_on_overflow(
    spark,
):
    vectors_df = make_df(
        spark,
        INTEGER_EMBEDDINGS_SCHEMA,
        [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**60, 0])],
    )
    result_df = top_inner_products(
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, [(0, [2**30, 1])]), vectors_df, 3
    )
    assert sorted(collect_sorted_tuples(result_df, "rank", "vec_id", "score")) == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**60 + 2),
        (3, 1, 2**60 + 1),
    ]


@pytest.mark.parametrize(("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_vectors_return_no_rows(spark, queries, vectors):
    assert top_inner_products(
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, queries),
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors),
        5,
    ).isEmpty()


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(5000, 32)) * 0.8 ** np.arange(32)
    norms = np.linalg.norm(matrix, axis=1)
    table = pa.table(
        {
            "id": np.arange(5000),
            "vector": matrix.tolist(),
            "length": norms,
            "floor": norms - np.inf,
        }
    )
    score_counts = []
    original_scores = inner_products._scores
    monkeypatch.setattr(
        inner_products,
        "_scores",
        lambda left, right: score_counts.append(len(left))
        or original_scores(left, right),
    )
    result = inner_products._VectorBlock(
        table, inner_products._SvdBasis(np.eye(32), 6), 1
    ).search(table.slice(0, 100), False)
    assert (
        result["vec_id"].to_pylist()
        == (matrix[:100] @ matrix.T).argmax(axis=1).tolist()
    )
    assert sum(score_counts) < 0.02 * 100 * 5000
