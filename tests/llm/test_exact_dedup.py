import pytest

from clinicatlas.llm import jobs
from clinicatlas.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    assert_native_plan,
    create_documents,
    create_edge_case_documents,
    get_physical_plan,
    run_duckdb_query,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_full_table_matches_reference_sql(spark, corpus_dir):
    result = jobs.exact_duplicates(spark, corpus_dir)
    assert_native_plan(result)
    assert_same_rows(
        collect_dicts(result), run_duckdb_query("exact_duplicates", corpus_dir)
    )


def test_incremental_loads_merge_without_shuffling_stored_index(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    ddl = "doc_id bigint, text string"
    DigestIndex(spark, path, buckets=3).add(make_df(spark, ddl, [(5, "a b"), (6, "c")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path)
    new_docs = make_df(spark, ddl, [(1, "a\n\x0b b"), (8, " c"), (7, "\tc")])
    for _ in range(2):
        assert collect_sorted_tuples(index.add(new_docs), *DEDUP_RESULT_COLUMNS) == [
            (1, 5, 1, False),
            (7, 7, 2, True),
            (8, 7, 2, False),
        ]
        assert collect_sorted_tuples(index.read(), "keep_id") == [(5,), (6,), (7,)]

    plan = get_physical_plan(
        index.unseen(new_docs.selectExpr("binary(text) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_dedup_results(
    spark, tmp_path, buckets
):
    docs = spark.range(90).selectExpr("id AS doc_id", "string(id) AS text")
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for batch_id in range(3):
        index.add(docs.filter(f"doc_id % 3 = {batch_id}"))
    for _ in range(2):
        compacted = index.compact_to(str(tmp_path / "compact"), buckets)
        assert (
            len(compacted.read().inputFiles())
            == (buckets or 2)
            < len(index.read().inputFiles())
        )
    new_docs = docs.selectExpr("doc_id + 100 AS doc_id", "text")
    assert_same_rows(
        collect_dicts(compacted.add(new_docs).select(*DEDUP_RESULT_COLUMNS)),
        [(n + 100, n, 1, False) for n in range(90)],
    )


def test_deduplicates_edge_case_documents(spark, tmp_path):
    docs = create_edge_case_documents(spark)
    index = DigestIndex(spark, str(tmp_path))
    duplicate_rows = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (4, 4, 2, True),
        (None, 4, 2, False),
    ]
    duplicate_rows += [(6, 6, 3, True), (6, 6, 3, False), (7, 6, 3, False)]
    unique_rows = [(n, n, 1, True) for n in (3, 5, 8, 8, None, 9, 10, 11)]
    assert_same_rows(
        collect_dicts(index.add(docs).select(*DEDUP_RESULT_COLUMNS)),
        duplicate_rows + unique_rows,
    )
    deduplicated = drop_exact_duplicates(docs, index)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        collect_dicts(deduplicated.select("doc_id")),
        [row[:1] for row in duplicate_rows + unique_rows if row[3]],
    )


def test_empty_input_leaves_index_empty(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.add(create_documents(spark, [])).isEmpty() and index.read().isEmpty()
