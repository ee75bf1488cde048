import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinicatlas.llm import jobs
from clinicatlas.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    make_df,
    load,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents,
    with_conflicting_columns,
)

# Names of columns that the stages' operators add or return.
RESULT_NAMES = """lang_pred score lang_spans verdict document kept keep_id document_key component_id copy seed weight
target start length ids offset sequence_id carried number""".split()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_on_edge_cases_is_unaffected_by_conflicting_columns(
    spark, tiny_dir, name
):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)
    conflicting_df = with_conflicting_columns(docs_df).withColumns(
        {column: F.lit(column) for column in RESULT_NAMES}
    )
    baseline_df = stage_fn(spark, docs_df, tiny_dir)
    result_df = materialize(stage_fn(spark, conflicting_df, tiny_dir))
    assert_same_rows(
        collect_dicts(result_df.select(baseline_df.columns)), collect_dicts(baseline_df)
    )
    if name != "packing":
        assert result_df.dtypes == conflicting_df.dtypes and set(
            collect_sorted_tuples(result_df, *RESULT_NAMES)
        ) == {tuple(RESULT_NAMES)}


@pytest.mark.parametrize(
    ("name", "rows"), list(zip(dict(corpus_pipeline.STAGES), [0, 1, 1, 3, 3]))
)
def test_stage_handles_duplicate_all_null_rows(spark, tiny_dir, name, rows):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(None, None, None, None)] * 3)
    assert (
        len(collect_dicts(dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir)))
        == rows
    )


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir):
    source_rows = [
        (row["doc_id"] + 100, row["text"], row["lang"], row["source"])
        for row in load(tiny_dir, "documents")
    ]
    _, text, lang, source = max(source_rows, key=lambda row: len(row[1]))
    # Inject one exact duplicate (ignoring whitespace) and one near-duplicate.
    duplicate_rows = [
        (9001, text.replace(" ", "  "), lang, source),
        (9002, f"{text} and a little more", lang, source),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*source_rows, *duplicate_rows, *EDGE_CASE_DOCUMENTS],
        )
    )

    ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage_fn(spark, docs_df, tiny_dir))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")]
        )
    lang_filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = map(
        set, ids_by_stage
    )
    assert {
        row[0] for row in source_rows + duplicate_rows
    } <= lang_filtered_ids and not {1, 2, 3, 9} & lang_filtered_ids
    assert (
        9001 not in exact_deduped_ids
        and 9002 in exact_deduped_ids
        and 9002 not in near_deduped_ids
    )
    assert mixed_ids < near_deduped_ids < exact_deduped_ids < lang_filtered_ids and len(
        ids_by_stage[3]
    ) > len(mixed_ids)

    chunks = collect_dicts(corpus_pipeline.pack_sequences(spark, docs_df, tiny_dir))
    assert sorted(
        str(chunk["doc_id"]) for chunk in chunks if chunk["start"] == 0
    ) == sorted(map(str, ids_by_stage[3]))


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.isEmpty()
        and result_df.dtypes == jobs.pack_documents(spark, str(tmp_path)).dtypes
    )
