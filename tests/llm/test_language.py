"""Tests for language identification. The two languages defined here are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicatlas.llm import jobs
from clinicatlas.llm.batches import TokenizedTexts
from clinicatlas.llm.crf import forward_backward
from clinicatlas.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.helpers import make_df, load, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents,
    create_edge_case_documents,
)

SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu", "an"],
    "zh": ["zhe", "vos", "dri", "ül", "an"],
}


def generate_text(language, word_count, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(language, 20, n)} la {generate_text(language, 9, -n)}",
            language,
            None,
        )
        for language in SYLLABLES
        for n in range(60)
    ]
    return train_language_model(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (0, None, "xx", None), (0, "42", "yy", None)],
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.random((6, 3))
    transitions = rng.random((3, 3))
    tokens = TokenizedTexts(
        None, rng.integers(6, size=12), np.array([0, 0, 1, 6, 8, 8, 12])
    )
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(np.unique(tokens.offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        weights = potentials[tokens.ids[start:stop], paths].prod(1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, stop), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = forward_backward(potentials, tokens, transitions, count_transitions=True)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_by_id = {row["doc_id"]: row for row in load(corpus_dir, "documents")}
    predictions = collect_sorted_tuples(
        jobs.predict_document_languages(spark, corpus_dir)
    )
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(docs_by_id)
    ]
    is_correct = [
        docs_by_id[doc_id]["lang"] == lang_pred
        for doc_id, is_holdout, lang_pred, _ in predictions
        if is_holdout and docs_by_id[doc_id]["lang"] and docs_by_id[doc_id]["text"]
    ]
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row[3] <= 1 for row in predictions)

    relabelled_lang = F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 'other', lang)")
    relabelled_df = jobs.read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "lang", relabelled_lang
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_predictions = collect_sorted_tuples(
        jobs.predict_document_languages(spark, str(tmp_path))
    )
    assert [row[:3] for row in rerun_predictions] == [row[:3] for row in predictions]
    assert [row[3] for row in rerun_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-5
    )


def test_labels_code_switched_spans_and_disambiguates_shared_words_by_context(
    spark, model
):
    ka = generate_text("ka", 15, 100)
    zh = generate_text("zh", 5, 101)
    (row,) = collect_dicts(
        identify_languages(
            create_documents(spark, [f"{ka} la {ka} {zh.upper()} la 123 {zh}."]), model
        )
    )
    assert model.languages == ["ka", "zh"]
    assert [tuple(span.values()) for span in row["lang_spans"]] == [
        ("ka", 0, 31),
        ("zh", 31, 12),
    ]
    assert (row["lang_pred"], row["score"]) == ("ka", pytest.approx(31 / 42, abs=0.03))


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = collect_dicts(
        identify_languages(
            create_documents(
                spark,
                [f"{generate_text('ka', 9000, 1)} {generate_text('zh', 21_000, 2)}"],
            ),
            model,
        )
    )
    assert (row["lang_pred"], row["score"]) == ("zh", pytest.approx(0.7, abs=0.01))


def test_handles_edge_case_documents(spark, model):
    docs_df = create_edge_case_documents(spark).withColumn("score", F.lit("theirs"))
    predictions_df = identify_languages(docs_df, model)
    assert collect_sorted_tuples(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(1, 0.0), (2, 0.0), (3, 0.0), (9, 0.0)]
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and filtered_df.count() == docs_df.count() - 4
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    untrained_model = train_language_model(create_documents(spark, []))
    assert collect_sorted_tuples(
        identify_languages(create_documents(spark, ["some words"]), untrained_model),
        "lang_pred",
    ) == [("und",)]
    assert identify_languages(create_documents(spark, []), untrained_model).isEmpty()
    assert collect_sorted_tuples(
        filter_by_language_score(
            create_documents(spark, [None, "some words", "42"]), untrained_model
        ),
        "doc_id",
    ) == [(1,)]
