"""Tests for model quality on held-out data, test label leakage and model persistence."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from clinicatlas import plans
from clinicatlas.models import matching, practice
from clinicatlas.models.training import ProbabilityModel, load_model
from clinicatlas.sources.scratch import materialize
from clinicatlas.sources.stored import SnapshotTable
from clinicatlas.sources.tables import read_table
from tests.helpers import (
    append_input_files,
    load,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


def read_quality_report(spark, model_dir) -> dict:
    return SnapshotTable(spark, str(model_dir / "quality")).read().first().asDict()


def error_ratio(rows: list[dict], label_col: str) -> float:
    """Return the ratio of the model's test errors to those of always predicting the training majority class."""
    majority_class = Counter(
        row[label_col] for row in rows if row["split"] == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row["split"] == "test"]
    assert len(test_rows) >= 50
    return sum(row["predicted"] != row[label_col] for row in test_rows) / sum(
        majority_class != row[label_col] for row in test_rows
    )


def test_record_match_model(spark, sample_dir, tmp_path):
    labels = {
        row["pair_id"]: row["same_facility"] for row in load(sample_dir, "match_labels")
    }
    scored_df = plans.record_match_model(spark, sample_dir, str(tmp_path))
    assert (
        error_ratio(
            [
                {**row, "label": labels[row["pair_id"]]}
                for row in collect_dicts(scored_df)
            ],
            "label",
        )
        <= 0.5
    )
    metrics = read_quality_report(spark, tmp_path / "record_match")
    assert metrics["precision"] > 0.8 and metrics["recall"] > 0.8

    perturbed_labels_df = read_table(spark, sample_dir, "match_labels").selectExpr(
        "pair_id",
        "record_id_b AS record_id_a",
        "record_id_a AS record_id_b",
        "if(pair_id % 5 = 0, NOT same_facility, same_facility) AS same_facility",
    )
    examples_df = matching.build_pair_examples(
        perturbed_labels_df, read_table(spark, sample_dir, "facility_records")
    )
    saved_model = load_model(
        spark, ProbabilityModel, str(tmp_path / "record_match" / "model")
    )
    for model in (saved_model, matching.fit(examples_df)):
        scores = dict(
            collect_sorted_tuples(
                matching.score_pairs(model, examples_df), "pair_id", "score"
            )
        )
        assert scores == pytest.approx(
            dict(collect_sorted_tuples(scored_df, "pair_id", "score")), abs=1e-9
        )


def test_practice_type_model(spark, sample_dir, tmp_path):
    rows = collect_dicts(plans.practice_type_model(spark, sample_dir, str(tmp_path)))
    assert error_ratio(rows, "practice") <= 0.7
    is_correct = [
        row["predicted"] == row["practice"] for row in rows if row["split"] == "test"
    ]
    assert read_quality_report(spark, tmp_path / "practice_type")[
        "accuracy"
    ] == pytest.approx(sum(is_correct) / len(is_correct))

    saved_model = load_model(
        spark, PipelineModel, str(tmp_path / "practice_type" / "model")
    )
    unseen_df = table(
        spark,
        "facility_records",
        [{"name": "Oak Cat Clinic", "species_treated": ["Cats"]}],
    )
    assert (
        practice.predict(saved_model, practice.build_facility_examples(unseen_df))
        .first()
        .predicted
        == "feline"
    )

    records = load(sample_dir, "facility_records")
    relabelled = [
        {**row, "practice": "other"} if row["record_id"] % 5 == 0 else row
        for row in records
    ]
    rerun_df = plans.practice_type_model(
        spark, append_input_files(tmp_path / "in", facility_records=relabelled)
    )
    assert dict(collect_sorted_tuples(rerun_df, "record_id", "predicted")) == {
        row["record_id"]: row["predicted"] for row in rows
    }


def test_learns_rare_practice_types(spark):
    class_ids = [class_id for class_id in range(200) for _ in range(10)]
    rows = [
        {
            "name": f"Clinic k{class_id}",
            "address": str(n),
            "practice": f"type {class_id}",
        }
        for n, class_id in enumerate(class_ids)
    ]
    examples_df = materialize(
        practice.build_facility_examples(table(spark, "facility_records", rows))
    )
    assert (
        error_ratio(
            collect_dicts(practice.predict(practice.fit(examples_df), examples_df)),
            "practice",
        )
        <= 0.1
    )


def test_too_many_practice_types_raises_instead_of_truncating(spark):
    examples_df = spark.range(3000).selectExpr(
        "string(id) AS practice", "'train' AS split", "array('a') AS clues"
    )
    with pytest.raises(ValueError, match="practice types"):
        practice.fit(examples_df)


def test_held_out_attempts_do_not_leak_into_yield_scores(spark, sample_dir, tmp_path):
    def get_place_key(row: dict) -> tuple:
        return tuple(
            row[column].strip().lower() for column in ("country", "state", "city")
        )

    scored_rows = collect_dicts(plans.search_yield_model(spark, sample_dir))
    centres = load(sample_dir, "place_centres")
    test_labels = {
        row["centre_id"]: row["found"] for row in scored_rows if row["split"] == "test"
    }
    place_keys = {row["centre_id"]: get_place_key(row) for row in centres}
    flipped_outcomes = {
        place_keys[centre_id]: "no" if label else "yes"
        for centre_id, label in test_labels.items()
    }
    attempts = load(sample_dir, "search_attempts")
    attempts = [
        {**row, "outcome": flipped_outcomes.get(get_place_key(row), row["outcome"])}
        for row in attempts
    ]
    rerun_df = plans.search_yield_model(
        spark,
        append_input_files(tmp_path, place_centres=centres, search_attempts=attempts),
    )
    assert dict(
        collect_sorted_tuples(rerun_df.filter("split = 'test'"), "centre_id", "found")
    ) == {centre_id: not label for centre_id, label in test_labels.items()}
    scores = {row["centre_id"]: row["score"] for row in scored_rows}
    assert dict(collect_sorted_tuples(rerun_df, "centre_id", "score")) == pytest.approx(
        scores, abs=2e-6
    )


def test_search_yield_model(spark, sample_dir, tmp_path):
    test_rows = collect_sorted_tuples(
        plans.search_yield_model(spark, sample_dir, str(tmp_path)).filter(
            "split = 'test'"
        ),
        "found",
        "score",
    )
    positive_scores, negative_scores = (
        [score for found, score in test_rows if found == label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert min(len(positive_scores), len(negative_scores)) >= 10 and auc >= 0.65
    assert read_quality_report(spark, tmp_path / "search_yield")[
        "auc"
    ] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    "labelled", [False, True], ids=["no labels", "labels of one kind"]
)
def test_models_preserve_rows_with_missing_or_single_class_labels(
    spark, tmp_path, labelled
):
    data_dir = append_input_files(
        tmp_path,
        facility_records=[
            {"name": "", "practice": "mobile" if labelled else None},
            {"name": "N/A"},
        ],
        match_labels=[
            {"record_id_a": 1, "record_id_b": 2, "same_facility": labelled or None},
            {"record_id_a": 1, "record_id_b": 9},
        ],
        place_centres=[{"latitude": float("nan"), "population": -5}, {"city": ""}],
        search_attempts=[{"outcome": "yes" if labelled else "failed"}],
    )
    scores = collect_sorted_tuples(
        plans.record_match_model(spark, data_dir), "score"
    ) + collect_sorted_tuples(plans.search_yield_model(spark, data_dir), "score")
    assert len(scores) == 3 and all(0.5 <= score < 1 for (score,) in scores)
    expected = ("mobile", 1.0) if labelled else (None, None)
    assert (
        collect_sorted_tuples(
            plans.practice_type_model(spark, data_dir), "predicted", "confidence"
        )
        == [expected] * 2
    )
