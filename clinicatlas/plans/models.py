"""Jobs that train a model, save it, evaluate it on held-out rows and generate predictions."""

import logging

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.models import matching, practice, regions, search_yield
from clinicatlas.models.training import save_model, with_score
from clinicatlas.operators.facilities import get_current_records
from clinicatlas.operators.proximity import get_geolocated_facilities
from clinicatlas.sources.scratch import resolve_output_folder, materialize
from clinicatlas.sources.stored import publish
from clinicatlas.sources.tables import read_table

logger = logging.getLogger(__name__)


def _save_and_report(
    spark: SparkSession, model: MLWritable, metrics: DataFrame, folder: str
) -> None:
    _, metrics_row = run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{folder}/model"),
        lambda: publish(metrics, f"{folder}/quality").first(),
    )
    logger.info("Quality of %s on held-out rows: %s", folder, metrics_row.asDict())


def record_match_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a record-matching model on labelled pairs, save it under ``record_match`` and score all pairs."""
    pairs = read_table(spark, data_dir, "match_labels")
    records = read_table(spark, data_dir, "facility_records")
    examples = materialize(matching.build_pair_examples(pairs, records))
    model = matching.fit(examples)
    scored = matching.score_pairs(model, examples)
    _save_and_report(
        spark,
        model,
        matching.evaluate(scored),
        f"{resolve_output_folder(spark, output_dir)}/record_match",
    )
    return scored.select("pair_id", "split", "score", "predicted")


def practice_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each facility's practice type to impute missing values; save any fitted model under ``practice_type``."""
    examples = materialize(
        practice.build_facility_examples(
            get_current_records(read_table(spark, data_dir, "facility_records"))
        )
    )
    model = practice.fit(examples)
    predictions = practice.predict(model, examples)
    if model is not None:
        folder = f"{resolve_output_folder(spark, output_dir)}/practice_type"
        _save_and_report(spark, model, practice.quality(predictions), folder)
    return predictions


def search_yield_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which city searches will find hospitals, to prioritize them; save the model under ``search_yield``."""
    centres = read_table(spark, data_dir, "place_centres")
    attempts = read_table(spark, data_dir, "search_attempts")
    examples = materialize(search_yield.build_place_examples(centres, attempts))
    model = search_yield.fit(examples)
    scored = with_score(model, examples)
    _save_and_report(
        spark,
        model,
        search_yield.evaluate_auc(scored),
        f"{resolve_output_folder(spark, output_dir)}/search_yield",
    )
    return scored


def service_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_regions: int = regions.NUM_REGIONS,
) -> DataFrame:
    """Cluster facilities into ``num_regions`` compact regions, and write the centres to ``region_centres``."""
    points = materialize(
        get_geolocated_facilities(read_table(spark, data_dir, "facility_records"))
    )
    centres = publish(
        regions.fit_centres(points, num_regions),
        f"{resolve_output_folder(spark, output_dir)}/region_centres",
    )
    return regions.assign_regions(points, centres).drop("lat", "lng")
