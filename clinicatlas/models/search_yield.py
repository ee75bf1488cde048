"""Predict the probability that searching a city finds hospitals, based on its size and nearby cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.geo import AXES, has_valid_coordinates, unit_vector
from clinicatlas.functions.text import normalized_place_key
from clinicatlas.models.training import (
    ProbabilityModel,
    fit_probability_model,
    split_by_id,
)
from clinicatlas.operators.grid import Grid
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.proximity import SEARCH_MILES
from clinicatlas.sources.scratch import materialize

_FEATURE_EXPRS = (
    "log1p(people)",
    "double(people IS NULL)",
    "ln(areas)",
    "log1p(people_around)",
    "ln(cities_around)",
    "double(cities_around IS NULL)",
)
# Number of score bins used to compute AUC. Scores in the same bin count as ties.
_SCORE_STEPS = 100_000


def build_place_examples(centres: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build one example per gazetteer city, keyed by its lowest ``centre_id``, with ``found``, ``split`` and ``evidence``."""
    geocoded_centre_id = F.when(
        has_valid_coordinates("latitude", "longitude"), F.col("centre_id")
    )
    cities = materialize(
        centres.groupBy(normalized_place_key().alias("place")).agg(
            F.min("centre_id").alias("centre_id"),
            F.count("*").alias("areas"),
            F.expr("sum(population) FILTER (WHERE population >= 0) AS people"),
            F.min_by("latitude", geocoded_centre_id).alias("lat"),
            F.min_by("longitude", geocoded_centre_id).alias("lng"),
        )
    )
    outcomes_by_place = attempts.filter("outcome IN ('yes', 'no')").groupBy(
        normalized_place_key().alias("place")
    )
    return (
        cities.join(
            outcomes_by_place.agg(F.expr("bool_or(outcome = 'yes') AS found")),
            "place",
            "left",
        )
        .join(_aggregate_nearby_cities(cities), "centre_id", "left")
        .select(
            "centre_id",
            "found",
            split_by_id("centre_id", "found IS NULL", test_every=3).alias("split"),
            F.array(
                *(F.expr(f"nvl({feature_expr}, 0D)") for feature_expr in _FEATURE_EXPRS)
            ).alias("evidence"),
        )
    )


def _aggregate_nearby_cities(cities: DataFrame) -> DataFrame:
    """Sum the city count and population of the grid cells that overlap each city's search radius."""
    grid = Grid.for_radius(SEARCH_MILES)
    geocoded = (
        cities.filter("lat IS NOT NULL")
        .withColumns(unit_vector())
        .select("centre_id", "people", *AXES)
    )
    cell_totals = geocoded.groupBy(grid.cell().alias("cell")).agg(
        F.count("*").alias("cities"), F.sum("people").alias("people")
    )
    nearby_cells = geocoded.select(
        "centre_id", F.explode(grid.cells_near(SEARCH_MILES)).alias("cell")
    )
    return (
        join_lookup(nearby_cells, cell_totals, ["cell"], "inner")
        .groupBy("centre_id")
        .agg(
            F.sum("cities").alias("cities_around"),
            F.sum("people").alias("people_around"),
        )
    )


def fit(examples: DataFrame) -> ProbabilityModel:
    """Fit the model on the train split from ``build_place_examples``. Apply it with ``training.with_score``."""
    return fit_probability_model(examples, "found", len(_FEATURE_EXPRS))


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC ``auc`` on the test split, counting ties as half."""
    score_bins = (
        scored.filter("split = 'test'")
        .groupBy(F.floor(F.col("score") * _SCORE_STEPS).alias("step"), "split")
        .agg(F.count_if("found").alias("hits"), F.expr("count_if(NOT found) AS misses"))
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy("split").orderBy("step")
    )
    return score_bins.withColumn("misses_so_far", cumulative_negatives).selectExpr(
        "nvl(sum(hits + misses), 0) AS test_places",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS auc",
    )
