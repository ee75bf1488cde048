"""Jobs for geocoding and geospatial analysis of facilities."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import density, duplicates, geocoding, proximity
from clinicatlas.operators import work_list as work
from clinicatlas.operators.facilities import deduplicate_records
from clinicatlas.operators.proximity import SEARCH_MILES
from clinicatlas.sources.scratch import cached, resolve_output_folder, materialize
from clinicatlas.sources.stored import publish
from clinicatlas.sources.tables import read_table


def _read_centres_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "place_centres"), read_table(
        spark, data_dir, "facility_records"
    )


def facility_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw coordinates and distances; write valid rows to ``points`` and the rest to ``unmapped_records``."""
    folder = resolve_output_folder(spark, output_dir)
    raw_cols = ["latitude", "longitude", "distance"]
    records = deduplicate_records(
        read_table(spark, data_dir, "facility_records").select("record_id", *raw_cols)
    )
    validated = proximity.with_validated_coordinates(records).select(
        "record_id", "verdict", "lat", "lng", "distance_miles", *raw_cols
    )
    with cached(validated):
        points, unmapped = run_concurrently(
            spark,
            lambda: publish(
                validated.filter("verdict = 'ok'").drop(*raw_cols), f"{folder}/points"
            ),
            lambda: publish(
                validated.filter("verdict != 'ok'"), f"{folder}/unmapped_records"
            ),
        )
    return points.unionByName(unmapped.drop(*raw_cols))


def facility_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each facility's city and postal area from its address, and geocode those without valid coordinates."""
    centres, records = _read_centres_and_records(spark, data_dir)
    return geocoding.geocode(records, centres)


def radius_search(
    spark: SparkSession, data_dir: str, miles: float = SEARCH_MILES
) -> DataFrame:
    """Find the facilities within ``miles`` of each postal area, reproducing the directory's search offline."""
    return proximity.find_facilities_within(
        *_read_centres_and_records(spark, data_dir), miles
    )


def nearest_facilities(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find the ``count`` nearest facilities to each postal area, with no distance limit."""
    return proximity.find_nearest_facilities(
        *_read_centres_and_records(spark, data_dir), count
    )


def coverage_by_state(
    spark: SparkSession, data_dir: str, miles: float = SEARCH_MILES
) -> DataFrame:
    """Compute each state's population within ``miles`` of any facility, and of an emergency facility."""
    return proximity.compute_population_coverage(
        *_read_centres_and_records(spark, data_dir), miles
    )


def reported_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distance that the site reports with the one computed from the searched city's centre."""
    centres, records = _read_centres_and_records(spark, data_dir)
    return proximity.check_distances(records, centres)


def doubtful_not_found(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    miles: float = SEARCH_MILES,
) -> DataFrame:
    """Find cities marked ``not found`` despite having nearby facilities, and write them to ``retry_work_list``.

    Searches refused by the site also get that status and would otherwise never be retried.
    """
    work_list = read_table(spark, data_dir, "work_list")
    suspect_rows = materialize(
        proximity.find_suspect_not_found_rows(
            work_list, *_read_centres_and_records(spark, data_dir), miles
        )
    )
    publish(
        work.reset_statuses(work_list, suspect_rows),
        f"{resolve_output_folder(spark, output_dir)}/retry_work_list",
    )
    return suspect_rows


def duplicate_facility_pairs(
    spark: SparkSession, data_dir: str, miles: float = 0.25
) -> DataFrame:
    """Find likely duplicates: pairs of nearby facilities with near-identical names."""
    return duplicates.find_similar_neighbours(
        read_table(spark, data_dir, "facility_records"), miles
    )


def facility_density_clusters(
    spark: SparkSession, data_dir: str, miles: float = 3.0, min_neighbours: int = 5
) -> DataFrame:
    """Cluster facilities by spatial density and identify those outside any cluster."""
    return density.cluster_by_density(
        read_table(spark, data_dir, "facility_records"), miles, min_neighbours
    )
