"""Proximity queries on facilities: radius search, nearest neighbours and population coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.geo import (
    AXES,
    coordinates_in_range,
    haversine_miles,
    has_valid_coordinates,
    parse_decimal,
    unit_vector,
)
from clinicatlas.functions.text import normalized_place_key, strip
from clinicatlas.operators import work_list as work
from clinicatlas.operators.attempts import NOT_FOUND
from clinicatlas.operators.facilities import get_current_records, deduplicate_records
from clinicatlas.operators.grid import STRIP_KEY, Grid, join_within_distance
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.point_tree import LEAF_SIZE, PointTree
from clinicatlas.operators.sequences import top_n_per_key, number_rows
from clinicatlas.schemas import NA_PLACEHOLDER, PLACE_KEY
from clinicatlas.sources.scratch import materialize

# The radius that collectors use to search the directory.
SEARCH_MILES = 20.0


def with_validated_coordinates(records: DataFrame) -> DataFrame:
    """Add a coordinate validation ``verdict``, ``lat`` and ``lng`` (null unless ``ok``), and ``distance_miles``."""
    is_present = [
        ~F.coalesce(strip(column), F.lit("")).isin("", NA_PLACEHOLDER)
        for column in ("latitude", "longitude")
    ]
    verdict = (
        F.when(~(is_present[0] & is_present[1]), "missing")
        .when(F.expr("lat IS NULL OR lng IS NULL"), "not_a_number")
        .when(~coordinates_in_range("lat", "lng"), "out_of_range")
        .when(~has_valid_coordinates("lat", "lng"), "zero")
        .otherwise("ok")
    )
    validated_columns = {
        name: F.expr(f"if(verdict = 'ok', {name}, NULL)") for name in ("lat", "lng")
    }
    return (
        _with_numeric_coordinates(records)
        .withColumn("verdict", verdict)
        .withColumns(
            {
                **validated_columns,
                "distance_miles": parse_decimal("distance", signed=False),
            }
        )
    )


def _with_numeric_coordinates(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"lat": parse_decimal("latitude"), "lng": parse_decimal("longitude")}
    )


def get_geolocated_facilities(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``record_id``, ``lat``, ``lng`` and ``extra_columns`` for current records with valid coordinates."""
    current_records = _with_numeric_coordinates(get_current_records(records))
    return current_records.filter(has_valid_coordinates("lat", "lng")).select(
        "record_id", "lat", "lng", *extra_columns
    )


def get_geolocated_centres(centres: DataFrame) -> DataFrame:
    """Return the postal areas with valid coordinates, renaming those columns to ``lat`` and ``lng``."""
    return centres.withColumnsRenamed({"latitude": "lat", "longitude": "lng"}).filter(
        has_valid_coordinates("lat", "lng")
    )


def _with_city_centre(df: DataFrame, centres: DataFrame) -> DataFrame:
    """Inner join to the gazetteer, adding each place's first geolocated postal area as the struct ``centre``."""
    first_centre_fields = [
        F.min_by(name, "centre_id").alias(name) for name in ("centre_id", "lat", "lng")
    ]
    cities = (
        get_geolocated_centres(centres)
        .groupBy(normalized_place_key().alias("place"))
        .agg(F.struct(*first_centre_fields).alias("centre"))
    )
    return join_lookup(
        df.withColumn("place", normalized_place_key()), cities, ["place"], "inner"
    ).drop("place")


def find_facilities_within(
    centres: DataFrame, records: DataFrame, miles: float = SEARCH_MILES
) -> DataFrame:
    """Return all facilities within ``miles`` of each postal area, ranked nearest first."""
    facilities = materialize(get_geolocated_facilities(records, "name"))
    pairs, is_skewed = join_within_distance(
        get_geolocated_centres(centres).select("centre_id", "lat", "lng"),
        facilities,
        miles,
    )
    # Rank within the join's partitions if possible. A duplicate centre_id may span strips and requires a shuffle.
    can_reuse_partitioning = (
        "strip" in pairs.columns
        and centres.groupBy("centre_id").count().filter("count > 1").isEmpty()
    )
    keys = ["centre_id", *STRIP_KEY] if can_reuse_partitioning else ["centre_id"]
    return number_rows(
        pairs, keys, ["miles", "record_id"], "result_no", is_skewed
    ).drop(*STRIP_KEY)


def find_nearest_facilities(
    centres: DataFrame, records: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest facilities to each postal area at any distance, breaking ties by lowest id."""
    # Among facilities with identical coordinates, only the k lowest ids can appear in the result.
    eligible = top_n_per_key(
        get_geolocated_facilities(records, "name"),
        ["lat", "lng"],
        ["record_id"],
        k,
        "_rank",
    )
    points = (
        materialize(eligible.drop("_rank"))
        .filter("record_id IS NOT NULL")
        .withColumns(unit_vector())
    )
    tree = PointTree(
        points,
        Grid.whole_earth(),
        {"record_id": F.min},
        max(LEAF_SIZE, k),
        keep=("name", "lat", "lng"),
    )
    query_points = get_geolocated_centres(centres).withColumns(unit_vector())
    query_points = query_points.selectExpr(
        "centre_id", "lat AS centre_lat", "lng AS centre_lng", *AXES
    )
    miles = haversine_miles("centre_lat", "centre_lng", "lat", "lng")
    candidates = tree.nearest(query_points, "centre_id", k).withColumn("miles", miles)
    ranked = top_n_per_key(
        candidates, ["centre_id"], ["miles", "record_id"], k, "nearness"
    )
    return ranked.select("centre_id", "nearness", "record_id", "name", "miles")


def aggregate_by_point(facilities: DataFrame, *agg_exprs: str) -> DataFrame:
    """Group ``facilities`` by coordinates, with the lowest record id as ``spot`` and the count as ``members``."""
    points = facilities.groupBy("lat", "lng").agg(
        F.min("record_id").alias("spot"),
        F.count("*").alias("members"),
        *map(F.expr, agg_exprs),
    )
    return points.withColumns(unit_vector())


def compute_population_coverage(
    centres: DataFrame, records: DataFrame, miles: float = SEARCH_MILES
) -> DataFrame:
    """Compute each state's population within ``miles`` of any facility, and of an emergency facility."""
    points = materialize(
        aggregate_by_point(
            get_geolocated_facilities(records, "practice"),
            "bool_or(practice <=> 'emergency') AS emergency",
        )
    )
    areas = get_geolocated_centres(centres).fillna({"population": 0})
    query_points = areas.withColumns(unit_vector()).select("centre_id", *AXES)
    matches = PointTree(
        points, Grid.for_radius(miles), {"emergency": F.bool_or}
    ).within(query_points, miles)
    covered_areas = matches.groupBy("centre_id").agg(
        F.bool_or("emergency").alias("emergency")
    )
    return (
        areas.join(covered_areas, "centre_id", "left")
        .groupBy("country", "state")
        .agg(
            F.count("*").alias("centres"),
            F.count("emergency").alias("covered_centres"),
            F.sum("population").alias("population"),
            F.expr(
                "sum(if(emergency IS NOT NULL, population, 0)) AS covered_population"
            ),
            F.expr("sum(if(emergency, population, 0)) AS emergency_population"),
        )
        .withColumn("covered_share", F.try_divide("covered_population", "population"))
    )


def check_distances(
    records: DataFrame, centres: DataFrame, tolerance_miles: float = 0.5
) -> DataFrame:
    """Compare each record's reported distance with the distance computed from the searched city's centre."""
    parsed_records = _with_numeric_coordinates(records).withColumn(
        "reported_miles", parse_decimal("distance", signed=False)
    )
    valid_records = deduplicate_records(parsed_records).filter(
        has_valid_coordinates("lat", "lng") & F.isnotnull("reported_miles")
    )
    computed_miles = haversine_miles("centre.lat", "centre.lng", "lat", "lng").alias(
        "computed_miles"
    )
    return (
        _with_city_centre(valid_records, centres)
        .select("record_id", "centre.centre_id", "reported_miles", computed_miles)
        .withColumn(
            "mismatch",
            F.abs(F.col("reported_miles") - F.col("computed_miles")) > tolerance_miles,
        )
        .withColumn("outside_radius", F.col("reported_miles") > SEARCH_MILES)
    )


def find_suspect_not_found_rows(
    work_list: DataFrame,
    centres: DataFrame,
    records: DataFrame,
    miles: float = SEARCH_MILES,
) -> DataFrame:
    """Return the work-list rows marked ``not found`` that have known facilities within ``miles``."""
    not_found_rows = work_list.filter(
        work.is_in_workbook() & (work.normalized_status() == NOT_FOUND)
    )
    geolocated_rows = materialize(
        _with_city_centre(not_found_rows, centres).select(
            "row_id", *PLACE_KEY, "centre.*"
        )
    )
    query_points = (
        geolocated_rows.select("centre_id", "lat", "lng")
        .distinct()
        .withColumns(unit_vector())
    )
    tree = PointTree(
        materialize(aggregate_by_point(get_geolocated_facilities(records))),
        Grid.for_radius(miles),
        {"members": F.sum},
    )
    nearby_counts = (
        tree.within(query_points, miles)
        .groupBy("centre_id")
        .agg(F.sum("members").alias("facilities"))
    )
    nearest = tree.nearest(query_points, "centre_id", 1, miles)
    min_distances = nearest.groupBy("centre_id").agg(
        F.min("miles").alias("nearest_miles")
    )
    return join_lookup(
        geolocated_rows,
        nearby_counts.join(min_distances, "centre_id"),
        ["centre_id"],
        "inner",
    ).drop("lat", "lng")
