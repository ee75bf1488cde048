"""Derive a facility's city and postal area from its address, since a record only stores the searched city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.text import normalize_text, strip
from clinicatlas.operators.facilities import get_current_records
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.proximity import (
    get_geolocated_centres,
    with_validated_coordinates,
)
from clinicatlas.sources.scratch import materialize

ADDRESS_PARTS = ("street", "city", "state", "postal_code")
# One capture group per address part. The city may contain commas.
_ADDRESS_PATTERN = r"\A([^,]+),([\s\S]+), *([A-Za-z]{2}) +([0-9]{5})\z"


def _ranked_join_keys() -> Column:
    """Return the join keys that match an address to its city's postal areas, ranked from most to least specific."""
    city_cols = [
        normalize_text("city").alias("city"),
        normalize_text("state").alias("state"),
    ]
    postal_code = F.col("postal_code")
    country = F.col("country")
    wildcard = F.lit("")
    ranked_keys = enumerate(
        [
            (postal_code, country),
            (postal_code, wildcard),
            (wildcard, country),
            (wildcard, wildcard),
        ]
    )
    return F.array(
        *(
            F.struct(
                F.lit(rank).alias("no"),
                *city_cols,
                code_key.alias("code"),
                country_key.alias("country"),
            )
            for rank, (code_key, country_key) in ranked_keys
        )
    )


def geocode(records: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each facility's parsed address, its postal area's ``centre_id`` and the best available coordinates.

    The geolocated postal areas in its city are ranked by matching postal code, then matching country, then
    lowest id. ``point_source`` is ``listing`` if the listing has valid coordinates, otherwise ``centre`` if an
    area matched, otherwise ``none``. Areas are reduced to the best one per key before the join, which avoids
    joining every facility in a large city to all of its areas.
    """
    address = strip("address")
    address_cols = [
        F.when(
            address.rlike(_ADDRESS_PATTERN),
            strip(F.regexp_extract(address, _ADDRESS_PATTERN, group)),
        ).alias(name)
        for group, name in enumerate(ADDRESS_PARTS, 1)
    ]
    facilities = materialize(
        with_validated_coordinates(get_current_records(records)).select(
            "record_id", "country", "lat", "lng", *address_cols
        )
    )

    centres_by_key = (
        get_geolocated_centres(centres)
        .withColumn("way", F.explode(_ranked_join_keys()))
        .groupBy("way")
    )
    centre_lookup = centres_by_key.agg(
        F.min(F.struct("centre_id", "lat", "lng")).alias("centre")
    )
    facility_keys = facilities.filter("city IS NOT NULL").select(
        "record_id", F.explode(_ranked_join_keys()).alias("way")
    )
    best_matches = (
        join_lookup(facility_keys, centre_lookup, ["way"], "inner")
        .groupBy("record_id")
        .agg(F.min_by("centre", "way.no").alias("centre"))
    )
    return facilities.join(best_matches, "record_id", "left").selectExpr(
        "record_id",
        *ADDRESS_PARTS,
        "centre.centre_id",
        "nvl(lat, centre.lat) AS lat",
        "nvl(lng, centre.lng) AS lng",
        "nvl2(lat, 'listing', nvl2(centre, 'centre', 'none')) AS point_source",
    )
