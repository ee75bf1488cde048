"""Entity resolution for hospital records: fuzzy name matching of nearby facilities and linkage on shared keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.contacts import normalize_phone
from clinicatlas.functions.geo import haversine_miles, unit_vector
from clinicatlas.functions.text import normalize_text, normalize_alphanumeric
from clinicatlas.operators.components import connected_components, with_component
from clinicatlas.operators.grid import Grid
from clinicatlas.operators.joins import join_lookup, tiled_join
from clinicatlas.operators.proximity import get_geolocated_facilities
from clinicatlas.operators.similar_names import (
    edit_distance_if_similar,
    find_similar_names,
)
from clinicatlas.schemas import FACILITY_KEY, NA_PLACEHOLDER
from clinicatlas.sources.scratch import materialize

# In grid cells with more facilities than this, names are compared only if they share a rare substring.
DENSE_CELL_THRESHOLD = 100


def find_similar_neighbours(
    records: DataFrame, miles: float = 0.25, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Find all facility pairs within ``miles`` whose names are similar after normalizing to letters and digits.

    The facility with the longer name (``host``) is keyed by its own cell; the other (``guest``) is replicated to nearby cells.
    """
    grid = Grid.for_radius(miles)
    facilities = get_geolocated_facilities(records, "name").withColumn(
        "text", normalize_alphanumeric("name")
    )
    facilities = materialize(facilities.withColumn("size", F.length("text"))).filter(
        "size > 0"
    )
    facility_struct = F.struct("size", "record_id", "name", "text", "lat", "lng")
    points = facilities.withColumns(unit_vector())
    indexed = points.select(grid.cell().alias("cell"), facility_struct.alias("host"))
    probes = points.select(
        F.explode(grid.cells_near(miles)).alias("cell"), facility_struct.alias("guest")
    )

    dense_cells = materialize(
        indexed.groupBy("cell").count().filter(f"count > {crowd}").select("cell")
    )
    pairs = indexed.join(dense_cells, "cell", "left_anti").join(probes, "cell")
    pairs = _filter_nearby_matches(
        pairs.withColumn("edits", edit_distance_if_similar("host.text", "guest.text")),
        miles,
    )
    if not dense_cells.isEmpty():
        pairs = pairs.union(
            _filter_nearby_matches(
                _join_on_similar_names(
                    indexed.join(dense_cells, "cell"), probes.join(dense_cells, "cell")
                ),
                miles,
            )
        )
    return pairs


def _join_on_similar_names(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Fuzzy-join facilities by name within each cell, comparing each distinct pair of names only once."""
    name_matches = materialize(
        find_similar_names(
            indexed.select("cell", "host.text"), probes.select("cell", "guest.text")
        )
    )
    indexed = indexed.selectExpr("*", "host.text AS host_text")
    probes = probes.selectExpr("*", "guest.text AS guest_text")
    return tiled_join(
        tiled_join(indexed, name_matches, ["cell", "host_text"]),
        probes,
        ["cell", "guest_text"],
    )


def _filter_nearby_matches(pairs: DataFrame, miles: float) -> DataFrame:
    """Keep similar pairs within ``miles``, dropping mirrored pairs so that ``host`` has the longer name."""
    return (
        pairs.filter(
            "(host.size, host.text, host.record_id) > (guest.size, guest.text, guest.record_id)"
        )
        .withColumn(
            "miles", haversine_miles("host.lat", "host.lng", "guest.lat", "guest.lng")
        )
        .filter((F.col("miles") <= miles) & F.isnotnull("edits"))
        .selectExpr(
            "least(host.record_id, guest.record_id) AS record_id_a",
            "greatest(host.record_id, guest.record_id) AS record_id_b",
            "if(host.record_id < guest.record_id, host.name, guest.name) AS name_a",
            "if(host.record_id < guest.record_id, guest.name, host.name) AS name_b",
            "edits",
            "miles",
        )
    )


def _link_keys() -> Column:
    """Return a record's phone key (null if missing) and listing key (falling back to a key unique to the record)."""

    def build_key(kind: str, first: Column, second: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), first.alias("first"), second.alias("second")
        )

    name, address = (F.col(field) for field in FACILITY_KEY)
    missing_values = ("", NA_PLACEHOLDER.lower())
    phone_key = F.when(
        F.isnotnull("phone"), build_key("phone", F.col("phone"), F.lit(""))
    )
    listing_key = F.when(
        ~name.isin(*missing_values) & ~address.isin(*missing_values),
        build_key("listing", name, address),
    )
    fallback_key = build_key("own", F.col("record_id").cast("string"), F.lit(""))
    return F.array(phone_key, F.coalesce(listing_key, fallback_key))


def resolve_entities(records: DataFrame) -> DataFrame:
    """Label each record with the minimum id and count of the records transitively linked to it by shared keys.

    Records are never compared pairwise. Each key is represented by its minimum ``record_id``, and each record
    is an edge between its two keys, so repeated observations of a hospital collapse into one edge.
    """
    normalized = records.withColumns(
        {
            "phone": normalize_phone("phone"),
            "name": normalize_text("name"),
            "address": normalize_text("address"),
        }
    )
    keys = normalized.select("record_id", F.explode(_link_keys()).alias("key")).filter(
        "key IS NOT NULL"
    )
    key_ids = keys.groupBy("key").agg(F.min("record_id").alias("anchor"))
    edges = materialize(
        join_lookup(keys, key_ids, ["key"])
        .groupBy("record_id")
        .agg(F.min("anchor").alias("a"), F.max("anchor").alias("b"))
    )
    labelled = with_component(edges, "a", connected_components(edges.select("a", "b")))
    entity_sizes = labelled.groupBy("component").agg(F.count("*").alias("entity_size"))
    return join_lookup(labelled, entity_sizes, ["component"]).selectExpr(
        "record_id", "component AS entity_id", "entity_size"
    )
