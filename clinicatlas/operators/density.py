"""Exact DBSCAN clustering of facilities without enumerating neighbour pairs.

Neighbour counts come from grid cell aggregates. All core points in a level 1 cell are neighbours
of each other, so clusters are computed on a graph with these cells as nodes, each with a bounded
number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.geo import AXES, miles_to_chord
from clinicatlas.operators.components import connected_components, with_component
from clinicatlas.operators.grid import Grid
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.point_tree import PointTree
from clinicatlas.operators.proximity import (
    aggregate_by_point,
    get_geolocated_facilities,
)
from clinicatlas.sources.scratch import materialize

# Clusters are assigned per group: either all core points in a cell, or a single non-core point.
_GROUP_KEY = ["is_core", "group"]


def cluster_by_density(
    records: DataFrame, miles: float = 3.0, min_neighbours: int = 5
) -> DataFrame:
    """Return each facility's ``neighbours`` count, ``role`` (core, border or noise) and ``cluster_id``.

    A cluster's id is its minimum core point id. A border facility gets the lowest cluster id within the radius.
    """
    grid = Grid.for_radius(miles)
    if grid.diagonal(1) > miles_to_chord(miles):
        raise ValueError(
            f"A radius of {miles} miles is below the resolution of the grid."
        )
    facilities = materialize(get_geolocated_facilities(records))
    points = materialize(
        _with_neighbour_count(aggregate_by_point(facilities), grid, miles)
        .withColumn("is_core", F.col("neighbours") >= min_neighbours)
        .withColumn(
            "group", F.when(F.col("is_core"), grid.cell(1)).otherwise(F.col("spot"))
        )
    )
    role = "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role"
    clustered = join_lookup(
        facilities.join(points, ["lat", "lng"]),
        _assign_group_clusters(points, grid, miles),
        _GROUP_KEY,
    )
    return clustered.selectExpr("record_id", "neighbours", role, "cluster_id")


def _with_neighbour_count(points: DataFrame, grid: Grid, miles: float) -> DataFrame:
    query_points = points.drop("members")
    neighbours = PointTree(points, grid, {"members": F.sum}).within(query_points, miles)
    return neighbours.groupBy(*query_points.columns).agg(
        F.sum("members").alias("neighbours")
    )


def _assign_group_clusters(points: DataFrame, grid: Grid, miles: float) -> DataFrame:
    """Assign a ``cluster_id`` to each group that has a core point within the radius."""
    core_points = points.filter("is_core").withColumnRenamed("group", "core_cell")
    edges = PointTree(core_points, grid, {"core_cell": F.min}).within(
        points.select(*_GROUP_KEY, *AXES), miles
    )
    edges = materialize(edges.select(*_GROUP_KEY, "core_cell").distinct())
    components = connected_components(
        edges.filter("is_core").select("group", "core_cell")
    )
    cells = with_component(
        core_points.groupBy("core_cell").agg(F.min("spot").alias("spot")),
        "core_cell",
        components,
    )
    cluster_ids = cells.groupBy("component").agg(F.min("spot").alias("cluster_id"))
    reachable_clusters = edges.join(
        join_lookup(cells, cluster_ids, ["component"]), "core_cell"
    )
    return reachable_clusters.groupBy(*_GROUP_KEY).agg(
        F.min("cluster_id").alias("cluster_id")
    )
