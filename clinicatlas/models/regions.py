"""Cluster facilities into compact regions using k-means on the unit sphere.

Spark first aggregates the facilities into a fixed-size grid, where good initial centres are cheap
to compute. The centres are then refined over all facilities until convergence, which rarely takes
more than one or two iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.geo import AXES, unit_vector

NUM_REGIONS = 12

# Number of grid cells along each axis of the facilities' bounding box.
_GRID_STEPS = 48
_NUM_INITS = 8
_GRID_ITERATIONS = 50
# Stop once updating the centres would reduce the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.002
# Points whose squared distance is below this are treated as identical.
_SAME_POINT_TOLERANCE = 1e-24


def fit_centres(points: DataFrame, num_regions: int = NUM_REGIONS) -> DataFrame:
    """Cluster points by ``lat`` and ``lng``, returning ``region``, ``centre_lat`` and ``centre_lng``.

    No region is empty. Fewer than ``num_regions`` are returned only if there are too few distinct points.
    """
    vectors = points.withColumns(unit_vector()).select(*AXES)
    cell_sums = _grid_sums(vectors)
    centres = (
        _refine_centres(vectors, _init_centres(cell_sums, num_regions), num_regions)
        if len(cell_sums)
        else np.empty((0, 3))
    )
    x, y, z = centres.T
    lat = np.degrees(np.arctan2(z, np.hypot(x, y)))
    lng = np.degrees(np.arctan2(y, x))
    west_to_east = np.lexsort((lat, lng))
    table = {
        "region": np.arange(1, len(centres) + 1, dtype=np.int32),
        "centre_lat": lat[west_to_east],
        "centre_lng": lng[west_to_east],
    }
    return points.sparkSession.createDataFrame(pa.table(table))


def assign_regions(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the columns of the nearest row in ``centres`` (one per region) to points with ``lat`` and ``lng``."""
    rows = sorted(
        centres.withColumns(unit_vector("centre_lat", "centre_lng")).collect()
    )
    vectors = np.array([[row[axis] for axis in AXES] for row in rows])
    assigned = points.withColumns(unit_vector()).withColumn(
        "_index", _nearest_centre(vectors)["index"] if rows else F.lit(0)
    )
    return assigned.select(
        *points.columns,
        *(
            F.get(F.lit([row[field.name] for row in rows]), "_index")
            .cast(field.dataType)
            .alias(field.name)
            for field in centres.schema
        ),
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct with the nearest centre's squared distance (``cost``) and ``index``."""
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        cost = " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, centre)
        )
        candidates.append(f"({cost} AS cost, {index} AS index)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _grid_sums(vectors: DataFrame) -> np.ndarray:
    """Sum the vectors in each non-empty cell. The fixed grid size bounds the data collected to the driver."""
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in AXES))
    bbox = vectors.agg(
        *(F.min(axis).alias(axis) for axis in AXES), extent.alias("extent")
    ).first()
    if bbox.extent is None:
        return np.empty((0, 3))
    cell_size = (bbox.extent or 1) / _GRID_STEPS
    cells = vectors.groupBy(
        *(F.floor((F.col(axis) - bbox[axis]) / cell_size) for axis in AXES)
    )
    return np.array([row.sum for row in sorted(cells.agg(_vector_sum()).collect())])


def _vector_sum() -> Column:
    return F.array(*map(F.sum, AXES)).alias("sum")


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _init_centres(cell_sums: np.ndarray, num_regions: int) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on grid cells weighted by facility count."""
    weights = np.linalg.norm(cell_sums, axis=1)
    cell_centroids = _normalize_vectors(cell_sums, cell_sums)
    rng = np.random.default_rng(0)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights[:, None] * np.maximum(2 - 2 * cell_centroids @ centres.T, 0)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 3))
        sampling_weights = weights
        while (
            len(centres) < min(num_regions, len(cell_centroids))
            and sampling_weights.any()
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        cell_centroids, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
            sampling_weights = compute_costs(centres).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            membership = (
                compute_costs(centres).argmin(axis=1)
                == np.arange(len(centres))[:, None]
            )
            centres, previous_centres = (
                _normalize_vectors(membership @ cell_sums, centres),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centres: compute_costs(centres).min(axis=1).sum(),
    )


def _refine_centres(
    vectors: DataFrame, centres: np.ndarray, num_regions: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding missing regions with the points farthest from their centres."""
    while True:
        cluster_stats = sorted(
            vectors.select(*AXES, _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.index")
            .agg(
                _vector_sum(),
                F.sum("nearest.cost").alias("cost"),
                F.max(F.struct("nearest.cost", *AXES)).alias("farthest"),
            )
            .collect()
        )
        centres = centres[[row["index"] for row in cluster_stats]]
        outliers = sorted(
            (
                row.farthest
                for row in cluster_stats
                if row.farthest.cost > _SAME_POINT_TOLERANCE
            ),
            reverse=True,
        )
        sums = np.array([row.sum for row in cluster_stats])
        updated_centres = _normalize_vectors(sums, centres)
        cost_reduction = np.linalg.norm(sums, axis=1) @ np.square(
            updated_centres - centres
        ).sum(axis=1)
        if outliers and len(centres) < num_regions:
            centres = np.vstack(
                [
                    centres,
                    *(
                        outlier[1:]
                        for outlier in outliers[: num_regions - len(centres)]
                    ),
                ]
            )
        elif outliers and cost_reduction > _CONVERGENCE_TOLERANCE * sum(
            row.cost for row in cluster_stats
        ):
            centres = updated_centres
        else:
            return centres
