"""A cubic grid index over the unit sphere that turns distance joins into equi-joins.

Working in three dimensions avoids special cases at the poles and the antimeridian.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.geo import (
    AXES,
    EARTH_RADIUS_MILES,
    miles_to_chord,
    haversine_miles,
    unit_vector,
)
from clinicatlas.operators.joins import (
    compute_join_sizes,
    get_shuffle_partitions,
    tiled_join,
)
from clinicatlas.operators.sequences import is_hot_key

# Each level divides the cell edge length by this factor.
_SPLIT_FACTOR = 4
# A cell id packs its level and three axis indices of this many bits into one bigint.
_AXIS_BITS = 20
# The smallest edge length these bits can resolve: about 12 metres on Earth.
_MIN_CELL_EDGE = 2 / (2**_AXIS_BITS - 1)
# Floating-point tolerance on the unit sphere.
_EPSILON = 1e-12
# Partition key for a cell's centres, or a subset of them (a strip), that are joined to their points in one task.
STRIP_KEY = ("cell", "strip")
# If the pairs of this few centres can fill a partition, replicating the points to every strip is not worth the cost.
_SMALL_CENTRE_COUNT = 100


@dataclass(frozen=True)
class Grid:
    """Hierarchical cubic grid over the columns x, y and z; ``edge`` is the cell edge length at level 0."""

    edge: float

    @classmethod
    def for_radius(cls, miles: float) -> "Grid":
        """Create a grid where a circle of this radius intersects at most 8 cells and a level 1 cell fits within the radius."""
        if not miles >= 0:
            raise ValueError(f"The radius must not be negative, but is {miles}.")
        return cls(
            max(
                _SPLIT_FACTOR * miles_to_chord(miles) / math.sqrt(3) - _EPSILON,
                _SPLIT_FACTOR * _MIN_CELL_EDGE,
            )
        )

    @classmethod
    def whole_earth(cls) -> "Grid":
        """Create a grid with a single cell at level 0."""
        return cls(2 + _EPSILON)

    @property
    def deepest_level(self) -> int:
        return max(1, int(math.log(self.edge / _MIN_CELL_EDGE, _SPLIT_FACTOR)))

    def diagonal(self, level: int) -> float:
        return self.edge / _SPLIT_FACTOR**level * math.sqrt(3)

    def cell(self, level: int = 0, point: tuple[str, ...] = AXES) -> Column:
        """Return the id of the cell containing ``point``. Ids are unique across levels."""
        edge = self.edge / _SPLIT_FACTOR**level
        parts = [f"{level}L", *(f"floor(({axis} + 1) / {edge!r}D)" for axis in point)]
        return F.expr(
            " | ".join(
                f"shiftleft({part}, {_AXIS_BITS * (3 - slot)})"
                for slot, part in enumerate(parts)
            )
        )

    def cells_near(self, miles: float) -> Column:
        """Return the level 0 cells that may contain a point within ``miles``."""
        radius = miles_to_chord(miles) + _EPSILON
        if min(2 * radius, 2) > self.edge:
            raise ValueError(f"This grid is too fine for a radius of {miles} miles.")
        bounds = [
            (f"greatest({axis} - {radius!r}D, -1D)", f"least({axis} + {radius!r}D, 1D)")
            for axis in AXES
        ]
        return F.array_distinct(
            F.array(*(self.cell(0, corner) for corner in product(*bounds)))
        )

    def encloses(self, level: int, radius_expr: str) -> Column:
        """Check whether a point's cell at ``level`` contains everything within ``radius_expr``, a chord length in SQL."""
        min_corner = tuple(
            f"greatest({axis} - ({radius_expr}) - {_EPSILON!r}D, -1D)" for axis in AXES
        )
        max_corner = tuple(
            f"least({axis} + ({radius_expr}) + {_EPSILON!r}D, 1D)" for axis in AXES
        )
        return self.cell(level, min_corner) == self.cell(level, max_corner)


def join_within_distance(
    centres: DataFrame, points: DataFrame, miles: float
) -> tuple[DataFrame, bool]:
    """Join each centre to all points at most ``miles`` away, adding their distance as the ``miles`` column.

    Both inputs need ``lat`` and ``lng``, which are dropped from the result; other column names must not overlap.
    Also returns whether any centre may be a hot key in the result, based on per-cell counts.

    Points are replicated to the centres' cells, so the result is partitioned by the added ``STRIP_KEY`` columns, which are
    constant per centre. These are omitted if a few centres account for many of the pairs; their points are then split too.
    """
    # Doubling the minimum cell size replicates each point about three times instead of six or seven.
    grid = Grid(2 * Grid.for_radius(miles).edge)
    indexed_centres = centres.withColumns(unit_vector()).withColumn("cell", grid.cell())
    indexed_centres = indexed_centres.drop(*AXES).withColumnsRenamed(
        {"lat": "centre_lat", "lng": "centre_lng"}
    )
    replicated_points = (
        points.withColumns(unit_vector())
        .withColumn("cell", F.explode(grid.cells_near(miles)))
        .drop(*AXES)
    )
    coordinates = ("centre_lat", "centre_lng", "lat", "lng")
    sizes = compute_join_sizes(indexed_centres, replicated_points, ["cell"])
    num_partitions = get_shuffle_partitions(indexed_centres)
    is_skewed = is_hot_key(sizes.most_partners, sizes.rows, num_partitions)
    if is_skewed or is_hot_key(
        sizes.usual_partners, sizes.rows, _SMALL_CENTRE_COUNT * num_partitions
    ):
        pairs = tiled_join(
            indexed_centres, replicated_points, ["cell"], sizes=sizes
        ).drop("cell")
    else:
        pairs = tiled_join(
            indexed_centres, replicated_points, ["cell"], sizes=sizes, strip="strip"
        )
    # Prefiltering on latitude removes most of a cell's candidates. The margin allows for rounding in the distance.
    in_lat_band = (
        F.expr("abs(lat - centre_lat)")
        <= 1.001 * math.degrees(miles / EARTH_RADIUS_MILES) + _EPSILON
    )
    pairs = pairs.filter(in_lat_band).withColumn("miles", haversine_miles(*coordinates))
    return pairs.filter(F.col("miles") <= miles).drop(*coordinates), is_skewed
