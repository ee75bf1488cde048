"""Spatial index for exact radius counts and nearest-neighbor queries, without all-pairs joins in dense areas.

Dense grid cells are aggregated at each level into rows with a bounding box and totals. A query
traverses the tree with one join per level. A cell entirely inside or outside a query point's search
radius is resolved from its summary row, and only cells on the boundary are expanded. A city with a
third of all points therefore costs a distant query point only a few rows per level. Nearest-neighbor
searches skip the levels above the cell that encloses the search radius.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.geo import AXES, miles_to_chord, chord_to_miles
from clinicatlas.operators.grid import Grid
from clinicatlas.operators.joins import repartition_by_keys
from clinicatlas.sources.scratch import materialize

# A cell with more points than this is considered dense.
LEAF_SIZE = 24

_BOUND_AGGS = {"low": "min", "high": "max"}
_BBOX_COLUMNS = [f"{axis}_{bound}" for axis in AXES for bound in _BOUND_AGGS]
# Minimum and maximum squared distances from a query point to a bounding box.
_MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({axis}_low - {axis}, {axis} - {axis}_high, 0D), 2)" for axis in AXES
)
_MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({axis} - {axis}_low, {axis}_high - {axis}), 2)" for axis in AXES
)
# Add a tolerance so that floating-point rounding does not drop points tied with the k-th neighbor.
_PADDED_REACH_SQL = "reach * (1 + 1e-7) + 1e-24"


class PointTree:
    """Hierarchical grid index over points with x, y and z columns.

    ``totals`` maps additional columns to their aggregate functions. Columns in ``keep`` are not
    aggregated and are returned with the nearest neighbors. Duplicate points should be merged
    beforehand. Query points also need x, y and z columns.
    """

    def __init__(
        self,
        points: DataFrame,
        grid: Grid,
        totals: Mapping[str, Callable[[str], Column]],
        crowd: int = LEAF_SIZE,
        keep: Sequence[str] = (),
    ):
        self._grid = grid
        self._totals = list(totals)
        self._crowd = crowd
        self._keep = list(keep)
        points = points.select(*AXES, *totals, *keep)
        # Most cells hold a single point, so count first and compute bounding boxes and totals only for dense cells.
        counts = (
            self._paths(points, grid.deepest_level).groupBy("level", "cell").count()
        )
        self._crowded_ids = materialize(counts.filter(f"count > {crowd}").drop("count"))
        self._depth = self._crowded_ids.selectExpr("nvl(max(level) + 1, 0)").first()[0]
        points_with_level = materialize(self._with_home(points))
        cells = (
            self._paths(points_with_level, self._depth + 1)
            .filter("level < home")
            .groupBy("level", "parent", "cell")
        )
        cell_summaries = cells.agg(
            F.count("*").alias("points"),
            *(
                F.expr(f"{agg_name}({axis}) AS {axis}_{bound}")
                for axis in AXES
                for bound, agg_name in _BOUND_AGGS.items()
            ),
            *(agg_func(name).alias(name) for name, agg_func in totals.items()),
        )
        self._crowded = materialize(cell_summaries)
        self._loose = self._loose_points(points_with_level)
        self._children = self._crowded.drop("level", "cell").unionByName(
            self._loose.drop(*keep)
        )

    def _paths(self, points: DataFrame, num_levels: int) -> DataFrame:
        """Return one row per point and level, with its cell at that level (``parent``) and its child ``cell``."""
        path = [
            self._grid.cell(level)
            for level in range(min(num_levels, self._grid.deepest_level) + 1)
        ]
        # There is no cell below the deepest level, so use a sentinel: an ID's complement is never a valid ID.
        path.append(F.bitwise_not(self._grid.cell(1)))
        stack_args = ", ".join(
            f"{level}, path[{level}], path[{level + 1}]" for level in range(num_levels)
        )
        return points.withColumn("path", F.array(*path)).selectExpr(
            *points.columns,
            f"stack({num_levels}, {stack_args}) AS (level, parent, cell)",
        )

    def _with_home(self, df: DataFrame) -> DataFrame:
        """Add ``home``: the level of the deepest dense cell containing each point, or 0 if there is none."""
        points_with_level = df.withColumn("home", F.lit(0))
        # Join each level separately so that Spark can choose a join strategy based on that level's size.
        for level in range(self._depth):
            dense_cells = self._crowded_ids.filter(f"level = {level}")
            joined = points_with_level.withColumn(
                "cell", self._grid.cell(level + 1)
            ).join(dense_cells, "cell", "left")
            points_with_level = joined.selectExpr(
                *df.columns, "nvl(level + 1, home) AS home"
            )
        return points_with_level

    def _own_cell(self, level: Column) -> Column:
        return F.get(
            F.array(*(self._grid.cell(depth) for depth in range(self._depth + 1))),
            level,
        )

    def _loose_points(self, points_with_level: DataFrame) -> DataFrame:
        """Return each point as a leaf with a zero-size bounding box, under its deepest dense cell or level 0 cell."""
        bbox_exprs = [f"{name[0]} AS {name}" for name in _BBOX_COLUMNS]
        leaves = points_with_level.withColumn("parent", self._own_cell(F.col("home")))
        return leaves.selectExpr(
            "parent", "1L AS points", *bbox_exprs, *self._totals, *self._keep
        )

    def _opened(
        self, start_cells: DataFrame, filter_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Traverse the tree and return each query point with the cells it expands, as ``parent``.

        These are its ``start_cells`` (a ``parent`` and ``level`` each), plus the dense children of expanded
        cells that ``filter_cells`` keeps based on the squared distances ``near`` and ``far``. Each iteration
        processes only the query points with a cell to expand at that level.
        """
        columns = start_cells.drop("level", "parent").columns
        expanded = start_cells.drop("level")
        frontier = start_cells.drop("level").limit(0)
        for level in range(self._depth):
            current = (
                start_cells.filter(f"level = {level}")
                .drop("level")
                .unionByName(frontier)
            )
            joined = current.join(
                self._crowded.filter(f"level = {level}").select(
                    "parent", "cell", *_BBOX_COLUMNS
                ),
                "parent",
            )
            cells = joined.selectExpr(
                *columns,
                "cell AS parent",
                f"{_MIN_SQUARED_DISTANCE_SQL} AS near",
                f"{_MAX_SQUARED_DISTANCE_SQL} AS far",
            )
            frontier = materialize(filter_cells(cells).drop("near", "far"))
            expanded = expanded.unionByName(frontier)
        return expanded

    def within(self, queries: DataFrame, miles: float) -> DataFrame:
        """Return each query point with partial aggregates that together cover exactly the points within ``miles``."""
        squared_radius = f"{miles_to_chord(miles) ** 2!r}D"
        if self._depth > 1:
            queries = repartition_by_keys(queries, *queries.columns)
        start_cells = queries.select(
            "*",
            F.lit(0).alias("level"),
            F.explode(self._grid.cells_near(miles)).alias("parent"),
        )
        expanded = self._opened(
            start_cells,
            lambda cells: cells.filter(
                f"near <= {squared_radius} AND far > {squared_radius}"
            ),
        )
        return (
            expanded.join(self._children, "parent")
            .filter(f"{_MAX_SQUARED_DISTANCE_SQL} <= {squared_radius}")
            .select(*queries.columns, *self._totals)
        )

    def nearest(
        self, queries: DataFrame, key: str, k: int, miles: float = math.inf
    ) -> DataFrame:
        """Return a few candidates within ``miles`` of each query point, including its ``k`` nearest and any ties.

        ``key`` identifies a query point. The result has the points' totals, ``keep`` columns and distance in ``miles``.
        """
        if not 0 < k <= self._crowd + 1:
            raise ValueError(
                f"This tree can find from 1 to {self._crowd + 1} nearest points, not {k}."
            )
        # Every dense cell holds at least k points, so its maximum distance is an upper bound on the search radius.
        upper_bound = F.least("reach", F.min("far").over(Window.partitionBy(key)))

        def prune_cells(cells: DataFrame) -> DataFrame:
            in_radius = f"near <= {_PADDED_REACH_SQL}"
            return (
                repartition_by_keys(cells.filter(in_radius), key)
                .withColumn("reach", upper_bound)
                .filter(in_radius)
            )

        start_cells = materialize(
            self._starts(self._with_first_reach(queries, k, miles), miles)
        )
        candidates = self._opened(start_cells, prune_cells).join(self._loose, "parent")
        distance = chord_to_miles(F.sqrt(F.expr(_MAX_SQUARED_DISTANCE_SQL))).alias(
            "miles"
        )
        return candidates.filter(
            f"{_MIN_SQUARED_DISTANCE_SQL} <= {_PADDED_REACH_SQL}"
        ).select(*queries.columns, *self._totals, *self._keep, distance)

    def _with_first_reach(self, queries: DataFrame, k: int, miles: float) -> DataFrame:
        """Add ``home`` and ``reach``, an initial squared search radius that covers ``k`` points, capped by ``miles``.

        The bound comes from the query point's cell at level ``home``. Its points are hashed into ``k``
        buckets, so taking the nearest from each bucket gives ``k`` distinct points.
        """
        queries_with_level = self._with_home(queries)
        joined = queries_with_level.withColumn(
            "parent", self._own_cell(F.col("home"))
        ).join(self._children, "parent", "left")
        joined = joined.withColumns(
            {
                "far": F.expr(_MAX_SQUARED_DISTANCE_SQL),
                "suit": F.pmod(F.hash("x_low", *self._totals), k),
            }
        )
        squared_radius = f"{miles_to_chord(miles) ** 2!r}D"
        bucket_bounds = [
            f"least(min(if(points > 1 OR suit = {bucket}, far, NULL)), {squared_radius})"
            for bucket in range(k)
        ]
        return joined.groupBy(*queries_with_level.columns).agg(
            F.expr(f"greatest({', '.join(bucket_bounds)}, 0D) AS reach")
        )

    def _starts(self, queries: DataFrame, miles: float) -> DataFrame:
        """Return each query's start cells: the deepest dense cell enclosing its radius, or nearby level 0 cells."""
        level = F.lit(0)
        for depth in range(1, self._depth + 1):
            is_enclosed = (F.col("home") >= depth) & self._grid.encloses(
                depth, f"sqrt({_PADDED_REACH_SQL})"
            )
            level = F.when(is_enclosed, depth).otherwise(level)
        cells = F.when(F.col("level") > 0, F.array(self._own_cell(F.col("level"))))
        cells = cells.otherwise(self._grid.cells_near(miles))
        return (
            queries.withColumn("level", level)
            .withColumn("parent", F.explode(cells))
            .drop("home")
        )
