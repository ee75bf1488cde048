"""Join utilities for skewed keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.sources.scratch import materialize

# Maximum estimated size of a key set that can be broadcast.
BROADCAST_BYTES = 64 * 2**20
# Per-row hash table overhead, excluding the key itself.
_ROW_OVERHEAD_BYTES = 48
# Target rows per side in one tile (a pair of salt buckets) of a many-to-many join.
TILE_ROWS = 1000
# Salt buckets (strips) vary in size. Several buckets per task and tasks per shuffle partition balance the load.
_STRIPS_PER_TASK = 4
_TASKS_PER_PARTITION = 3
# Keys that produce at most this many row pairs are not worth salting.
_SMALL_KEY_PAIRS = 20_000
# A salted join uses more tasks if the row pairs or left rows per task would exceed these limits.
_PAIRS_PER_TASK = 2_000_000
_LEFT_ROWS_PER_TASK = 100_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only when both sides come directly from a
    shuffle. A plain join would prevent this by reusing the partitioning of an aggregated
    ``lookup_df``; the null-safe comparison forces a separate shuffle.
    """
    lookup_keys = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{lookup_key}`" for key, lookup_key in lookup_keys.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


class KeySet:
    """Materialized distinct keys with a size estimate, used to filter a much larger table.

    Pass ``stored=True`` if the keys are already deduplicated and materialized.
    """

    def __init__(
        self,
        keys: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        *,
        stored: bool = False,
    ):
        self._keys = keys if stored else materialize(keys.distinct())
        first_key = keys.columns[0]
        size_estimate = F.sum(
            F.octet_length(F.concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES
        )
        total_bytes, *self._range = self._keys.agg(
            size_estimate, F.min(first_key), F.max(first_key)
        ).first()
        self.empty = not total_bytes
        self.small = self.empty or total_bytes <= broadcast_bytes

    def pick(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Semi-join ``df`` to the key set on ``columns``, which default to the key set's column names.

        The set is broadcast if it is small, and shuffled otherwise.
        """
        columns = columns or self._keys.columns
        return self._join(self._in_range(df, columns[0]), columns, "left_semi")

    def skip(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` to the key set, returning rows with no matching key."""
        return self._join(df, self._keys.columns, "left_anti")

    def pick_and_read(
        self, pages: DataFrame, column: str, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``parse`` to pages whose ``column`` matches a key, without shuffling their HTML for the join.

        A small key set filters the pages before parsing. For a large one, a scan of the key column finds
        the files with matching keys; only those files are parsed, and the result is then filtered.
        """
        if self.small:
            return parse(self.pick(pages, [column]))
        return self.pick(
            parse(self._in_files(self._in_range(pages, column), column)), [column]
        )

    def _join(self, df: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        keys = self._keys.toDF(*columns)
        return join_lookup(df, F.broadcast(keys) if self.small else keys, columns, how)

    def _in_files(self, df: DataFrame, column: str) -> DataFrame:
        file_path = F.col("_metadata.file_path")
        try:
            key_files = df.select(column, file_path.alias("_file"))
        except AnalysisException:
            # File metadata is unavailable because the input is not a direct file scan.
            return df
        # Safe to collect: Spark has already listed these paths for the scan.
        paths = self.pick(key_files, [column]).select("_file").distinct().collect()
        return df.filter(file_path.isin([path for (path,) in paths]))

    def _in_range(self, df: DataFrame, column: str) -> DataFrame:
        """Apply a key range filter that can be pushed down to the scan for file skipping."""
        return df.filter(F.col(column).between(*self._range) | F.isnull(column))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a join with high fan-out.

    The partition count is fixed because AQE would otherwise coalesce partitions based on the small input size.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


class JoinSizes(NamedTuple):
    """Inner join statistics, including output ``rows`` and the maximum matches per left row (``most_partners``)."""

    rows: int
    most_partners: int
    # Matches per left row, averaged over all output rows.
    usual_partners: int
    left_rows: int
    # Skewed keys that need more than one tile, or None if there are none.
    crowded: DataFrame | None
    # Row counts per key for each side, in ``_left`` and ``_right``.
    counts: DataFrame


def compute_join_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> JoinSizes:
    """Compute join cardinality from per-key row counts, without running the join."""
    combined = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = combined.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS _left"), F.expr("count_if(NOT is_left) AS _right")
    )
    is_skewed = f"least(_left, _right) > 0 AND greatest(_left, _right) > {tile_rows}"
    avg_matches = (
        "bigint(try_divide(sum(double(_right) * _left * _right), sum(_left * _right)))"
    )
    agg_exprs = (
        "sum(_left * _right)",
        "max(_right) FILTER (WHERE _left > 0)",
        avg_matches,
        "sum(_left)",
    )
    *sizes, has_skew = counts.selectExpr(*agg_exprs, f"bool_or({is_skewed})").first()
    bucket_counts = (
        f"int(ceil(_{side} / {tile_rows})) AS _{side}_piles"
        for side in ("left", "right")
    )
    skewed_keys = (
        counts.filter(is_skewed).selectExpr(*keys, *bucket_counts) if has_skew else None
    )
    return JoinSizes(*(size or 0 for size in sizes), skewed_keys, counts)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    sizes: JoinSizes | None = None,
    strip: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting skewed many-to-many keys.

    These keys have small input but large output, so AQE cannot detect the skew. Their rows are salted
    into buckets of about ``tile_rows``, and each pair of left and right buckets becomes a separate
    join key. The result matches a plain join. ``sizes`` is computed if not provided.

    If ``strip`` is set, only the left side is split, and its salt is stored in a new column of that name. All
    matches for a left row are then in one task, so a window that includes ``keys`` and ``strip`` needs no shuffle.
    """
    sizes = sizes or compute_join_sizes(left, right, keys, tile_rows)
    if strip:
        return _salted_join(left, right, keys, tile_rows, sizes, strip)
    if sizes.crowded is None:
        return left.join(right, list(keys))

    skewed_keys = materialize(sizes.crowded)
    salted_keys = [*keys, "_left_pile", "_right_pile"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.hash(*df.columns), F.expr(f"coalesce(_{side}_piles, 1)"))
        other_salts = F.expr(
            f"explode(sequence(0, coalesce(_{other_side}_piles, 1) - 1))"
        )
        salted = df.join(skewed_keys, list(keys), "left").select(
            *df.columns,
            salt.alias(f"_{side}_pile"),
            other_salts.alias(f"_{other_side}_pile"),
        )
        return repartition_by_keys(salted, *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop("_left_pile", "_right_pile")
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    sizes: JoinSizes,
    strip: str,
) -> DataFrame:
    """Join by salting each skewed key's left rows and replicating its right rows to every salt bucket."""
    min_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(left)
    num_tasks = max(
        min_tasks, sizes.rows // _PAIRS_PER_TASK, sizes.left_rows // _LEFT_ROWS_PER_TASK
    )
    pairs_per_bucket = max(
        sizes.rows // (min_tasks * _STRIPS_PER_TASK), _SMALL_KEY_PAIRS
    )
    bucket_count = f"int(least(ceil(greatest(_left / {tile_rows}, _left * _right / {pairs_per_bucket})), _left)) AS _strips"
    skewed_keys = materialize(
        sizes.counts.selectExpr(*keys, bucket_count).filter("_strips > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_keys, list(keys), "left").select(
            *df.columns, salt.alias(strip)
        )
        return salted.repartition(num_tasks, *keys, strip)

    salted_left = add_salt(
        left, F.pmod(F.hash(*left.columns), F.expr("coalesce(_strips, 1)"))
    )
    replicated_right = add_salt(
        right, F.expr("explode(sequence(0, coalesce(_strips, 1) - 1))")
    )
    # Each task has few left rows, so building a hash table uses less memory than sorting both sides.
    return salted_left.hint("shuffle_hash").join(replicated_right, [*keys, strip])
