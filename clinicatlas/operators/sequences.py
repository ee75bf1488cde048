"""Skew-safe window operations that avoid shuffling all rows of a hot key into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinicatlas.operators.joins import get_shuffle_partitions
from clinicatlas.sources.scratch import materialize

# A key with up to this many rows is never worth splitting.
SMALL_KEY_ROWS = 4096
# Use several ranges per partition to keep the shuffle on ``_stretch`` balanced.
_RANGES_PER_PARTITION = 3


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``n`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        f"{rank_column} <= {n}"
    )


def top_n_distinct_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Like ``top_n_per_key``, but deduplicate rows that tie on ``order_by`` without an extra shuffle.

    Each task shuffles at most ``n`` distinct rows per key, plus their duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    # Among tied rows, only the first has a row number equal to its rank.
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    ranked = df.withColumns(
        {rank_column: F.dense_rank().over(window), "_repeat": is_duplicate}
    )
    return ranked.filter(f"{rank_column} <= {n} AND NOT _repeat").drop("_repeat")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating nulls as lowest."""
    return top_n_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def is_hot_key(key_row_count: int, total_row_count: int, num_partitions: int) -> bool:
    """Return whether a key's row count exceeds both the average partition size and ``SMALL_KEY_ROWS``."""
    return key_row_count > max(total_row_count / num_partitions, SMALL_KEY_ROWS)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    key_counts = df.groupBy(F.xxhash64(*keys)).count()
    max_count, total_count = key_counts.selectExpr(
        "nvl(max(count), 0)", "nvl(sum(count), 0)"
    ).first()
    return is_hot_key(max_count, total_count, get_shuffle_partitions(df))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    counts: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same ``keys`` (null-safe), sorted by ``order_by``.

    ``counts`` adds columns that count the preceding rows matching a condition. ``latest`` adds columns
    with the last preceding non-null value of an expression.

    ``hot`` says whether there is a hot key, and is computed from the data if omitted. Without one, this
    is a plain window. Otherwise the rows are range-partitioned evenly, splitting a hot key into many
    segments (``_stretch``). One window runs within each segment; a second, over one summary row per
    segment, carries forward the aggregates of earlier segments.
    """
    counts, latest = counts or {}, latest or {}
    hot = has_hot_key(df, keys) if hot is None else hot
    row_window = _preceding_window(["_stretch"] if hot else keys, order_by)
    aggregates = {
        name: F.count_if(condition).over(row_window)
        for name, condition in counts.items()
    }
    aggregates |= {
        name: F.last(value, ignorenulls=True).over(row_window)
        for name, value in latest.items()
    }
    if not hot:
        return df.withColumns(aggregates)

    partitioned = df.repartitionByRange(
        _RANGES_PER_PARTITION * get_shuffle_partitions(df), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to ensure both consumers see the same ranges.
    segmented = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    segmented = segmented.withColumn("_stretch", F.struct("_range", *keys))
    summaries = segmented.groupBy("_stretch").agg(
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(name)
            for name, value in latest.items()
        ),
    )
    summary_window = _preceding_window(
        [f"_stretch.{key}" for key in keys], ["_stretch._range"]
    )
    prefix_aggregates = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(summary_window)).alias(name)
            for name in counts
        ),
        *(
            F.last(name, ignorenulls=True).over(summary_window).alias(name)
            for name in latest
        ),
    )
    aggregates |= {name: aggregates[name] + F.col(f"_before.{name}") for name in counts}
    aggregates |= {
        name: F.coalesce(aggregates[name], f"_before.{name}") for name in latest
    }
    joined = segmented.join(
        summaries.select("_stretch", prefix_aggregates.alias("_before")), "_stretch"
    )
    return joined.withColumns(aggregates).select(*df.columns, *aggregates)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_column: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as ``rank_column``, splitting hot keys across tasks."""
    with_counts = with_preceding_aggregates(
        df, keys, order_by, counts={rank_column: F.lit(True)}, hot=hot
    )
    return with_counts.withColumn(rank_column, F.expr(f"int({rank_column} + 1)"))


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
