"""Shuffle a larger-than-memory corpus into shards with equal row counts, using only native Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniform permutation of the corpus (Rao 1961; Sandelius 1962),
which is split into equal contiguous ranges to form the shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.llm.frames import row_hash, row_struct
from clinicatlas.operators.joins import (
    join_lookup,
    get_shuffle_partitions,
    repartition_by_keys,
)
from clinicatlas.sources.scratch import materialize

BUCKET_BYTES = 8 * 2**20
_BUCKETS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 200
# Running totals and duplicate rows are processed in ranges of this size.
_BUCKETS_PER_RANGE = 4096


def record_bytes() -> Column:
    """Return a document's record size in bytes: its UTF-8 text plus eight bytes for its id."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def fisher_yates(swap_indices: Column) -> Column:
    """Permute the array 0, 1, ... by swapping each index ``i`` with ``swap_indices[i] <= i``, from last to first.

    Spark arrays are immutable, so the swap dependencies are traced instead (Shun et al., 2015), in O(n log n). Step
    ``i`` reads the value at its swap index: either the original, or the value written by the most recent earlier step
    with the same swap index. That step wrote the value from its own index, which is resolved in the same way.
    """

    def trace_swaps(swap_indices: Column) -> Column:
        n = F.size(swap_indices).cast("bigint")
        # Each step accesses its own index and its swap index. Once sorted, an access is followed by the previous write.
        own_keys = F.transform(swap_indices, lambda _, i: i * n + i)
        swap_keys = F.transform(swap_indices, lambda j, i: j * n + i)

        def with_writers(access_keys: Column) -> Column:
            def decode_access(key: Column, index: Column) -> Column:
                position = F.floor(key / n)
                next_key = F.get(access_keys, index + 1)
                writer = F.when(next_key < (position + 1) * n, next_key % n)
                return F.struct(
                    (key % n).alias("step"),
                    position.alias("place"),
                    writer.alias("writer"),
                )

            return F.transform(access_keys, decode_access).cast(
                "array<struct<step:int,place:int,writer:int>>"
            )

        def resolve_permutation(accesses: Column) -> Column:
            own_accesses = F.filter(
                accesses, lambda access: access.step == access.place
            )
            swap_accesses = F.sort_array(
                F.filter(
                    accesses, lambda access: swap_indices[access.step] == access.place
                )
            )
            origins = F.aggregate(
                F.sequence(F.lit(0), F.ceil(F.log2(n))),
                F.transform(
                    own_accesses, lambda access: F.coalesce(access.writer, access.place)
                ),
                lambda origins, _: F.transform(origins, lambda origin: origins[origin]),
            )
            return _let(
                origins,
                lambda resolved: F.transform(
                    swap_accesses, lambda a: F.coalesce(resolved[a.writer], a.place)
                ),
            )

        return _let(
            _let(F.sort_array(F.array_union(own_keys, swap_keys)), with_writers),
            resolve_permutation,
        )

    return _let(swap_indices, trace_swaps)


def _with_start_offsets(buckets: DataFrame) -> DataFrame:
    """Add ``start``, the row count of all preceding buckets. The single-partition window sees only per-range totals."""
    buckets = buckets.withColumn("stretch", F.expr(f"bucket div {_BUCKETS_PER_RANGE}"))
    range_totals = buckets.groupBy("stretch").agg(F.sum("count").alias("rows"))
    range_offset = F.sum("rows").over(
        Window.partitionBy(F.lit(0)).orderBy("stretch")
    ) - F.col("rows")
    offset_in_range = F.sum("count").over(
        Window.partitionBy("stretch").orderBy("bucket")
    ) - F.col("count")
    joined = buckets.join(
        range_totals.select("stretch", range_offset.alias("before")), "stretch"
    )
    return joined.select(
        "bucket", "count", (F.col("before") + offset_in_range).alias("start")
    )


def _redraw_duplicates(hashed: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of duplicate rows matching ``hot_keys`` so that each copy gets its own hash."""
    salt_ranges = join_lookup(hashed, hot_keys, ["draw"], "inner").dropDuplicates(
        ["draw"]
    )
    salt_ranges = salt_ranges.withColumn(
        "first", F.expr(f"explode(sequence(1L, count, {_BUCKETS_PER_RANGE}L))")
    )
    salt = F.expr(
        f"explode(sequence(first, least(count, first + {_BUCKETS_PER_RANGE - 1})))"
    )
    salted = repartition_by_keys(salt_ranges, "draw", "first").withColumn(
        "number", salt
    )
    salted = salted.withColumn("draw", F.xxhash64("draw", "number")).select(
        hashed.columns
    )
    return join_lookup(hashed, hot_keys, ["draw"], "left_anti").union(salted)


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    seed: int = 0,
    *,
    size: Column | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Randomly permute the rows and assign each a ``shard`` and a ``slot`` within it, both contiguous from 0.

    Shard row counts differ by at most one, so trailing shards are empty if there are fewer rows than shards. The order
    depends on row content, ``seed`` and ``bucket_bytes``, but not on input partitioning. Null, empty and duplicate rows
    each get a slot. ``size`` is the row size in bytes and defaults to ``record_bytes``. Rows larger than
    ``bucket_bytes`` are not split. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    Empty input returns no rows. The input is read twice and must return the same rows both times.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size_bytes = (
        F.zeroifnull(record_bytes() if size is None else size) + _ROW_OVERHEAD_BYTES
    )
    hashed = rows.select(
        row_hash(rows, seed).alias("draw"),
        size_bytes.alias("bytes"),
        row_struct(rows, "shard", "slot").alias("row"),
    )
    hash_counts = materialize(
        hashed.groupBy("draw").agg(
            F.count("*").alias("count"), F.sum("bytes").alias("bytes")
        )
    )
    is_hot_key = (F.col("count") > 1) & (F.col("bytes") > bucket_bytes)
    total_rows, size_bytes, num_hot_keys = hash_counts.agg(
        F.sum("count"), F.sum("bytes"), F.count_if(is_hot_key)
    ).first()
    if num_hot_keys:
        hashed = _redraw_duplicates(
            hashed, materialize(hash_counts.filter(is_hot_key).drop("bytes"))
        )
        hash_counts = hashed.withColumn("count", F.lit(1))
    num_buckets = max(1, math.ceil((size_bytes or 0) / bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    bucket_offsets = _with_start_offsets(
        materialize(hash_counts.groupBy(bucket).agg(F.sum("count").alias("count")))
    )

    num_partitions = max(
        get_shuffle_partitions(rows), math.ceil(num_buckets / _BUCKETS_PER_TASK)
    )
    partitioned = hashed.select(bucket, "draw", "row").repartition(
        num_partitions, "bucket"
    )
    # Row arrival order is nondeterministic, so sort by hash before permuting.
    sorted_rows_sql = "array_sort(collect_list(struct(draw, row)), (a, b) -> int(a.draw > b.draw) - int(a.draw < b.draw))"
    buckets = (
        partitioned.groupBy("bucket")
        .agg(F.expr(sorted_rows_sql).alias("held"))
        .join(bucket_offsets.hint("shuffle_hash"), "bucket")
    )
    swap_indices = F.expr(
        f"transform(sequence(1L, count), n -> pmod(xxhash64({seed}L, bucket, n), n))"
    )
    shuffled = F.transform(
        fisher_yates(swap_indices), lambda origin: F.col("held")[origin]["row"]
    )
    indexed = buckets.select("start", F.posexplode(shuffled).alias("index", "row"))

    # The first ``remainder`` shards each get one extra row.
    rows_per_shard, remainder = divmod(total_rows or 0, num_shards)
    shard_sql = f"greatest(position div {rows_per_shard + 1}, (position - {remainder}) div {max(rows_per_shard, 1)})"
    indexed = indexed.selectExpr("row", "start + index AS position").withColumn(
        "shard", F.expr(shard_sql)
    )
    slot_sql = f"position - shard * {rows_per_shard} - least(shard, {remainder})"
    return indexed.selectExpr("row.*", "int(shard) AS shard", f"{slot_sql} AS slot")


def write_shards(
    rows: DataFrame, folder: str, num_shards: int, seed: int = 0, **options
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new ``folder`` and read it back.

    The output is partitioned as ``shard=N``, with rows sorted by slot.
    """
    sharded = shuffle_into_shards(rows, num_shards, seed, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return rows.sparkSession.read.schema(sharded.schema).parquet(folder)
