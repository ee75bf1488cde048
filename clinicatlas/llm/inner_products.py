"""Exact top-k maximum inner product search.

Vectors are scanned by descending norm, so a query terminates as soon as the product of the two norms falls below its
k-th best score (Teflioudi et al., "LEMP", 2015). Until then, a pair is scored only if a cheaper upper bound reaches
that score: the partial sum over the leading singular directions, plus the Cauchy-Schwarz bound on the residual (Li et
al., "FEXIPRO", 2017). The rotation is used only for bounds; scores are computed from the original components.

The same pruning applies across the cluster. Vectors are range-partitioned by norm into blocks, which are searched in a
few waves of increasing size, largest norms first. In each wave a query is routed only to blocks that can still improve
its top k, and the search ends when no such blocks remain. Each task holds one block and one slice of queries.
"""

import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clinicatlas.operators.joins import repartition_by_keys
from clinicatlas.operators.sequences import top_n_per_key
from clinicatlas.sources.scratch import materialize

# Approximate number of components per vector block or query slice.
BLOCK_COMPONENTS = 2**20
# Maximum number of tiers (groups of adjacent blocks). Each tier's maximum norm is sent to every task.
_MAX_TIERS = 4096
# Each wave multiplies the cumulative number of searched tiers by this factor.
_WAVE_GROWTH = 16
# Fraction of the vectors' energy captured by the leading directions in the partial sum.
_HEAD_ENERGY = 0.8
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_QUERIES_PER_BATCH = 256
_VECTORS_PER_BATCH = 2048


class _SvdBasis(NamedTuple):
    """Right singular vectors by descending singular value, and the number used in the partial sum."""

    rotation: np.ndarray
    head: int

    def outline(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return reduced-dimension vectors whose inner products are upper bounds on those of the originals."""
        rotated = vectors @ self.rotation
        residual = np.linalg.norm(rotated[:, self.head :], axis=1)
        return np.column_stack(
            [rotated[:, : self.head], residual, math.sqrt(_TOLERANCE) * norms]
        )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _compute_svd_basis(vectors: DataFrame, width: int, max_norm: float) -> _SvdBasis:
    """Compute the SVD basis from the vectors' Gram matrix, whose size depends only on ``width``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            scaled = _to_matrix(batch["vector"], width) / (max_norm or 1.0)
            gram += scaled.T @ scaled
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch([cells, gram.flat[cells]], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram, "L")
    n_leading = (
        np.searchsorted(np.cumsum(eigenvalues[::-1]), _HEAD_ENERGY * eigenvalues.sum())
        + 1
    )
    return _SvdBasis(np.ascontiguousarray(eigenvectors[:, ::-1]), int(n_leading))


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = np.einsum("ij,ij->i", left, right)
    if scores.dtype == np.int64:
        float_scores = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        limits = np.iinfo(np.int64)
        scores[float_scores >= limits.max] = limits.max
        scores[float_scores <= limits.min] = limits.min
    return scores


def _limit_duplicates(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted row indices of the first ``count`` occurrences of each distinct vector."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_ranks_within_runs(group_ids[order]) < count])


def _ranks_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


class _VectorBlock:
    """A searchable block of vectors, sorted by descending norm."""

    def __init__(self, rows: pa.Table, basis: _SvdBasis, k: int):
        rows = rows.sort_by([("length", "descending"), ("id", "ascending")])
        vectors = _to_matrix(rows["vector"], len(basis.rotation))
        # Duplicate vectors tie, so only the first k can rank. Keep one extra in case the query itself is among them.
        keep_idx = _limit_duplicates(vectors, k + 1)
        self.ids = rows["id"].to_numpy()[keep_idx]
        self.lengths = rows["length"].to_numpy()[keep_idx]
        self.vectors = vectors[keep_idx]
        self.basis = basis
        self.k = k
        self.outlines = basis.outline(self.vectors, self.lengths)

    def search(self, queries: pa.Table, skip_own_id: bool) -> pa.Table:
        """Return each query's top k in this block, pruning vectors that cannot reach its ``floor`` score threshold."""
        ids, norms, thresholds = (
            queries[name].to_numpy().copy() for name in ("id", "length", "floor")
        )
        vectors = _to_matrix(queries["vector"], self.vectors.shape[1])
        reduced = self.basis.outline(vectors, norms)
        query_idx = np.empty(0, np.int64)
        match_ids = np.empty(0, np.int64)
        scores = np.empty(0, vectors.dtype)
        start = 0
        while start < len(self.ids):
            active = np.flatnonzero(
                norms * self.lengths[start] * (1 + _TOLERANCE) >= thresholds
            )
            if not active.size:
                break
            # Start with small batches, since nothing is pruned until the thresholds increase.
            stop = start + min(start + self.k + 1, _VECTORS_PER_BATCH)
            rows, columns = np.nonzero(
                reduced[active] @ self.outlines[start:stop].T
                >= thresholds[active, None]
            )
            pairs = np.column_stack([active[rows], start + columns])
            if skip_own_id:
                pairs = pairs[ids[pairs[:, 0]] != self.ids[pairs[:, 1]]]
            chunks = np.array_split(
                pairs, 1 + len(pairs) * vectors.shape[1] // BLOCK_COMPONENTS
            )
            exact_scores = [
                _scores(vectors[chunk[:, 0]], self.vectors[chunk[:, 1]])
                for chunk in chunks
            ]

            query_idx = np.append(query_idx, pairs[:, 0])
            match_ids = np.append(match_ids, self.ids[pairs[:, 1]])
            scores = np.concatenate([scores, *exact_scores])
            order = np.lexsort((~match_ids, scores, ~query_idx))[::-1]
            ranks = _ranks_within_runs(query_idx[order])
            top_k_idx = order[ranks < self.k]
            kth_idx = order[ranks == self.k - 1]
            thresholds[query_idx[kth_idx]] = np.maximum(
                thresholds[query_idx[kth_idx]], scores[kth_idx]
            )
            query_idx = query_idx[top_k_idx]
            match_ids = match_ids[top_k_idx]
            scores = scores[top_k_idx]
            start = stop
        return pa.table(
            {"query_id": ids[query_idx], "vec_id": match_ids, "score": scores}
        )


def _stage_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    with_norms = rows.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast(f"array<{number}>").alias("vector"),
        norm.alias("length"),
    )
    valid_vectors = with_norms.filter(F.isnotnull("id") & (F.col("length") < math.inf))
    return materialize(
        top_n_per_key(valid_vectors, ["id"], ["vector"], 1, "number").drop("number")
    )


def _plan_waves(vector_blocks: DataFrame, n_blocks: int) -> Iterator[Column]:
    """Yield an array of tiers per wave, each with its ``first`` and ``last`` block and maximum norm (``longest``)."""
    tiers = vector_blocks.groupBy(
        F.expr(f"block div {math.ceil(n_blocks / _MAX_TIERS)} AS tier")
    )
    tiers = tiers.agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.max("length").alias("longest"),
    )
    tiers = [tier.asDict() for tier in sorted(tiers.drop("tier").collect())]
    start, stop = 0, 1
    while start < len(tiers):
        yield F.from_json(
            F.lit(json.dumps(tiers[start:stop])),
            "array<struct<first:int,last:int,longest:double>>",
        )
        start, stop = stop, stop * _WAVE_GROWTH


def _visits(queries: DataFrame, best: DataFrame, k: int, tiers: Column) -> DataFrame:
    """Return one row per query and ``block`` that could reach the query's ``floor``, its k-th score in ``best``."""
    thresholds = best.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "double(score) AS floor"
    )
    queries = queries.join(thresholds, "id", "left").fillna(-math.inf, ["floor"])
    candidate_tiers = F.filter(
        tiers,
        lambda tier: tier.longest * F.col("length") * (1 + _TOLERANCE)
        >= F.col("floor"),
    )
    blocks = F.explode(F.sequence("first", "last"))
    return queries.select("*", F.inline(candidate_tiers)).select(
        *queries.columns, blocks.alias("block")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties are broken by the smaller id. Scores are bigint (clamped
    on overflow) if both inputs hold integers, and double otherwise. A query with fewer than ``k`` candidates returns
    all of them, and a query with none returns no rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Vectors are zero-padded to the same width. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _stage_valid_vectors(
        queries, numeric_type
    ), _stage_valid_vectors(vectors, numeric_type)
    query_stats, vector_stats = (
        df.selectExpr(
            "count(*) AS rows",
            "nvl(max(size(vector)), 0) AS width",
            "max(length) AS longest",
        ).first()
        for df in (queries, vectors)
    )
    width = max(1, query_stats.width, vector_stats.width)
    basis = _compute_svd_basis(vectors, width, vector_stats.longest)
    n_slices, n_blocks = (
        max(1, math.ceil(stats.rows * width / block_components))
        for stats in (query_stats, vector_stats)
    )

    partitioned_by_norm = vectors.repartitionByRange(n_blocks, F.desc("length"), "id")
    vector_blocks = materialize(
        partitioned_by_norm.withColumn("block", F.spark_partition_id())
    )

    def search_tile(block_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(block_rows):
            return pa.table({})
        block = _VectorBlock(block_rows, basis, k)
        starts = range(0, len(query_rows), _QUERIES_PER_BATCH)
        return pa.concat_tables(
            block.search(query_rows.slice(start, _QUERIES_PER_BATCH), skip_own_id)
            for start in starts
        )

    def search_blocks(block_rows: DataFrame, probes: DataFrame) -> DataFrame:
        block_rows = block_rows.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))
        )
        probes = probes.withColumn("slice", F.pmod(F.hash("id"), F.lit(n_slices)))
        left, right = (
            repartition_by_keys(df, "block", "slice").groupBy("block", "slice")
            for df in (block_rows, probes)
        )
        return left.cogroup(right).applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {numeric_type}"
        )

    top_k = queries.limit(0).selectExpr(
        "id AS query_id", "0 AS rank", "id AS vec_id", f"{numeric_type}(0) AS score"
    )
    for tiers in _plan_waves(vector_blocks, n_blocks):
        probes = _visits(queries, top_k, k, tiers)
        first, last = probes.agg(F.min("block"), F.max("block")).first()
        if first is None:
            break
        candidates = search_blocks(
            vector_blocks.filter(F.col("block").between(first, last)), probes
        ).union(top_k.drop("rank"))
        top_k = materialize(
            top_n_per_key(
                candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            ).select(top_k.columns)
        )
    return top_k
