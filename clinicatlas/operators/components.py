"""Connected components for graphs of any diameter and node degree.

Each iteration shuffles the edges by endpoint, and each task merges its edges into stars rooted at
their smallest nodes. The next iteration only has to connect stars that share a node, so the graph
shrinks and paths shorten by a constant factor per iteration (Lulli et al., "Cracker", 2015). The
edges of a high-degree node may be split across any number of tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.operators.joins import join_lookup
from clinicatlas.sources.scratch import materialize

# Maximum number of edges that a task buffers in memory.
MAX_EDGES_IN_MEMORY = 2_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges from ``src`` to ``dst``, and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, roots = find_component_roots(
        *(column.to_numpy() for column in edges.columns)
    )
    return pa.record_batch([nodes, roots], names=["node", "root"])


def _merge_into_stars(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    return symmetric_edges.sortWithinPartitions("a", "b").mapInArrow(
        merge_edges, "node bigint, root bigint"
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``. ``edges`` has two bigint columns."""
    edges = edges.toDF("a", "b")
    iteration_labels = []
    while not iteration_labels or not edges.isEmpty():
        stars = materialize(
            _merge_into_stars(edges.filter("a != b").distinct(), edges_in_memory)
        )
        iteration_labels.append(
            stars.groupBy("node").agg(F.min("root").alias("component"))
        )
        # A node is in at most one star per task and batch, which bounds the window partition size.
        min_root = F.min("root").over(Window.partitionBy("node"))
        edges = stars.select(F.col("root").alias("a"), min_root.alias("b")).filter(
            "a != b"
        )

    components = iteration_labels.pop()
    for labels in reversed(iteration_labels):
        components = with_component(
            labels.toDF("member", "via"), "via", components
        ).selectExpr("member AS node", "component")
    return components


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_column``. An isolated node is its own component."""
    joined = join_lookup(
        df, components.withColumnRenamed("node", node_column), [node_column]
    )
    return joined.withColumn("component", F.coalesce("component", node_column))
