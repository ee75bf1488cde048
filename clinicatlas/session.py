"""Recommended Spark session configuration. Jobs produce the same results with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when that adds an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached DataFrames too, to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state retains every id seen, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A page can be several megabytes, so use a smaller reader batch size than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Iterative jobs and streaming queries repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with ``SETTINGS`` and any overrides in ``settings``."""
    builder = SparkSession.builder.appName("clinicatlas").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
