"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinicatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/clinicatlas/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch path."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so they are computed only once.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate
    size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
