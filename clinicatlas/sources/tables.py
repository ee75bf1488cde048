"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.schemas import TABLE_SCHEMAS
from clinicatlas.sources import files

# Maximum files per micro-batch. Limits the work lost if a stream is interrupted while processing a backlog.
FILES_PER_BATCH = 2000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
