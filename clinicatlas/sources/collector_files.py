"""Read the archive and log files written by collectors into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.sources import files

# Collector file name patterns; the ? wildcards match YYYYMMDD and YYYYMMDD_HHMMSS.
ARCHIVE_FILE_GLOB = "locations_json_????????.json"
LOG_FILE_GLOB = "*_????????_??????.log"


def _read_whole_files(spark: SparkSession, root: str, file_glob: str) -> DataFrame:
    text_files = spark.read.text(
        root, wholetext=True, pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    return text_files.select(
        files.relative_file_path(spark, root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8("value").alias("content"),
    )


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the daily JSON files under ``root`` as the ``archive_files`` table."""
    day = F.try_to_date(
        F.regexp_extract("file_path", r"([0-9]{8})\.json\z", 1), "yyyyMMdd"
    )
    archive_files = _read_whole_files(spark, root, ARCHIVE_FILE_GLOB).withColumn(
        "file_day", day
    )
    return archive_files.filter("file_day IS NOT NULL").select(
        "file_path", "file_day", "modified_at", "content"
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the logs under ``root/<collector>`` as the ``log_lines`` table. ``run_id`` is a hash of the file path."""
    lines = F.split(F.regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
    return (
        _read_whole_files(spark, root, LOG_FILE_GLOB)
        .select("file_path", F.posexplode(lines).alias("index", "line"))
        .selectExpr(
            "xxhash64(file_path) AS run_id",
            "index + 1 AS line_no",
            "substring_index(file_path, '/', 1) AS collector",
            "line",
        )
    )
