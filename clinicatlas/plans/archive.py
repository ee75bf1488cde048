"""Jobs that read and write the daily archive of location arrays."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import archive
from clinicatlas.operators.listings import read_listings
from clinicatlas.sources.scratch import cached, resolve_output_folder
from clinicatlas.sources.stored import publish
from clinicatlas.sources.stores import LocationArchive
from clinicatlas.sources.tables import read_table


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.parse_archive_files(read_table(spark, data_dir, "archive_files"))


def archive_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each key of the collectors' JSON files to ``archive_entries``, and failures to ``unreadable_files``."""
    output_folder = resolve_output_folder(spark, output_dir)
    with cached(_read_parsed_files(spark, data_dir)) as parsed_files:
        values = archive.extract_file_values(parsed_files).select(
            "file_path", "place_key", "day", "entry_count", "locations"
        )
        entries, _ = run_concurrently(
            spark,
            lambda: publish(values, f"{output_folder}/archive_entries"),
            lambda: publish(
                archive.unreadable_files(parsed_files),
                f"{output_folder}/unreadable_files",
            ),
        )
    return entries


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild hospital listings from the collectors' JSON files, for days whose pages are no longer available."""
    return archive.parse_archived_records(
        archive.get_latest_values(
            archive.extract_file_values(_read_parsed_files(spark, data_dir))
        )
    )


def daily_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the search pages' location arrays, and any collector files not yet loaded, into ``archive``."""
    location_archive = LocationArchive(
        spark, f"{resolve_output_folder(spark, output_dir)}/archive"
    )
    values = archive.extract_page_values(
        read_listings(read_table(spark, data_dir, "search_pages"))
    )
    location_archive.upsert_with_files(
        values, read_table(spark, data_dir, "archive_files")
    )
    return location_archive.read().select(
        *archive.ARCHIVE_KEY, "page_id", "file_path", "entry_count", "locations"
    )


def place_location_arrays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document of records per run and place to ``location_arrays``, partitioned by day."""
    arrays = archive.build_location_arrays(
        read_table(spark, data_dir, "facility_records")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/location_arrays"
    return publish(arrays, path, partition_by=["day"], file_format="json")
