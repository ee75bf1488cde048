"""The daily archive: the latest raw locations array for each day and ``city_state`` key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.json_members import parse_json_members
from clinicatlas.functions.locations import (
    ENTRY_KEYS,
    entries_to_records,
    entries_are_valid,
    parse_entries,
    normalize_json_array,
)
from clinicatlas.functions.text import place_key
from clinicatlas.functions.times import utc_date
from clinicatlas.operators.pages import explode_with_position
from clinicatlas.operators.sequences import latest_per_key
from clinicatlas.schemas import UNIT_KEY

ARCHIVE_KEY = ("day", "place_key")
# A value comes from either a page or a file. Nulls sort lowest, so pages always take precedence over files.
PRECEDENCE_ORDER = ("captured_at", "page_id", "modified_at", "file_path")


def parse_archive_files(archive_files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed JSON ``members``, which are null if parsing fails."""
    return archive_files.withColumn("members", parse_json_members("content")).drop(
        "content"
    )


def unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that are not strictly valid JSON objects and are therefore treated as empty."""
    return parsed_files.filter("members IS NULL").drop("members")


def extract_file_values(parsed_files: DataFrame) -> DataFrame:
    """Return one archive value per readable file and key."""
    return parsed_files.selectExpr("*", "inline(members)").selectExpr(
        "file_day AS day",
        "key AS place_key",
        "timestamp(NULL) AS captured_at",
        "bigint(NULL) AS page_id",
        "modified_at",
        "file_path",
        "length AS entry_count",
        "value AS locations",
    )


def extract_page_values(listings: DataFrame) -> DataFrame:
    """Return one archive value per successful search with a valid JSON array. Entries are not validated."""
    return listings.filter("outcome = 'yes' AND entry_count IS NOT NULL").select(
        utc_date("captured_at").alias("day"),
        place_key().alias("place_key"),
        "captured_at",
        "page_id",
        F.expr("timestamp(NULL) AS modified_at"),
        F.expr("string(NULL) AS file_path"),
        "entry_count",
        "locations",
    )


def get_latest_values(values: DataFrame) -> DataFrame:
    """Return the highest-precedence value for each day and key, regardless of input order or batching."""
    return latest_per_key(values, ARCHIVE_KEY, PRECEDENCE_ORDER)


def parse_archived_records(values: DataFrame) -> DataFrame:
    """Parse archived values into hospital records, as listed on the results page."""
    arrays = (
        values.filter("entry_count > 0")
        .select(*ARCHIVE_KEY, normalize_json_array("locations").alias("plain"))
        .select(*ARCHIVE_KEY, parse_entries("plain").alias("entries"))
        .select(
            *ARCHIVE_KEY,
            F.when(entries_are_valid("entries"), entries_to_records("entries")).alias(
                "records"
            ),
        )
    )
    return explode_with_position(arrays, "records", "pos").select(
        *ARCHIVE_KEY, "pos", "item.*"
    )


def build_location_arrays(records: DataFrame) -> DataFrame:
    """Collect the records of each run and place into one ordered array, using the site's field names.

    Each group holds the results of one search and must fit in a single array value.
    Records are deduplicated before the shuffle.
    """
    entry = F.struct(*(F.col(field).alias(key) for key, field in ENTRY_KEYS.items()))
    sorted_entries = F.sort_array(
        F.collect_set(F.struct("pos", "record_id", entry.alias("entry")))
    )
    grouped = records.groupBy(*UNIT_KEY).agg(
        F.max("saved_at").alias("saved_at"), sorted_entries.alias("ordered")
    )
    return grouped.select(
        *UNIT_KEY,
        place_key().alias("place_key"),
        utc_date("saved_at").alias("day"),
        F.size("ordered").alias("entry_count"),
        F.col("ordered.entry").alias("locations"),
    )
