"""Jobs that process the facility records reported by collectors."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.operators import cover, duplicates, facilities, profiles, sketches
from clinicatlas.operators import work_list as work
from clinicatlas.sources.scratch import resolve_output_folder
from clinicatlas.sources.stored import VersionedTable, publish
from clinicatlas.sources.stores import FacilityDirectory
from clinicatlas.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_records")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.get_current_records(_read_records(spark, data_dir))


def facility_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the records into ``directory``, which has one current row per facility."""
    directory = FacilityDirectory(
        spark, f"{resolve_output_folder(spark, output_dir)}/directory"
    )
    directory.load(_read_records(spark, data_dir))
    return directory.read()


def facility_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each version of a facility's contact details, with its validity period, to ``contact_history``."""
    history = facilities.build_contact_history(_read_records(spark, data_dir))
    return publish(
        history, f"{resolve_output_folder(spark, output_dir)}/contact_history"
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hospitals added to or removed from a city's results between consecutive searches."""
    return facilities.diff_consecutive_runs(_read_records(spark, data_dir))


def facility_contact_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row per facility with contact details to the CSV table ``contact_list``."""
    contacts = facilities.build_contact_list(_read_records(spark, data_dir))
    return publish(
        contacts,
        f"{resolve_output_folder(spark, output_dir)}/contact_list",
        file_format="csv",
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each of the 14 fields per state."""
    return profiles.profile_completeness(_read_records(spark, data_dir))


def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the facilities' free-text opening hours into weekdays and minutes."""
    return profiles.hours_rows(_current(spark, data_dir))


def species_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facilities that treat each species and rank the counts within each state."""
    return profiles.count_species(_current(spark, data_dir))


def veterinarian_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's veterinarians with the facilities that list them."""
    return profiles.build_veterinarian_roster(_current(spark, data_dir))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospital chains: facilities whose websites share a hostname."""
    return profiles.find_facility_chains(_current(spark, data_dir))


def facility_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve records to one entity ID per hospital across name, address and phone changes; write ``entities``."""
    return publish(
        duplicates.resolve_entities(_read_records(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/entities",
    )


def search_cover_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a small set of cities whose searches cover every facility, and write it to ``cover_work_list``."""
    places = cover.select_covering_places(_read_records(spark, data_dir))
    work_rows = work.as_work_rows(places, f"cover_{work.WORKBOOK_SUFFIX}")
    publish(work_rows, f"{resolve_output_folder(spark, output_dir)}/cover_work_list")
    return places


def approx_distinct_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct facility counts per country from the stored ``facility_sketches``.

    Subsequent calls need only the new records, whose sketches are merged with the stored ones.
    """
    sketch_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/facility_sketches"
    )
    sketch_table.write(
        sketches.build_daily_facility_sketches(_read_records(spark, data_dir))
    )
    return sketches.estimate_facility_growth(sketch_table.read())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-state quantiles of the distance between listed hospitals and the searched cities."""
    return sketches.estimate_distance_quantiles(_read_records(spark, data_dir))
