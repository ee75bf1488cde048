"""Jobs that convert between nested facility records and flat exports."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.operators import flat
from clinicatlas.operators.facilities import deduplicate_records
from clinicatlas.operators.listings import explode_listings, read_listings
from clinicatlas.schemas import FIELDS, PLACE_KEY
from clinicatlas.sources.scratch import cached, resolve_output_folder
from clinicatlas.sources.stored import publish
from clinicatlas.sources.stores import FlatExport
from clinicatlas.sources.tables import read_table


def standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize records to the 14-field schema, filling missing fields with typed defaults."""
    records = flat.standardize(
        deduplicate_records(read_table(spark, data_dir, "facility_records"))
    )
    return records.select("record_id", *FIELDS, "defaults_filled", "detail_found")


def facility_flat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the records to strings, write them to ``flat_export`` as CSV, and read the result back."""
    export = FlatExport(
        spark, f"{resolve_output_folder(spark, output_dir)}/flat_export"
    )
    export.write(read_table(spark, data_dir, "facility_records"))
    return export.read().select(
        "record_id", "run_id", "export_name", *PLACE_KEY, "pos", *FIELDS
    )


def export_read_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse old flat exports into nested ``exported_records``, saving raw malformed rows to ``damaged_rows``."""
    output_folder = resolve_output_folder(spark, output_dir)
    with cached(
        flat.unflatten(read_table(spark, data_dir, "export_rows"))
    ) as parsed_rows:
        malformed_rows = parsed_rows.filter("damaged").select(
            "file_path", "row_no", "state", "city", "raw.*"
        )
        nested_records, _ = run_concurrently(
            spark,
            lambda: publish(
                parsed_rows.drop("raw"), f"{output_folder}/exported_records"
            ),
            lambda: publish(malformed_rows, f"{output_folder}/damaged_rows"),
        )
    return nested_records


def facility_batches_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union hospital listings, reported records and old exports into the flat table ``all_facilities``."""
    rows = flat.union_record_sources(
        explode_listings(read_listings(read_table(spark, data_dir, "search_pages"))),
        read_table(spark, data_dir, "facility_records"),
        read_table(spark, data_dir, "export_rows"),
    )
    return publish(rows, f"{resolve_output_folder(spark, output_dir)}/all_facilities")
