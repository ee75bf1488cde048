"""Streaming jobs that incrementally update tables from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.concurrency import run_concurrently
from clinicatlas.functions.times import utc_date
from clinicatlas.operators import archive
from clinicatlas.operators.attempts import MAX_ATTEMPTS
from clinicatlas.operators.details import PAGE_FIELDS, parse_details
from clinicatlas.operators.enrichment import enrich
from clinicatlas.operators.flat import flatten
from clinicatlas.operators.listings import (
    explode_listings,
    parse_listings,
    read_listings,
    searches,
    filter_unreadable_listings,
)
from clinicatlas.operators.sequences import top_n_distinct_per_key
from clinicatlas.schemas import FIELDS, PLACE_KEY, UNIT_KEY
from clinicatlas.sources.scratch import cached, resolve_output_folder
from clinicatlas.sources.stored import KeyedTable
from clinicatlas.sources.stores import LocationArchive
from clinicatlas.sources.tables import FILES_PER_BATCH, stream_table
from clinicatlas.streaming.runner import BatchLog, KeyHistory, process_available_batches


def stream_listing_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append hospital records from new results pages to ``listing_ingest/records``, and failures to ``rejects``."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/listing_ingest"
    listings = read_listings(
        stream_table(spark, data_dir, "search_pages", files_per_batch)
    ).drop("locations")

    def extract_records(pages: DataFrame) -> DataFrame:
        return explode_listings(pages, utc_date("captured_at").alias("capture_day"))

    records = BatchLog(
        spark, f"{job_dir}/records", schema=extract_records(listings).schema
    )
    rejects = BatchLog(spark, f"{job_dir}/rejects")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: records.append(extract_records(batch_df), batch_id),
                lambda: rejects.append(filter_unreadable_listings(batch_df), batch_id),
            )

    process_available_batches(listings, job_dir, append_batch)
    return records.read()


def stream_daily_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge the location arrays of new search pages into ``daily_archive/archive``."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_archive"
    archive_table = LocationArchive(spark, f"{job_dir}/archive")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        archive_table.upsert(archive.extract_page_values(read_listings(batch_df)))

    process_available_batches(
        stream_table(spark, data_dir, "search_pages", files_per_batch),
        job_dir,
        upsert_batch,
    )
    return archive_table.read().select(
        *archive.ARCHIVE_KEY, "page_id", "captured_at", "entry_count", "locations"
    )


def _prune_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping each results page and the first ``MAX_ATTEMPTS`` attempts per link.

    Later attempts cannot affect the result, regardless of which pages arrive next.
    """
    link_key = ["search_page_id", "detail.link_no"]
    order_by = ["detail.attempt", "detail.page_id"]
    return top_n_distinct_per_key(
        pages, link_key, order_by, MAX_ATTEMPTS, "try_no"
    ).drop("try_no")


def _build_flat_rows(pages: DataFrame) -> DataFrame:
    """Build flattened facility rows from parsed results pages and all of their detail pages."""
    listings = pages.filter("listing IS NOT NULL").selectExpr(
        "search_page_id AS page_id", "listing.*"
    )
    details = pages.filter("detail IS NOT NULL").select("search_page_id", "detail.*")
    flat_df = flatten(enrich(explode_listings(listings), details))
    return flat_df.select("search_page_id", "pos", *PLACE_KEY, *FIELDS, "detail_found")


def stream_enriched_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert flattened rows into ``enriched/facilities`` as results pages and hospital detail pages arrive.

    Each page is parsed once and stored. Every batch recomputes the results pages it affects, so pages
    may arrive out of order, and a late-arriving attempt can override the result of a subsequent attempt.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/enriched"
    search_pages = stream_table(spark, data_dir, "search_pages", files_per_batch)
    detail_pages = stream_table(spark, data_dir, "detail_pages", files_per_batch)
    listings = parse_listings(search_pages)
    details = parse_details(detail_pages)
    detail_struct = F.struct(
        "page_id", "link_no", "hospital_name", "attempt", "reason", *PAGE_FIELDS
    )
    parsed_pages = listings.select(
        F.col("page_id").alias("search_page_id"),
        F.struct(*UNIT_KEY, "records").alias("listing"),
    ).unionByName(
        details.select("search_page_id", detail_struct.alias("detail")),
        allowMissingColumns=True,
    )

    affected_keys = detail_pages.select("search_page_id").union(
        searches(search_pages).select("page_id")
    )
    history = KeyHistory(
        parsed_pages, f"{job_dir}/pages", ["search_page_id"], _prune_pages
    )
    schema = _build_flat_rows(history.nothing()).schema
    facilities = KeyedTable(
        spark, f"{job_dir}/facilities", ["search_page_id"], schema=schema
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        facilities.upsert(_build_flat_rows(history.update(batch_df)))

    process_available_batches(
        history.stream(affected_keys), job_dir, upsert_batch, mode="update"
    )
    return facilities.read()
