"""Jobs that each parse one type of captured page."""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.concurrency import run_concurrently
from clinicatlas.layouts import (
    DETAIL_LAYOUT,
    SEARCH_LAYOUT,
    WEB_LAYOUT,
    DetailLayout,
    SearchLayout,
    WebLayout,
)
from clinicatlas.operators import attempts, details, listings, pages, repair
from clinicatlas.schemas import UNIT_KEY
from clinicatlas.sources.scratch import cached, resolve_output_folder
from clinicatlas.sources.stored import publish
from clinicatlas.sources.stores import PageStore
from clinicatlas.sources.tables import read_table


def capture_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw captures into the ``pages`` store, quarantine invalid ones and return the inventory."""
    store = PageStore(spark, f"{resolve_output_folder(spark, output_dir)}/pages")
    captures = (
        read_table(spark, data_dir, name) for name in ("search_pages", "detail_pages")
    )
    store.add(pages.validate_captures(*captures))
    columns = [
        "source",
        "page_id",
        "run_id",
        "capture_day",
        "copies",
        "late",
        "html_bytes",
        "verdict",
    ]
    return store.inventory().select(*columns)


def search_outcomes(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Classify each search's outcome: hospitals found, none found, refused or failed."""
    parsed = listings.read_listings(read_table(spark, data_dir, "search_pages"), layout)
    return parsed.select("page_id", *UNIT_KEY, "attempt", "outcome")


def listing_page_checks(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Validate that each search page parses as a results page, and return the failure reason, if any."""
    parsed = listings.read_listings(read_table(spark, data_dir, "search_pages"), layout)
    return parsed.select("page_id", "reason", "entry_count")


def listing_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: SearchLayout = SEARCH_LAYOUT,
) -> DataFrame:
    """Write the hospitals on all results pages to ``listing_records``, and unparseable pages to ``listing_rejects``."""
    folder = resolve_output_folder(spark, output_dir)
    parsed = listings.read_listings(read_table(spark, data_dir, "search_pages"), layout)
    with cached(parsed.drop("locations")) as parsed:
        records, _ = run_concurrently(
            spark,
            lambda: publish(
                listings.explode_listings(parsed), f"{folder}/listing_records"
            ),
            lambda: publish(
                listings.filter_unreadable_listings(parsed), f"{folder}/listing_rejects"
            ),
        )
    return records


def refresh_resolution(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Determine whether the search was restored after each failed detail page."""
    return attempts.resolve_refreshes(
        listings.read_refreshes(read_table(spark, data_dir, "search_pages"), layout)
    )


def result_names(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Extract the hospital links from each results page in visit order."""
    return listings.extract_result_links(
        read_table(spark, data_dir, "search_pages"), layout
    )


def link_substring_matches(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Resolve the link that each name opens, to detect records populated from another hospital's page."""
    return listings.resolve_opened_links(
        read_table(spark, data_dir, "search_pages"), layout
    )


def detail_page_checks(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Validate that each detail page parses completely, and return the failure reason, if any."""
    return details.validate_details(
        read_table(spark, data_dir, "detail_pages"), layout
    ).select("page_id", "reason")


def detail_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: DetailLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Write one nested row per detail page to ``detail_records``, keeping any fields parsed before a failure."""
    parsed = details.read_details(read_table(spark, data_dir, "detail_pages"), layout)
    records = parsed.select("page_id", "reason", *details.PAGE_FIELDS)
    return publish(
        records, f"{resolve_output_folder(spark, output_dir)}/detail_records"
    )


def detail_contacts(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Extract website, phone and email from each detail page's contact card."""
    return details.extract_contacts(read_table(spark, data_dir, "detail_pages"), layout)


def detail_social_links(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Extract each detail page's social-media links, one per label."""
    return details.extract_social_links(
        read_table(spark, data_dir, "detail_pages"), layout
    )


def detail_sections(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Extract veterinarians, species, opening hours and mission from parseable detail pages."""
    return details.extract_section_rows(
        read_table(spark, data_dir, "detail_pages"), layout
    )


def detail_visit_resolution(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Resolve the visit attempts for each hospital link to a single result."""
    return attempts.resolve_visits(
        details.validate_details(read_table(spark, data_dir, "detail_pages"), layout)
    )


def wrong_hospital_pages(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Find detail pages that do not match the requested hospital and so populate a record with the wrong data."""
    return details.find_name_mismatches(
        read_table(spark, data_dir, "detail_pages"), layout
    )


def markup_drift(
    spark: SparkSession, data_dir: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Count card titles per day and flag those that extraction ignores, to detect a site redesign."""
    return details.compute_card_title_stats(
        read_table(spark, data_dir, "detail_pages"), layout
    )


def extraction_rule_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: DetailLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Infer replacements for the layout's outdated titles, IDs and classes, and write them to ``rule_repairs``."""
    repairs = repair.propose_repairs(
        read_table(spark, data_dir, "detail_pages"), layout
    )
    return publish(repairs, f"{resolve_output_folder(spark, output_dir)}/rule_repairs")


def repaired_detail_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: DetailLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Repair the extraction rules and use them to write ``detail_records``, recovering fields lost to a redesign."""
    folder = resolve_output_folder(spark, output_dir)
    repairs = extraction_rule_repair(spark, data_dir, folder, layout)
    return detail_records(
        spark, data_dir, folder, repair.repaired_layout(repairs, layout)
    )


def revisit_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: DetailLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Parse detail pages revisited by URL into ``revisit_records``, adapting to any layout changes.

    Rule repairs are inferred by comparison with earlier captures of the same URLs, and written to ``revisit_rules``.
    """
    folder = resolve_output_folder(spark, output_dir)
    originals, revisits = (
        read_table(spark, data_dir, name) for name in ("detail_pages", "revisit_pages")
    )
    revisits = originals.limit(0).unionByName(revisits, allowMissingColumns=True)
    rules = publish(
        repair.propose_repairs(repair.union_detail_pages(originals, revisits), layout),
        f"{folder}/revisit_rules",
    )
    parsed = details.read_details(
        revisits, repair.repaired_layout(rules, layout), "url"
    )
    records = parsed.select(
        "page_id", "url", "captured_at", "reason", *details.PAGE_FIELDS
    )
    return publish(records, f"{folder}/revisit_records")


def web_page_fields(
    spark: SparkSession, data_dir: str, layout: WebLayout = WEB_LAYOUT
) -> DataFrame:
    """Extract the text fields and script values defined by the layout from another site's pages."""
    return pages.extract_page_fields(read_table(spark, data_dir, "pages"), layout)


def web_page_links(
    spark: SparkSession, data_dir: str, layout: WebLayout = WEB_LAYOUT
) -> DataFrame:
    """Extract the ordered navigation links from another site's pages."""
    return pages.extract_page_links(read_table(spark, data_dir, "pages"), layout)
