"""Parse search pages into search outcomes, location arrays and hospital links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.locations import (
    entries_to_records,
    entries_are_valid,
    entry_count,
    parse_entries,
    normalize_json_array,
)
from clinicatlas.functions.markup import (
    EXISTS,
    TEXT,
    select_all,
    first,
    extract_html,
    struct_of,
)
from clinicatlas.functions.substrings import first_containing
from clinicatlas.functions.text import collapse_whitespace
from clinicatlas.layouts import SEARCH_LAYOUT, SearchLayout
from clinicatlas.operators.pages import (
    explode_with_position,
    deduplicate_pages,
    repartition_if_small,
    with_parts,
)
from clinicatlas.schemas import UNIT_KEY

OUTCOMES = ("yes", "no", "unverified", "failed", "exception")


def searches(search_pages: DataFrame) -> DataFrame:
    """Return initial search pages, excluding the refreshes that follow a failed hospital page."""
    return search_pages.filter("kind = 'search'")


def read_listings(
    search_pages: DataFrame, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Return one row per search page with all parsed fields. Spark prunes unused columns.

    ``outcome`` is one of ``OUTCOMES``. ``reason`` explains why the page could not be parsed as a
    results page, or is null. ``locations`` is the raw array text, ``entry_count`` is its length if it
    is valid JSON, and ``records`` holds its hospitals when ``reason`` is null.
    """
    return deduplicate_pages(parse_listings(search_pages, layout))


def parse_listings(
    search_pages: DataFrame, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Parse pages like ``read_listings`` but keep duplicates, for callers that deduplicate in their own shuffle."""
    extractor = struct_of(
        panel=first(layout.panel, TEXT),
        has_list=first(layout.results_list, EXISTS, False),
    )
    array_text = F.regexp_extract("html", f"(?U){layout.locations_pattern}", 1)
    parse_error_sql = """CASE WHEN parts IS NULL THEN 'no_html'
                         WHEN locations IS NULL THEN 'no_results_list'
                         WHEN locations = '' THEN 'no_locations'
                         WHEN entry_count IS NULL THEN 'bad_json' END"""
    reason = F.coalesce(
        F.expr(parse_error_sql), F.when(~entries_are_valid("entries"), "bad_entry")
    )
    return (
        repartition_if_small(searches(search_pages))
        .withColumn("locations", array_text)
        .withColumns(
            {
                "parts": extract_html("html", extractor),
                "plain": normalize_json_array("locations"),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("parts.has_list"), F.col(name))
                for name in ("locations", "plain")
            }
        )
        .withColumn("entries", parse_entries("plain"))
        .withColumn("entry_count", entry_count("locations", "entries"))
        .withColumns({"reason": reason, "panel": collapse_whitespace("parts.panel")})
        .select(
            "page_id",
            *UNIT_KEY,
            "attempt",
            "captured_at",
            _classify_outcome(F.col("panel"), layout).alias("outcome"),
            "reason",
            "entry_count",
            "locations",
            F.when(F.isnull("reason"), entries_to_records("entries")).alias("records"),
        )
    )


def _classify_outcome(panel: Column, layout: SearchLayout) -> Column:
    outcome = F.when(F.isnotnull("error"), "exception")
    for phrase, label in layout.verdicts:
        outcome = outcome.when(panel.contains(phrase), label)
    return outcome.otherwise("failed")


def explode_listings(listings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode ``read_listings`` to one row per hospital: page, ``pos``, run, place, ``extra_cols`` and its fields."""
    exploded = explode_with_position(listings, "records", "pos")
    return exploded.select("page_id", "pos", *UNIT_KEY, *extra_cols, "item.*")


def filter_unreadable_listings(listings: DataFrame) -> DataFrame:
    """Return the pages from ``read_listings`` that failed to parse, with the failure reason."""
    return listings.filter("reason IS NOT NULL").select(
        "page_id", "reason", "outcome", *UNIT_KEY, "captured_at"
    )


def read_refreshes(
    search_pages: DataFrame, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Return the ``result`` of each search that was retried after a failed hospital page."""
    refreshes = search_pages.filter("kind = 'refresh' AND after_page_id IS NOT NULL")
    result = (
        F.when(F.expr("error IS NOT NULL OR parts IS NULL"), "failed")
        .when(collapse_whitespace("parts").contains(layout.empty_refresh), "empty")
        .otherwise("refreshed!")
    )
    pages = with_parts(refreshes, first(layout.panel, TEXT))
    return deduplicate_pages(
        pages.select("page_id", "after_page_id", "attempt", result.alias("result"))
    )


def _extract_link_names(search_pages: DataFrame, layout: SearchLayout) -> DataFrame:
    pages = with_parts(
        searches(search_pages),
        first(layout.results_list, select_all(layout.result_link, TEXT)),
    )
    return deduplicate_pages(
        pages.selectExpr("page_id", "parts AS names").filter("size(names) > 0")
    )


def extract_result_links(
    search_pages: DataFrame, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Extract the link names from each results list, numbered in page order."""
    links = explode_with_position(
        _extract_link_names(search_pages, layout), "names", "link_no", "name"
    )
    return links.select("page_id", "link_no", "name")


def resolve_opened_links(
    search_pages: DataFrame, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Resolve each name to the link a collector opens: the first on the page whose text contains the name.

    A name with a double quote breaks the collector's lookup and opens nothing. Matching runs
    in a single pass over each page's array of names, which avoids a self-join on links.
    """
    pages = _extract_link_names(search_pages, layout).select(
        "page_id", first_containing("names").alias("links")
    )
    is_reachable = "NOT contains(item.text, '\"')"
    return explode_with_position(pages, "links", "link_no").selectExpr(
        "page_id",
        "link_no",
        "item.text AS name",
        f"if({is_reachable}, item.first_no, NULL) AS opened_link_no",
        f"if({is_reachable}, item.first_text, NULL) AS opened_name",
        f"""CASE WHEN NOT ({is_reachable}) THEN 'unreachable'
                 WHEN item.first_no = link_no THEN 'own'
                 WHEN item.first_text = item.text THEN 'same_name'
                 ELSE 'other_name' END AS verdict""",
    )
