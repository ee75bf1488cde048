"""Parse and validate hospital detail pages: the contact card, social links and section cards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.markup import (
    EXISTS,
    SOLE_TEXT,
    TEXT,
    Extractor,
    attribute,
    select_all,
    first,
    select_next,
    last,
    struct_of,
    struct_by_title,
)
from clinicatlas.functions.pairs import deduplicate_labels
from clinicatlas.functions.text import normalize_alphanumeric, sql_literal, strip
from clinicatlas.functions.times import utc_date
from clinicatlas.layouts import DETAIL_LAYOUT, DetailLayout
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.pages import (
    explode_with_position,
    deduplicate_pages,
    with_parts,
)
from clinicatlas.schemas import DETAIL_FIELDS, NA_PLACEHOLDER, UNIT_KEY
from clinicatlas.sources.scratch import materialize

PAGE_COLUMNS = (
    "page_id",
    "search_page_id",
    *UNIT_KEY,
    "link_no",
    "hospital_name",
    "attempt",
    "captured_at",
)
# Fields that a detail page can populate, in parse order.
PAGE_FIELDS = ("website", "phone", *DETAIL_FIELDS[1:])

_MAIL_SCHEME = "mailto:"


def _build_contact_part(layout: DetailLayout, *, contacts: bool) -> Extractor:
    """Build an extractor for the contact card's social links and, if ``contacts`` is set, its other links and lines."""
    extractors = {
        "socials": select_all(
            "a",
            struct_of(label=TEXT, value=attribute("href")),
            within=layout.social_list,
        )
    }
    if contacts:
        extractors["links"] = select_all(
            "a", struct_of(href=attribute("href"), text=SOLE_TEXT)
        )
        extractors["lines"] = select_all("div", SOLE_TEXT)
    return first(
        layout.above_map,
        struct_of(card=last(layout.contact_card, struct_of(**extractors))),
    )


def _build_cards_part(layout: DetailLayout, *, content: bool) -> Extractor:
    """Build an extractor for the section cards: their full ``content``, or only the shape of their hours tables."""
    cells = select_all("tr", select_all("td", TEXT if content else EXISTS))
    extractors = {"rows": (layout.hospital_hours, first("table", cells, []))}
    if content:
        list_titles = layout.veterinarians + layout.species_treated
        extractors["items"] = (
            list_titles,
            select_next("ul", select_all("li", TEXT), []),
        )
        extractors["paragraph"] = (
            layout.mission,
            select_next("p", TEXT, NA_PLACEHOLDER),
        )
    return first(
        layout.below_map,
        select_all(
            layout.card, struct_by_title(first(layout.card_title, TEXT), **extractors)
        ),
    )


def _with_failure_reason(
    detail_pages: DataFrame, layout: DetailLayout, *, contacts: bool, content: bool
) -> DataFrame:
    """Add the parsed ``parts``, the 1-based index of the first ``broken_card`` (0 if none) and the failure ``reason``."""
    extractor = struct_of(
        above=_build_contact_part(layout, contacts=contacts),
        cards=_build_cards_part(layout, content=content),
    )
    broken_card_index = "array_position(transform(parts.cards, card -> exists(card.rows, cells -> size(cells) < 2)), true)"
    reason = """
        CASE WHEN parts IS NULL THEN 'no_html'
             WHEN parts.above IS NULL THEN 'no_above_map'
             WHEN parts.above.card IS NULL THEN 'no_card_body'
             WHEN exists(parts.above.card.socials, link -> link.value IS NULL) THEN 'social_without_href'
             WHEN parts.cards IS NULL THEN 'no_below_map'
             WHEN broken_card > 0 THEN 'short_hours_row' END"""
    return (
        with_parts(detail_pages, extractor)
        .withColumn("broken_card", F.expr(f"int({broken_card_index})"))
        .withColumn("reason", F.expr(reason))
    )


def _contact_columns(card_col: str, layout: DetailLayout) -> list[Column]:
    """Return the website, phone and email from ``card_col``: ``N/A`` if missing, null if there is no card."""
    website_link = f"get(filter({card_col}.links, link -> link.href IS NOT NULL AND contains(link.text, ':')), 0)"
    phone_line = f"get(filter({card_col}.lines, line -> contains(line, {sql_literal(layout.phone_label)})), 0)"
    email_href = f"get(filter({card_col}.links.href, href -> contains(href, '{_MAIL_SCHEME}')), 0)"
    values = {
        "website": f"{website_link}.href",
        "phone": f"substring_index({phone_line}, ':', -1)",
        "email": f"replace({email_href}, '{_MAIL_SCHEME}')",
    }
    return [
        strip(
            F.expr(f"if({card_col} IS NULL, NULL, nvl({value}, '{NA_PLACEHOLDER}'))")
        ).alias(name)
        for name, value in values.items()
    ]


def _social_media_column(card_col: str) -> Column:
    all_have_href = F.expr(
        f"forall({card_col}.socials, link -> link.value IS NOT NULL)"
    )
    return F.when(all_have_href, deduplicate_labels(f"{card_col}.socials")).alias(
        "social_media"
    )


def _with_sections(pages: DataFrame, layout: DetailLayout) -> DataFrame:
    """Add a column per section from its last card before any malformed card, or null if there is none."""

    def last_card(titles: tuple[str, ...]) -> str:
        return f"try_element_at(filter(cards, card -> card.title IN ({', '.join(map(sql_literal, titles))})), -1)"

    valid_cards = """CASE WHEN reason IS NULL THEN parts.cards
                         WHEN reason = 'short_hours_row' THEN slice(parts.cards, 1, broken_card - 1) END"""
    to_hours_pair = "cells -> struct(cells[0] AS label, cells[1] AS value)"
    return (
        pages.withColumn("cards", F.expr(valid_cards))
        .selectExpr(
            "*",
            f"{last_card(layout.veterinarians)}.items AS veterinarians",
            f"{last_card(layout.species_treated)}.items AS species_treated",
            f"transform({last_card(layout.hospital_hours)}.rows, {to_hours_pair}) AS hours_lines",
            f"{last_card(layout.mission)}.paragraph AS mission",
        )
        .withColumn("hospital_hours", deduplicate_labels("hours_lines"))
    )


def validate_details(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Return one row per page with ``PAGE_COLUMNS`` and the parse failure ``reason`` (null if valid)."""
    pages = _with_failure_reason(detail_pages, layout, contacts=False, content=False)
    return deduplicate_pages(pages.select(*PAGE_COLUMNS, "reason"))


def parse_details(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT, *keep: str
) -> DataFrame:
    """Parse pages like ``read_details`` but keep duplicates, for callers that deduplicate in their own shuffle."""
    pages = _with_sections(
        _with_failure_reason(detail_pages, layout, contacts=True, content=True), layout
    )
    card_col = "parts.above.card"
    return pages.select(
        *PAGE_COLUMNS,
        "reason",
        *keep,
        *_contact_columns(card_col, layout),
        _social_media_column(card_col),
        *layout.sections,
    )


def read_details(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT, *keep: str
) -> DataFrame:
    """Return the ``validate_details`` output plus ``keep`` and ``PAGE_FIELDS``. Fields after a parse failure are null."""
    return deduplicate_pages(parse_details(detail_pages, layout, *keep))


def extract_contacts(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Extract the website, phone and email from each page that has a contact card."""
    pages = with_parts(detail_pages, _build_contact_part(layout, contacts=True)).filter(
        "parts.card IS NOT NULL"
    )
    return deduplicate_pages(
        pages.select("page_id", *_contact_columns("parts.card", layout))
    )


def extract_social_links(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Return one row per page and social label, skipping pages where any social link has no ``href``."""
    pages = with_parts(detail_pages, _build_contact_part(layout, contacts=False))
    links = deduplicate_pages(
        pages.select("page_id", _social_media_column("parts.card"))
    )
    return explode_with_position(links, "social_media", "pos").selectExpr(
        "page_id", "pos", "item.label", "item.value AS url"
    )


def extract_section_rows(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Return the sections of valid pages in long format: one row per list item, hours entry or mission."""
    pages = _with_sections(
        _with_failure_reason(detail_pages, layout, contacts=False, content=True), layout
    )
    valid_pages = deduplicate_pages(
        pages.select("page_id", "reason", *layout.sections)
    ).filter("reason IS NULL")
    to_unlabelled_pair = "text -> struct(string(NULL) AS label, text AS value)"
    items = {
        "veterinarians": f"transform(veterinarians, {to_unlabelled_pair})",
        "species_treated": f"transform(species_treated, {to_unlabelled_pair})",
        "hospital_hours": "hospital_hours",
        "mission": f"transform(array_compact(array(mission)), {to_unlabelled_pair})",
    }
    sections = [
        f"{sql_literal(titles[0])}, {items[field]}"
        for field, titles in layout.sections.items()
    ]
    by_section = valid_pages.selectExpr(
        "page_id", f"explode(map({', '.join(sections)})) AS (section, items)"
    )
    return explode_with_position(by_section, "items", "pos").select(
        "page_id", "section", "pos", "item.*"
    )


def find_name_mismatches(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Find pages whose heading differs from the requested name, comparing only letters and digits.

    ``contains_asked`` flags mismatches explained by a link whose name contains the requested name.
    """
    pages = with_parts(
        detail_pages, first(layout.above_map, first(layout.hospital_name, TEXT))
    )
    name_cols = strip("hospital_name").alias("asked_name"), F.col("parts").alias(
        "shown_name"
    )
    page_names = pages.select("page_id", "search_page_id", *UNIT_KEY, *name_cols)
    mismatches = page_names.filter(
        normalize_alphanumeric("asked_name") != normalize_alphanumeric("shown_name")
    )
    return deduplicate_pages(mismatches).withColumn(
        "contains_asked", F.contains("shown_name", "asked_name")
    )


def compute_card_title_stats(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Compute each card title's daily page count and share, whether it is in the layout, and its first-seen day."""
    titles = first(
        layout.below_map,
        select_all(layout.card, first(layout.card_title, TEXT, NA_PLACEHOLDER)),
    )
    pages = with_parts(detail_pages, titles).filter("parts IS NOT NULL")
    pages = pages.select(
        "page_id",
        utc_date("captured_at").alias("day"),
        F.array_distinct("parts").alias("titles"),
    )
    # pages_begun counts each page exactly once: under its first title, or a null title if it has none.
    counts = materialize(
        deduplicate_pages(pages)
        .selectExpr("day", "posexplode_outer(titles) AS (position, title)")
        .groupBy("day", "title")
        .agg(
            F.count("*").alias("pages"),
            F.expr("count_if(coalesce(position, 0) = 0) AS pages_begun"),
        )
    )
    daily_totals = counts.groupBy("day").agg(F.sum("pages_begun").alias("all_pages"))
    return join_lookup(
        counts.filter("title IS NOT NULL"), daily_totals, ["day"]
    ).select(
        "day",
        "title",
        "pages",
        F.expr("pages / all_pages AS share"),
        F.col("title").isin(layout.titles).alias("known"),
        F.min("day").over(Window.partitionBy("title")).alias("first_day"),
    )
