"""Infer which new titles, ids and classes replace a layout's selectors after a site redesign.

A redesign changes the markup but leaves a hospital's content mostly intact, so each element is
fingerprinted by its content. When a rule matches nothing on a page, and an unknown title, id or class
wraps the content that the rule previously matched for that hospital, the hospital votes for that selector.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.markup import (
    SOLE_TEXT,
    TEXT,
    attribute,
    select_all,
    first,
    struct_of,
)
from clinicatlas.functions.text import strip
from clinicatlas.functions.times import utc_date
from clinicatlas.layouts import DETAIL_LAYOUT, DetailLayout
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.pages import deduplicate_pages, with_parts
from clinicatlas.sources.scratch import materialize

# Minimum number, and minimum fraction, of compared hospitals that must agree to accept a replacement.
MIN_HOSPITALS = 3
MIN_AGREEMENT = 0.6
# The layout is serialized with every task, so cap the number of rules added to it.
_MAX_LAYOUT_RULES = 10_000

_RULE_KEY = ["setting", "sign"]
_SELECTOR_SETTINGS = (
    "above_map",
    "contact_card",
    "social_list",
    "below_map",
    "card",
    "card_title",
)

_ELEMENTS = select_all(
    "[id], [class]",
    struct_of(
        id=attribute("id"),
        classes=attribute("class"),
        heading=first(
            "[class], h1, h2, h3, h4, h5, h6",
            struct_of(classes=attribute("class"), title=SOLE_TEXT),
        ),
        content=select_all("li, td, p, a", TEXT),
    ),
)
# Selectors that could identify each element. Each entry in ``signs`` has the format ``<kind>:<text>``.
_SELECTORS_SQL = r"""
    transform(filter(parts, element -> size(element.content) > 0), (element, element_no) -> struct(
        element_no,
        xxhash64(element.content) AS fingerprint,
        concat(
            array_compact(array('id:#' || element.id, 'title:' || element.heading.title)),
            transform(regexp_extract_all(nvl(element.classes, ''), '\\S+', 0), word -> 'class:.' || word),
            transform(regexp_extract_all(nvl2(element.heading.title, nvl(element.heading.classes, ''), ''), '\\S+', 0),
                      word -> 'heading:.' || word)
        ) AS signs))"""


def _get_known_selectors(layout: DetailLayout) -> dict[str, str]:
    """Map each selector in the layout to the name of its setting."""
    selectors = {
        f"title:{title}": setting
        for setting, titles in layout.sections.items()
        for title in titles
    }
    for setting in _SELECTOR_SETTINGS:
        for selector in getattr(layout, setting).split(","):
            prefix = "#" if "#" in selector else "."
            kind = (
                "heading"
                if setting == "card_title"
                else "id" if prefix == "#" else "class"
            )
            selectors[f"{kind}:{prefix}{selector.strip().partition(prefix)[2]}"] = (
                setting
            )
    return selectors


def _constant_map(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def _extract_page_selectors(
    detail_pages: DataFrame, known_selectors: dict[str, str]
) -> DataFrame:
    """Return one row per page, element and selector, with its ``setting`` and the page's ``failing`` settings."""
    setting_by_selector = _constant_map(known_selectors)
    pages = with_parts(detail_pages, _ELEMENTS).select(
        "page_id",
        F.coalesce("url", strip("hospital_name")).alias("hospital"),
        "captured_at",
        F.expr(_SELECTORS_SQL).alias("elements"),
    )
    matched_settings = F.transform(
        F.flatten("elements.signs"),
        lambda selector: F.try_element_at(setting_by_selector, selector),
    )
    return (
        materialize(
            deduplicate_pages(pages).withColumn(
                "failing",
                F.array_except(F.map_values(setting_by_selector), matched_settings),
            )
        )
        .selectExpr("page_id", "hospital", "captured_at", "failing", "inline(elements)")
        .withColumn("sign", F.explode("signs"))
        .withColumn("setting", F.try_element_at(setting_by_selector, F.col("sign")))
    )


def _compute_selector_votes(
    page_selectors: DataFrame, known_selectors: dict[str, str]
) -> DataFrame:
    """Check whether unknown selectors wrap the content that a failing setting previously matched.

    Returns one row per failing setting, unknown selector of the same kind, and hospital.
    """
    content_matches = (
        page_selectors.filter("setting IS NOT NULL")
        .groupBy("hospital", "setting", "fingerprint")
        .agg(F.min("captured_at").alias("found_at"))
    )
    first_matches = content_matches.groupBy("hospital", "setting").agg(
        F.min("found_at").alias("worked_at")
    )
    kind_by_setting = _constant_map(
        {
            setting: selector.partition(":")[0]
            for selector, setting in known_selectors.items()
        }
    )
    candidates = (
        page_selectors.filter("setting IS NULL")
        .withColumn("setting", F.explode("failing"))
        .filter(F.substring_index("sign", ":", 1) == kind_by_setting[F.col("setting")])
    )
    return (
        join_lookup(
            join_lookup(
                candidates, content_matches, ["hospital", "setting", "fingerprint"]
            ),
            first_matches,
            ["hospital", "setting"],
        )
        .groupBy("setting", "sign", "hospital")
        .agg(
            F.min("captured_at").alias("first_at"),
            F.count_distinct("page_id").alias("pages"),
            F.expr("bool_or(worked_at < captured_at) AS compared"),
            F.expr("bool_or(found_at < captured_at) AS agrees"),
            F.expr(
                "max(element_no) FILTER (WHERE found_at < captured_at) AS element_no"
            ),
        )
    )


def union_detail_pages(earlier_pages: DataFrame, later_pages: DataFrame) -> DataFrame:
    """Union two tables of hospital pages for ``propose_repairs``, tagging ids by table to avoid collisions."""
    tagged_earlier, tagged_later = (
        pages.withColumn(
            "page_id", F.struct(F.lit(table_index).alias("table"), "page_id")
        )
        for table_index, pages in enumerate((earlier_pages, later_pages))
    )
    return tagged_earlier.unionByName(tagged_later).filter(
        "coalesce(url, hospital_name) IS NOT NULL"
    )


def propose_repairs(
    detail_pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Return one row per layout ``setting`` and ``new_rule`` that at least one hospital votes for.

    ``pages`` counts the pages that match the new rule but not the old one, starting on ``first_day``.
    ``hospitals`` counts the hospitals on those pages for which the old rule previously matched, and
    ``agreeing`` counts those whose content is the same under both rules.

    Every title with enough support is ``accepted``. Nested elements wrap the same content, so an id or
    class must also be the top candidate for enough hospitals. If several designs are live at once,
    this keeps one selector per design.
    """
    known_selectors = _get_known_selectors(layout)
    old_rule_by_setting = _constant_map(
        {
            setting: selector.partition(":")[2]
            for selector, setting in reversed(known_selectors.items())
        }
    )
    votes = materialize(
        _compute_selector_votes(
            _extract_page_selectors(detail_pages, known_selectors), known_selectors
        )
    )
    support = (
        votes.groupBy(*_RULE_KEY)
        .agg(
            utc_date(F.min("first_at")).alias("first_day"),
            F.sum("pages").alias("pages"),
            F.count_if("compared").alias("hospitals"),
            F.count_if("agrees").alias("agreeing"),
        )
        .filter("agreeing > 0")
        .withColumn(
            "supported",
            F.expr(
                f"agreeing >= {MIN_HOSPITALS} AND agreeing >= {MIN_AGREEMENT} * hospitals"
            ),
        )
    )
    # Rank selectors first seen on the same page of a hospital by support; break ties by innermost element.
    candidates = join_lookup(
        votes.filter("agrees"),
        support.filter("supported").select(*_RULE_KEY, "agreeing"),
        _RULE_KEY,
        "inner",
    )
    best_selector = F.max_by("sign", F.struct("agreeing", "element_no", "sign")).alias(
        "sign"
    )
    top_candidates = candidates.groupBy("setting", "hospital", "first_at").agg(
        best_selector
    )
    top_candidate_counts = top_candidates.groupBy(*_RULE_KEY).agg(
        F.count_distinct("hospital").alias("favoured_by")
    )
    return (
        support.join(top_candidate_counts, _RULE_KEY, "left")
        .withColumn("old_rule", old_rule_by_setting[F.col("setting")])
        .selectExpr(
            "setting",
            "old_rule",
            "substr(sign, instr(sign, ':') + 1) AS new_rule",
            "first_day",
            "pages",
            "hospitals",
            "agreeing",
            "agreeing / hospitals AS agreement",
            f"supported AND (startswith(sign, 'title:') OR nvl(favoured_by, 0) >= {MIN_HOSPITALS}) AS accepted",
        )
    )


def repaired_layout(
    repairs: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DetailLayout:
    """Return the layout extended with all accepted ``repairs``, so it parses both old and new pages.

    Raises ``ValueError`` rather than dropping rules if too many were accepted.
    """
    accepted_rules = (
        repairs.filter("accepted")
        .select("setting", "new_rule")
        .take(_MAX_LAYOUT_RULES + 1)
    )
    if len(accepted_rules) > _MAX_LAYOUT_RULES:
        raise ValueError(
            f"More than {_MAX_LAYOUT_RULES} rules were accepted; choose among them before applying them."
        )
    for setting, new_rule in sorted(accepted_rules):
        old_rules = getattr(layout, setting)
        layout = replace(
            layout,
            **{
                setting: (
                    f"{old_rules}, {new_rule}"
                    if isinstance(old_rules, str)
                    else (*old_rules, new_rule)
                )
            },
        )
    return layout
