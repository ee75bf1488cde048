"""Tests for configurable layouts and for learning a new layout after a site redesign."""

from clinicatlas import plans
from clinicatlas.layouts import SearchLayout, WebLayout
from clinicatlas.operators import details, listings, pages, repair
from tests.helpers import (
    assert_same_rows,
    noon_plus,
    append_input_files,
    load,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.plain import ReferenceJobs

REDESIGN = {
    "hospitalLocatorDetailsAboveMap": "top",
    "HospitalLocatorDetailsBelowMap": "bottom",
    "card-body": "contact",
    "socials1-items": "networks",
    "card-header": "tile-title",
    '"card"': '"tile"',
    "Veterinarians": "Our Team",
    "Mission": "About Us",
}


def make_hospital_page(hospital_id: int, replacements: dict[str, str]) -> str:
    """Build a synthetic hospital detail page and apply the given string replacements."""
    cards = {
        "Veterinarians": f"<ul><li>Dr. {hospital_id}</li></ul>",
        "Species Treated": "<ul><li>Cats</li></ul>",
        "Mission": f"<p>Care since {1900 + hospital_id}</p>",
        "Payment": "<ul><li>Cash</li></ul>",
    }
    html = (
        '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body">'
        f'<a href="mailto:{hospital_id}@vet.example">mail</a>'
        f'<ul class="socials1-items"><li><a href="/{hospital_id}">Net</a></li></ul></div></div>'
        '<div id="HospitalLocatorDetailsBelowMap">'
        + "".join(
            f'<div class="card"><h3 class="card-header">{title}</h3>{body}</div>'
            for title, body in cards.items()
        )
    )
    for old, new in replacements.items():
        html = html.replace(old, new)
    return html


def test_learned_layout_parses_redesigned_pages_of_unseen_hospitals(spark):
    def make_captures(
        hospital_ids: range, day: int, replacements: dict[str, str]
    ) -> list[dict]:
        return [
            {
                "url": f"/{n}",
                "captured_at": noon_plus(days=day),
                "html": make_hospital_page(n, replacements),
            }
            for n in hospital_ids
        ]

    repairs = repair.propose_repairs(
        table(
            spark,
            "detail_pages",
            make_captures(range(9), 0, {}) + make_captures(range(6), 1, REDESIGN),
        )
    )
    assert dict(
        collect_sorted_tuples(repairs.filter("accepted"), "setting", "new_rule")
    ) == {
        "above_map": "#top",
        "below_map": "#bottom",
        "contact_card": ".contact",
        "social_list": ".networks",
        "card": ".tile",
        "card_title": ".tile-title",
        "veterinarians": "Our Team",
        "mission": "About Us",
    }
    original_df, redesigned_df = (
        table(spark, "detail_pages", make_captures(range(20, 25), 2, replacements))
        for replacements in ({}, REDESIGN)
    )
    layout = repair.repaired_layout(repairs)
    assert collect_sorted_tuples(
        details.read_details(redesigned_df, layout)
    ) == collect_sorted_tuples(details.read_details(original_df))
    assert collect_sorted_tuples(
        details.read_details(original_df, layout)
    ) == collect_sorted_tuples(details.read_details(original_df))


def test_detects_renamed_card_titles_in_sample(spark, sample_dir):
    accepted_df = plans.extraction_rule_repair(spark, sample_dir).filter("accepted")
    assert collect_sorted_tuples(accepted_df, "old_rule", "new_rule") == [
        ("Hospital Hours", "Opening Hours"),
        ("Veterinarians", "Our Doctors"),
    ]


def test_repaired_records_match_records_parsed_with_original_titles(
    spark, sample_dir, tmp_path
):
    def restore_titles(html: str | None) -> str | None:
        return html and html.replace("Our Doctors", "Veterinarians").replace(
            "Opening Hours", "Hospital Hours"
        )

    restored_pages = [
        {**page, "html": restore_titles(page["html"])}
        for page in load(sample_dir, "detail_pages")
    ]
    assert restored_pages != load(sample_dir, "detail_pages")
    expected = ReferenceJobs(
        append_input_files(tmp_path, detail_pages=restored_pages)
    ).detail_records()
    assert_same_rows(
        collect_dicts(plans.repaired_detail_records(spark, sample_dir)), expected
    )


def test_learns_all_concurrent_title_and_layout_variants(spark, tmp_path):
    def make_variant_replacements(hospital_id: int) -> dict[str, str]:
        block = f'id="outer{hospital_id % 3}"><div id="top{hospital_id % 3}"'
        return {
            "Veterinarians": f"Team {hospital_id % 12}",
            'id="hospitalLocatorDetailsAboveMap"': block,
        }

    original_pages = [
        {"url": f"/{n}", "html": make_hospital_page(n, {})} for n in range(48)
    ]
    revisit_pages = [
        {
            "url": f"/{n}",
            "captured_at": noon_plus(days=30),
            "html": make_hospital_page(n, make_variant_replacements(n)),
        }
        for n in range(60)
    ]
    result_df = plans.revisit_records(
        spark,
        append_input_files(
            tmp_path, detail_pages=original_pages, revisit_pages=revisit_pages
        ),
    )
    expected = [(f"/{n}", None, f"{n}@vet.example", (f"Dr. {n}",)) for n in range(60)]
    assert_same_rows(
        collect_sorted_tuples(result_df, "url", "reason", "email", "veterinarians"),
        expected,
    )


def test_most_sample_revisit_records_match_previous_values(spark, sample_dir):
    reference = ReferenceJobs(sample_dir)
    previous_by_url = {
        page["url"]: page["fields"]
        for page in reference.details
        if page["url"] and not page["reason"]
    }
    records = collect_dicts(plans.revisit_records(spark, sample_dir))
    assert len(records) == len(reference.distinct("revisit_pages", "page_id"))
    for field in ("email", "veterinarians", "species_treated", "mission"):
        matches = [
            row[field] == previous_by_url[row["url"]][field]
            for row in records
            if field in previous_by_url.get(row["url"], ())
        ]
        assert sum(matches) > 0.7 * len(matches) > 100, field


def test_parses_listings_with_custom_search_layout(spark):
    layout = SearchLayout(
        panel="h1",
        results_list="ol",
        locations_pattern=r"pins\((\[.*\])\)",
        verdicts=(("Hits", "yes"),),
    )
    pages_df = table(
        spark,
        "search_pages",
        [{"html": '<h1>Hits</h1><ol></ol><script>pins([{"name": "Oak"}])</script>'}],
    )
    assert collect_sorted_tuples(
        listings.explode_listings(listings.read_listings(pages_df, layout), "outcome"),
        "outcome",
        "name",
    ) == [("yes", "Oak")]


def test_web_extraction_rules_are_configurable(spark):
    layout = WebLayout(
        texts={"price": "b.price", "note": "aside"},
        script_values={"sku": "sku=(\\w*)"},
        link_container="#menu",
    )
    pages_df = table(
        spark,
        "pages",
        [
            {
                "html": '<b class="price">9</b><a>x</a><p id="menu"><a href="/">Home</a></p>sku=;'
            }
        ],
    )
    assert collect_sorted_tuples(
        pages.extract_page_fields(pages_df, layout), "price", "note", "sku"
    ) == [("9", "N/A", "")]
    assert collect_sorted_tuples(pages.extract_page_links(pages_df, layout)) == [
        (1, 1, "Home", "/")
    ]
