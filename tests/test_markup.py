"""Tests for selecting elements in malformed HTML. Most run on Arrow batches and need no Spark session."""

from random import Random

import pyarrow as pa
import pytest

from clinicatlas.functions.markup import (
    EXISTS,
    SOLE_TEXT,
    TEXT,
    attribute,
    select_all,
    first,
    select_next,
    last,
    extract_html,
    extract_batch,
    struct_of,
    struct_by_title,
)
from tests.plain import parse_html


def read(html, extractor):
    # Surround the page with others to check that parser state does not leak between pages in a batch.
    pages = [
        "<div><p><!-- open",
        html,
        None,
        "</p></div><p>other</p><ul><li>other</li></ul>",
    ]
    return extract_batch(pa.array(pages), extractor)[1].as_py()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P> a <b>b</b>\xa0</P>", "a b"),
        ("<p>a<!-- </p> -->b<script>'</p>'</script>c<STYLE>p{}</STYLE>d</p>", "abcd"),
        ("<p>&amp;lt; &copy &#x27;</p>", "&lt; © '"),
        ("<p>&am<b>p;</b></p>", "&amp;"),
        ("<div><p>ends with its parent</div>later", "ends with its parent"),
        ("<p>ends with <b>the page", "ends with the page"),
        ("<p>stray</span> end tag</p>later", "stray end tag"),
        ("<p>1 < 2 > 0 <3</p>", "1 < 2 > 0 <3"),
        ("<p title='a>b<c'>x</p>", "x"),
        ("<p>a<br>b<img src=x/>c</p>later", "abc"),
        ("<p/>later", ""),
        ("<p>cut<a href='", "cut"),
        ("<p>cut<script>var x", "cut"),
        ("<!-- <p>comment</p> --><script><p>script</p></script>", None),
        ("", None),
    ],
)
def test_extracts_first_paragraph_text(html, text):
    assert read(html, first("p", TEXT)) == text


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("x", "x"),
        ("<b><i> x </i></b>", "x"),
        ("<b>x", "x"),
        ("", None),
        (" <b>x</b>", None),
        ("<img>x", None),
        ("<i></i>x", None),
    ],
)
def test_sole_text_requires_no_sibling_nodes(inner, text):
    assert read(f"<div>{inner}</div>", first("div", SOLE_TEXT)) == text


def test_selectors_match_whole_class_names_and_exact_ids():
    html = '<i class="card-x">1</i><i CLASS=" a\ncard">2</i><b class=card>3</b>'
    html += '<b id="Top">4</b><i data-class="card">5</i>'
    matches = {
        selector: read(html, select_all(selector, TEXT))
        for selector in (".card", "b.card", "#top", "#Top, i.card", "[id]")
    }
    assert matches == {
        ".card": ["2", "3"],
        "b.card": ["3"],
        "#top": [],
        "#Top, i.card": ["2", "4"],
        "[id]": ["4"],
    }


def test_unsupported_selector_raises_at_build_time():
    with pytest.raises(ValueError, match="nav a"):
        first("nav a", TEXT)


def test_extracts_attributes_with_any_quoting_style():
    html = """<a href=" a&amp;b ">.</a><A HREF='c"d'>.</A><a href=/e/ x>.</a><a href>.</a><a title="href=f">.</a>"""
    assert read(html, select_all("a", attribute("href"))) == [
        "a&b",
        'c"d',
        "/e/",
        "",
        None,
    ]


def test_select_next_searches_past_element_and_stops_at_page_boundary():
    extractor = last("div", select_next("ul", select_all("li", TEXT), ["none"]))
    assert read("<ul><li>before</ul><div></div><ul><li>after</ul>", extractor) == [
        "after"
    ]
    assert read("<ul><li>before</ul><div></div>", extractor) == ["none"]


def test_within_matches_only_descendant_containers():
    html = "<ul><div><a>1</a><ul><a>2</a><ul><a>3</a></ul></ul><a>4</a></div></ul>"
    assert read(html, first("div", select_all("a", TEXT, within="ul"))) == ["2", "3"]


def test_struct_by_title_extracts_field_only_for_matching_titles():
    extractor = select_all(
        "div",
        struct_by_title(first("h1", TEXT), body=(["A"], first("p", EXISTS, False))),
    )
    cards = read("<div><h1>A</h1></div><div><h1>B</h1><p></div><div></div>", extractor)
    assert cards == [
        {"title": "A", "body": False},
        {"title": "B", "body": None},
        {"title": None, "body": None},
    ]


def test_matches_reference_parser_on_random_tag_soup():
    rng = Random(3)
    fragments = [
        "<div>",
        "<DIV class='k'>",
        "</div>",
        "<b>",
        "</b>",
        "<p>",
        "</p>",
        "<br>",
        "<b/>",
        "<!-- <div> -->",
    ]
    fragments += [
        "x",
        " ",
        "&lt;",
        "é",
        "1 < 2",
        "<script>a</div></script>",
        '<a href="x>y">',
        "</a>",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    extracted = extract_batch(
        pa.array(pages), select_all("div", struct_of(text=TEXT, sole=SOLE_TEXT))
    ).to_pylist()
    for page, actual in zip(pages, extracted):
        expected = [
            {"text": node.text, "sole": node.sole.strip() if node.sole else None}
            for node in parse_html(page).all("div")
        ]
        assert actual == expected, page


def test_malformed_html_does_not_raise_or_affect_other_pages():
    # Fuzz with synthetic, deliberately malformed markup.
    rng = Random(4)
    fragments = [
        *"<<<>>/=\"' !-?&#;\n\0é😀",
        "p",
        "a",
        "<p",
        "<!--",
        "-->",
        "<script",
        "</script>",
        "<!page>",
        " class=k",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    extractor = select_all(
        "p, a, .k",
        struct_of(
            text=TEXT,
            sole=SOLE_TEXT,
            classes=attribute("class"),
            next=select_next("p", TEXT),
        ),
    )
    per_page_results = [
        extract_batch(pa.array([page]), extractor)[0].as_py() for page in pages
    ]
    assert (
        any(per_page_results)
        and extract_batch(pa.array(pages), extractor).to_pylist() == per_page_results
    )


def test_decodes_very_long_numeric_character_references():
    assert (
        read(f"<p>&#{'1' * 5000};&#{'0' * 5000}65;</p>", first("p", TEXT)) == "\ufffdA"
    )


def test_handles_deep_nesting_with_many_unmatched_end_tags():
    assert (
        read(
            "<p>" + "<b>" * 50_000 + "deep" + "</i>" * 50_000 + "</p>", first("p", TEXT)
        )
        == "deep"
    )


def test_invalid_utf8_does_not_fail_job(spark):
    pages_df = spark.sql("SELECT concat('<p>a', CAST(X'FF' AS STRING), '</p>') AS html")
    assert (
        pages_df.select(extract_html("html", first("p", TEXT))).first()[0] == "a\ufffd"
    )
