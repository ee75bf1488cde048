"""Tests for URL canonicalization and filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from clinicatlas.llm.urls import Blocklist, UrlRule, canonical_url, classify_urls
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    assert_native_plan,
    get_physical_plan,
    with_conflicting_columns,
)


def urls(spark, values):
    return make_df(spark, "url string", [(url,) for url in values])


def test_url_variants_normalize_to_canonical_form(spark):
    cases = {
        "HTTPS://user@WWW.Shop.test.:443/A/?utm_source=x&b=2&a=1#top": "shop.test/A?a=1&b=2",
        "http://shop.test/A?a=1&&b=2&gclid=9": "shop.test/A?a=1&b=2",
        "http://shop.test:8080/": "shop.test:8080",
        "http://shop.test?#?x": "shop.test",
        "shop.test/A": None,
        None: None,
    }
    assert (
        dict(
            collect_sorted_tuples(
                urls(spark, cases).select("url", canonical_url("url").alias("form"))
            )
        )
        == cases
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "shop.test", "/es/"),
        UrlRule("allow", "a.shop.test", "/es/"),
    ]
    blocklist = Blocklist(
        urls(
            spark,
            [
                "http://bad.example/x",
                "http://bad.example/x/",
                "http://shop.test/",
                None,
            ],
        )
    )
    cases = [
        ("http://SHOP.test/es/1?q=/", "shop.test", "/es/1", "shop.test/es/", "block"),
        (
            "http://b.a.shop.test/es/",
            "b.a.shop.test",
            "/es/",
            "a.shop.test/es/",
            "allow",
        ),
        ("http://myshop.test/es/", "myshop.test", "/es/", "test/", "allow"),
        ("http://shop.test/", "shop.test", "/", "test/", "allow"),
        ("http://shop.test#/es/", "shop.test", "", None, "block"),
        ("https://www.bad.example/x#y", "www.bad.example", "/x", None, "block"),
        ("https://www.bad.example/x#y", "www.bad.example", "/x", None, "block"),
        ("x://É.example/a\n/b://c", "É.example", "/a\n/b://c", None, "allow"),
        ("http://h/" + "a" * 10**5, "h", "/" + "a" * 10**5, None, "allow"),
        *((url, "", "", None, "allow") for url in ("bad.example/x", "", None)),
    ]
    urls_df = with_conflicting_columns(urls(spark, [case[0] for case in cases]))
    result_df = classify_urls(
        urls_df.withColumns({"host": F.lit(1), "listed": F.lit(1)}), rules, blocklist
    )
    assert_native_plan(result_df)
    assert set(urls_df.columns) < set(result_df.columns)
    assert_same_rows(
        collect_dicts(result_df.select("url", "host", "path", "rule", "verdict")), cases
    )


@pytest.mark.parametrize(
    ("bits_per_url", "broadcast_bytes", "false_hits"),
    [(16, 2**20, range(60)), (2, 0, range(5000, 18_000))],
)
def test_exact_join_removes_bloom_filter_false_positives(
    spark, bits_per_url, broadcast_bytes, false_hits
):
    urls_df = spark.range(20_000).selectExpr(
        "id", "concat('http://a.test/', id) AS url"
    )
    blocklist = Blocklist(urls_df.filter("id < 2000"), bits_per_url, broadcast_bytes)
    assert blocklist.probe(urls_df).filter("possible").count() - 2000 in false_hits
    marked_df = blocklist.mark(urls_df)
    assert "HashJoin" in get_physical_plan(marked_df)
    assert sorted(collect_sorted_tuples(marked_df, "id", "listed")) == [
        (n, n < 2000) for n in range(20_000)
    ]


def test_handles_empty_blocklist_rules_and_input(spark):
    empty_blocklist = Blocklist(urls(spark, []))
    assert collect_sorted_tuples(
        classify_urls(urls(spark, ["http://a.test/"]), [], empty_blocklist),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert classify_urls(urls(spark, []), [], empty_blocklist).isEmpty()
