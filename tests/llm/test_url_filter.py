"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    BloomFilter,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, host int, verdict int, block int"
RULES = [UrlRule(BLOCK, "test"), UrlRule(ALLOW, "shop.test", "/en/")]


def make_pages_df(spark, count):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://a.test/', id) AS url"
    )


def test_longest_matching_rule_takes_precedence_with_blocklist_fallback(spark):
    cases = [
        ("HTTP://M.Shop.TEST/en/A?x#y", "m.shop.test", "/en/A", "shop.test/en/", ALLOW),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", BLOCK),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", BLOCK),
        ("http://shop.test?to=/en/", "shop.test", "", None, ALLOW),
        ("x://É.contest/a://b\n/c", "É.contest", "/a://b\n/c", None, ALLOW),
        ("https://www.bad.example/p/?utm_x=1", "www.bad.example", "/p/", None, BLOCK),
        (
            "http://bad.example/" + "p" * 99_999,
            "bad.example",
            "/" + "p" * 99_999,
            None,
            ALLOW,
        ),
        *[(url, "", "", None, ALLOW) for url in (None, "", "bad.example/p")],
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)] * 2
    )
    blocklist = [
        "http://bad.example/p",
        "http://bad.example/p",
        cases[0][0],
        None,
        "no url",
    ]
    classified_df = classify_urls(
        pages_df, make_df(spark, "url string", [(url,) for url in blocklist]), RULES
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)] * 2
    assert_same_rows(classified_df.drop("canonical", "listed"), expected)
    assert not re.search("Python|Arrow", get_physical_plan(classified_df))


def test_equivalent_urls_have_same_canonical_form(spark):
    urls = [
        "http://a.test/p?x=1&y=2",
        "HTTPS://me@WWW.A.test.:443//p/index.html?y=2&utm_source=feed&&x=1#top",
        "ftp://a.test:80/p/?x=1&y=2&fbclid",
    ]
    canonical_df = make_df(spark, "url string", [(url,) for url in urls]).select(
        canonical_url(F.col("url"))
    )
    assert set(collect_sorted_rows(canonical_df)) == {("a.test/p?x=1&y=2",)}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = make_pages_df(spark, 60_000)
    bloom = BloomFilter(
        pages_df.filter("page_id < 10000"), "url", bits_per_key=16, max_blocks=1000
    )
    hits_by_membership = (
        bloom.probe(pages_df, "possible")
        .filter("possible")
        .groupBy(F.expr("page_id < 10000"))
    )
    counts = dict(hits_by_membership.count().collect())
    assert counts[True] == 10_000 and 0 < counts[False] < 250


@pytest.mark.usefixtures("no_broadcasts")
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = make_pages_df(spark, 6000)
    classified_df = classify_urls(
        pages_df, pages_df.filter("page_id % 3 = 0"), max_blocks=1
    )
    expected = [(n, ALLOW if n % 3 else BLOCK) for n in range(6000)]
    assert collect_sorted_rows(classified_df.select("page_id", "verdict")) == expected


def test_handles_empty_pages_or_empty_blocklist(spark):
    pages_df = make_pages_df(spark, 1)
    assert classify_urls(pages_df.limit(0), pages_df).isEmpty()
    assert classify_urls(pages_df, pages_df.limit(0)).first().verdict == ALLOW
