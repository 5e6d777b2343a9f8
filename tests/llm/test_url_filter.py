"""Tests for URL filtering rules, using synthetic URLs."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    run_sql,
    count_by_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, collect_rows
from wardlens.llm import url_filter
from wardlens.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from wardlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df

DEEP_HOST = "a." * 5_000 + "example.com"
LONG_PATH = "/de/" + "x/" * 100_000

CASES = {
    "https://WWW.Example.NET/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "https://example.net": ("example.net", "", None, ALLOW),
    "https://example.net?/en/": ("example.net", "", None, ALLOW),
    "https://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "x://É.org/fr/é://example.net/": (
        "É.org",
        "/fr/é://example.net/",
        "org/fr/",
        ALLOW,
    ),
    "://net/\n": ("net", "/\n", "net/", BLOCK),
    f"http://{DEEP_HOST}{LONG_PATH}": (DEEP_HOST, LONG_PATH, "example.com/de/", BLOCK),
    "example.net/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_parses_and_classifies_example_urls(spark, settings):
    rows = [*enumerate(CASES), (0, next(iter(CASES))), (None, "://net/\n")]
    with configured(spark, settings):
        classified_df = classify_urls(
            make_pages_df(spark, rows), create_rules_df(spark, URL_RULES)
        )
        assert count_by_columns(classified_df, *classified_df.columns) == Counter(
            (page_id, *CASES[url]) for page_id, url in rows
        )


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [
        *(Rule(BLOCK, "b.c", "/xy"), Rule(ALLOW, "A.b.c", "/")),
        *(Rule(ALLOW, "both", None), Rule(BLOCK, "both"), Rule(BLOCK, "both")),
        *(Rule(ALLOW, None), Rule(ALLOW, ""), Rule(None, "z"), Rule(ALLOW, "z", "z")),
    ]
    urls = ["http://a.b.c/xyz", "http://both", "http://z/", "http://zz", None]
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(urls)),
        create_rules_df(spark, rules),
        default=BLOCK,
    )
    assert set(count_by_columns(classified_df, "page_id", "rule", "verdict")) == {
        (0, "a.b.c/", ALLOW),
        (1, "both", BLOCK),
        *((page_id, None, BLOCK) for page_id in (2, 3, 4)),
    }


def test_full_digest_resolves_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rules_df = create_rules_df(
        spark, (Rule(BLOCK, f"site{n}.test") for n in range(0, 1_000, 2))
    )
    classified_df = classify_urls(
        make_pages_df(spark, ((n, f"http://site{n}.test/") for n in range(1_000))),
        rules_df,
    )
    assert dict(classified_df.select("page_id", "rule").collect()) == {
        n: None if n % 2 else f"site{n}.test" for n in range(1_000)
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_rows(
            classify_urls(make_pages_df(spark, []), create_rules_df(spark, URL_RULES))
        )
        == []
    )
    unmatched_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.net/")]), create_rules_df(spark, [])
    )
    assert count_by_columns(unmatched_df, "rule", "verdict") == {(None, ALLOW): 1}


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(URL_VERDICTS_SQL, medium_data, "pages")
    assert_same_rows(collect_rows(url_verdicts(spark, medium_data)), expected)
