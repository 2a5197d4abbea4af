"""Tests for URL parsing, rule matching and the rule-trained classifier. All URLs are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from footfall.llm import queries, url_filter
from footfall.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm import samples
from tests.llm.samples import to_multiset

LONG_PATH = "/" + "x" * 200_000
CASES = {
    "http://WWW.Example.com/en/A?q=/#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "://net/fr/a\nb#/c": ("net", "/fr/a\nb", "net/fr/", BLOCK),
    f"http://a.com{LONG_PATH}": ("a.com", LONG_PATH, "com/", ALLOW),
    "http://a.com": ("a.com", "", None),
    "http://a.com:80/": ("a.com:80", "/", None),
    "ftp://É.org?to=http://b.com/": ("É.org", "", None),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls, page_ids=None):
    columns = {
        "page_id": pa.array(page_ids or range(len(urls)), pa.int64()),
        "url": pa.array(urls, pa.string()),
        "host": pa.array(urls, pa.string()),
    }
    return spark.createDataFrame(
        pa.table({**columns, **samples.make_conflicting_columns(len(urls))})
    )


def test_parses_urls_and_matches_rules(spark):
    rows = sorted(
        url_filter.classify_urls(pages(spark, list(CASES)), queries.URL_RULES).collect()
    )
    for row, expected in zip(rows, CASES.values(), strict=True):
        assert row[1 : 1 + len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1


def test_classifies_unmatched_urls_like_similar_labeled_urls(spark):
    def make_url(index, domain):
        words = samples.generate_text(index, 4, "bb" if index % 2 else "aa").split()
        return f"http://{words[0]}.{domain}/{'-'.join(words[1:])}"

    urls = [
        make_url(n, "org" if n < 200 else ("com", "net")[n % 2]) for n in range(1200)
    ]
    classified_df = url_filter.classify_urls(
        pages(spark, urls), [Rule(ALLOW, "com"), Rule(BLOCK, "net")]
    )
    rows = classified_df.filter("rule IS NULL").collect()
    assert len(rows) == 200
    assert sum((row.verdict == BLOCK) == (row.page_id % 2) for row in rows) >= 190
    assert sum(abs(row.block_probability - row.page_id % 2) for row in rows) < 20


def test_extracts_features_from_query_strings_fragments_and_schemeless_urls(spark):
    def make_url(index, prefix):
        return prefix + samples.generate_text(
            index, 6, "bb" if index % 2 else "aa"
        ).replace(" ", "+")

    prefixes = ["http://a.org/p?q="] * 10 + ["http://a.org/p#"] * 10 + ["a.org/"] * 10
    prefixes += [
        "http://a.com/p?q=",
        "http://a.net/p?q=",
        "http://a.com/p#",
        "http://a.net/p#",
    ] * 100
    pages_df = pages(spark, [make_url(n, prefix) for n, prefix in enumerate(prefixes)])
    classified_df = url_filter.classify_urls(
        pages_df, [Rule(ALLOW, "com"), Rule(BLOCK, "net")]
    )
    rows = sorted(classified_df.filter("rule IS NULL").collect())
    assert [row.verdict for row in rows] == [ALLOW, BLOCK] * 15


def test_join_fallback_for_large_models_matches_broadcast(spark):
    urls = [
        f"http://a.{domain}/{samples.generate_text(n, 1, lang)}"
        for n in range(40)
        for domain, lang in (("com", "aa"), ("net", "bb"), ("org", "bb"))
    ]
    pages_df = pages(spark, [*urls, "", None])
    rules = [Rule(ALLOW, "com"), Rule(BLOCK, "net")]
    broadcast_rows = sorted(url_filter.classify_urls(pages_df, rules).collect())
    joined_rows = sorted(
        url_filter.classify_urls(pages_df, rules, max_grams=200).collect()
    )
    for row, expected in zip(joined_rows, broadcast_rows, strict=True):
        assert tuple(row) == pytest.approx(tuple(expected), abs=1e-9)


@pytest.mark.parametrize("rules", [[], [Rule(BLOCK, "net")]])
def test_allows_unmatched_urls_when_a_training_class_is_missing(spark, rules):
    urls = ["http://a.org/", "http://a.org/", "http://a.org/", "http://b.net/"]
    unmatched_df = url_filter.classify_urls(
        pages(spark, urls, [1, 1, None, 2]), rules
    ).filter("host = 'a.org'")
    assert to_multiset(unmatched_df, "page_id", "verdict", "log_ratio") == {
        (1, ALLOW, 0): 2,
        (None, ALLOW, 0): 1,
    }


def test_empty_input(spark):
    assert url_filter.classify_urls(pages(spark, []), queries.URL_RULES).count() == 0
