"""Test URL filtering by rules and weighted vocabulary. All URLs are synthetic."""

import pytest

from foliowalk.llm.queries import URL_RULES, url_verdicts
from foliowalk.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from foliowalk.storage.workspace import literal_table
from tests.llm.corpus import assert_columns_preserved, read_rows, with_clashing_columns


def run_url_filter(spark, urls, *columns, **options):
    rows = classify_urls(
        literal_table(spark, [(url,) for url in urls], "url string"), **options
    ).collect()
    assert len(rows) == len(urls)
    return {row.url: tuple(row[column] for column in columns) for row in rows}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://a.com": ("a.com", "", None, "allow"),
        "http://EXAMPLE.com/en/1?x=/y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(
            spark, list(expected), "host", "path", "rule", "verdict", rules=URL_RULES
        )
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    vocabulary = UrlVocabulary(
        strict=["casino"], soft={"sex": 1.0, "free": 0.3, "win": 0.3, "click here": 0.7}
    )
    expected = {
        "http://CASINO777.org/": (["casino"], [], "block"),
        "http://a.org/%63asino": (["casino"], [], "block"),
        "http://essex.org/casinos/écasino/freedom": ([], [], "allow"),
        "http://a.org/sex/sex/sex": ([], ["sex"], "allow"),
        "http://free.org/win": ([], ["free", "win"], "allow"),
        "http://free.org/?Click__here": ([], ["click here", "free"], "block"),
        "http://a.org/" + "a" * 3_000_000 + "/casino": (["casino"], [], "block"),
    }
    assert (
        run_url_filter(
            spark,
            list(expected),
            "strict_hits",
            "soft_hits",
            "verdict",
            vocabulary=vocabulary,
        )
        == expected
    )


def test_handles_rule_ties_duplicates_and_empty_input(spark):
    rules = [UrlRule("block", "a.org", "/"), UrlRule("allow", "org", "/xy")]
    actual = run_url_filter(
        spark,
        ["http://a.org/xy"] * 2,
        "rule",
        rules=rules,
        vocabulary=UrlVocabulary([], {}),
    )
    assert actual == {"http://a.org/xy": ("a.org/",)}
    assert run_url_filter(spark, []) == {}
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")


def test_overwrites_output_columns_and_preserves_others(spark):
    pages = literal_table(spark, [("http://a.org/",)], "url string")
    result = classify_urls(with_clashing_columns(pages, "host", "VERDICT", "soft_hits"))
    assert_columns_preserved(result)
    assert tuple(result.select("host", "verdict", "soft_hits").first()) == (
        "a.org",
        "allow",
        [],
    )


def test_classifies_every_sample_page(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        row["page_id"] for row in read_rows(sample_dir, "pages")
    )
    assert {row.verdict for row in actual} == {"allow", "block"}
