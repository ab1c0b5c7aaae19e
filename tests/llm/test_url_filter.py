"""Tests for URL filtering by site rules and vocabulary. All URLs are synthetic."""

from riskframe.llm.queries import SITE_RULES, url_verdicts
from riskframe.llm.sql import load_sql
from riskframe.llm.url_filter import UrlVocabulary, classify_urls
from tests.helpers import assert_same_rows, make_df, run_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows


def run_url_filter(spark, urls, *filter_args):
    pages = make_df(spark, "page_id long, url string", list(enumerate(urls)))
    return sorted(classify_urls(pages, *filter_args).collect())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://xxx.com/": ("xxx.com", "/", "com/", "allow"),
        "http://xxx.com?/": ("xxx.com", "", None, "block"),
        "x://É.net/es/?to=http://a.com/": ("É.net", "/es/", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in run_url_filter(spark, cases, SITE_RULES)] == list(
        cases.values()
    )


def test_blocks_urls_with_one_strict_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.org/PORN2": "block",
        "http://a.org/%70orn": "block",
        "http://free-bets.org/": "block",
        "http://cheappills.org/": "block",
        "http://a.org/?q=casino+poker": "block",
        "http://casino.org/casino/casino": "allow",
        "http://free.org/cheap": "allow",
        "http://essex.org/alphabets/freedom": "allow",
        "http://specialist.org/sextant-betstone": "allow",
    }
    assert [row.verdict for row in run_url_filter(spark, cases)] == list(cases.values())


def test_uses_custom_vocabulary_weights(spark):
    vocabulary = UrlVocabulary(
        frozenset(), {"red": 5, "Blue": 1, "green": 1}, soft_limit=3
    )
    rows = run_url_filter(
        spark, ["a://red", "a://red/blue", "a://blue/green"], (), vocabulary
    )
    assert [(row.verdict, row.soft_weight) for row in rows] == [
        ("allow", 5),
        ("block", 6),
        ("allow", 2),
    ]
    assert (
        run_url_filter(spark, ["a://xxx"], (), UrlVocabulary(frozenset(), {}))[
            0
        ].verdict
        == "allow"
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, ""),
        (1, ""),
        (None, None),
        (2, "http://a.org/" + "a" * 500_000 + "/xxx"),
    ]
    pages = make_df(spark, "page_id long, url string", rows)
    pages = pages.selectExpr(
        "*", *(f"0 AS {name}" for name in [*CONFLICTING_COLUMNS, "host", "verdict"])
    )
    verdicts = classify_urls(pages, SITE_RULES).select("page_id", "verdict").collect()
    assert sort_rows(verdicts) == [
        (1, "allow"),
        (1, "allow"),
        (2, "block"),
        (None, "allow"),
    ]
    assert run_url_filter(spark, []) == []


def test_query_site_rules_match_reference_sql(spark, small_dir):
    rule_verdicts = url_verdicts(spark, small_dir).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict) AS rule_verdict",
    )
    assert_same_rows(rule_verdicts, run_sql(small_dir, load_sql("site_rules")))
