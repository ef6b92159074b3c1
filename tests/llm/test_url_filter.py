"""Tests for URL rules against hand-computed cases and a brute-force matcher. All URLs are made up."""

from fnmatch import fnmatchcase
from random import Random

import pytest

from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import write_tables, make_df, table
from tracemill.llm.queries import url_verdicts
from tracemill.llm.url_filter import Rule, RuleIndex, classify_urls
from tracemill.plans.plain_sql import load_sql

PAGE_SCHEMA = "page_id long, url string"

CASES = {
    "HTTP://WWW.Example.NET/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://example.net?x=/en/": ("example.net", "", None, "allow"),
    "https://example.net:8080/": ("example.net:8080", "/", None, "allow"),
    "https://a.example.com/de": ("a.example.com", "/de", None, "allow"),
    "https://example.com/x.net/\n": ("example.com", "/x.net/\n", None, "allow"),
    "https://Éxample.com/de/": ("Éxample.com", "/de/", None, "allow"),
    "https://best-casino.example.com/": ("best-casino.example.com", "/", None, "block"),
    "https://best-casino.example.org/fr/": (
        "best-casino.example.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    f"x://example.com/de/{'a/' * 50_000}": (
        "example.com",
        f"/de/{'a/' * 50_000}",
        "example.com/de/",
        "block",
    ),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_and_verdicts(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=table(enumerate(CASES), PAGE_SCHEMA))
    result_df = url_verdicts(spark, data_dir)
    assert [row[1:5] for row in collect_sorted_tuples(result_df)] == list(
        CASES.values()
    )
    assert_matches_sql(result_df, load_sql("tracemill.llm", "url_verdicts"), data_dir)


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        url_verdicts(spark, sample_dir),
        load_sql("tracemill.llm", "url_verdicts"),
        sample_dir,
    )


def test_rule_is_indexed_only_by_its_rarest_complete_token():
    rule = Rule("ads.example.com/*/top/ban", "block")
    tokenless_rule = Rule("*track*", "block")
    index = RuleIndex(
        [rule, tokenless_rule], {"com": 900, "example": 500, "ads": 20, "top": 3}
    )
    assert rule.tokens() == ["ads", "example", "com", "top"]
    assert index.candidates("ads.example.com/en/side/banner") == [tokenless_rule]
    assert index.candidates("example.org/top") == [rule, tokenless_rule]


def test_index_lookup_matches_brute_force():
    rng = Random(0)

    def generate_url(words: list[str]) -> str:
        host = "".join(
            rng.choice(words) + rng.choice("..-") for _ in range(rng.randint(1, 3))
        )[:-1]
        return "/".join([host, *rng.choices([*words, ""], k=rng.randint(0, 2))])

    def matches_url(rule: Rule, url: str) -> bool:
        (host, slash, path), (url_host, url_slash, url_path) = rule.pattern.partition(
            "/"
        ), url.partition("/")
        in_domain = fnmatchcase(url_host, host) or fnmatchcase(url_host, f"*.{host}")
        return in_domain and fnmatchcase(url_slash + url_path, f"{slash}{path}*")

    words = ["a", "ab", "b", "ba", "c"]
    rules = [
        Rule(generate_url([*words, "a*", "*b"]), rng.choice(["allow", "block"]), i % 2)
        for i in range(80)
    ]
    index = RuleIndex(rules, {word: rng.randrange(9) for word in words})
    for url in (generate_url(words) for _ in range(2000)):
        matching_rules = (rule for rule in rules if matches_url(rule, url))
        expected = max(
            matching_rules,
            key=lambda rule: (
                rule.priority,
                len(rule.pattern),
                rule.verdict,
                rule.pattern,
            ),
            default=None,
        )
        assert index.winner(url) == expected


def test_block_wins_ties_and_duplicate_rows_are_preserved(spark):
    pages_df = make_df(
        spark,
        [(1, "x://a.b/"), (1, "x://a.b/"), (None, "x://c/")],
        PAGE_SCHEMA,
        clashing="host rule verdict token",
    )
    classified_df = classify_urls(
        pages_df,
        [Rule("A.b", "allow"), Rule("a.B", "block"), Rule("c", "allow")],
        default="block",
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
    ]
    assert (
        collect_sorted_tuples(
            classify_urls(pages_df, [], default="block"), "rule", "verdict"
        )
        == [(None, "block")] * 3
    )
    assert classify_urls(
        make_df(spark, [], PAGE_SCHEMA), [Rule("c", "allow")]
    ).isEmpty()


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("example.com", "deny")
