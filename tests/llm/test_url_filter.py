"""Tests for rule-based URL filtering. All URLs are synthetic."""

import random
import re

import pytest

from kindred.llm import queries, queries_sql
from kindred.llm.url_filter import (
    apply_url_rules,
    build_rule_index,
    build_rule_table,
    site_rule,
)
from tests.compare import assert_rows, assert_same_table
from tests.llm.samples import run_sql, add_clashing_columns
from tests.sample_data import create_df

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/a.net/", "example.net", "", None, "allow"),
    (
        "HTTPS://WWW.Example.NET/en/1?a=/b#c",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://www.example.net/EN/1", "www.example.net", "/EN/1", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://my-example.com/de/", "my-example.com", "/de/", None, "allow"),
    ("https://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("https://example.net:8080/x", "example.net:8080", "/x", None, "allow"),
    ("https://a.org/go/http://b.net/", "a.org", "/go/http://b.net/", None, "allow"),
    ("://İÄ.org/fr/é\nx", "İÄ.org", "/fr/é\nx", "org/fr/", "allow"),
    (
        "http://internet/" + "long/" * 20_000,
        "internet",
        "/" + "long/" * 20_000,
        None,
        "allow",
    ),
]


def pages(spark, rows):
    return add_clashing_columns(create_df(spark, rows, "page_id long, url string"))


def matches(pattern: str, url: str) -> bool:
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    parts = (
        {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}.get(char, re.escape(char))
        for char in body
    )
    return bool(
        re.search(
            {"": "", "|": "^", "||": r"^([^/?]*\.)?"}[start]
            + "".join(parts)
            + "$" * len(end),
            url,
        )
    )


def test_longest_matching_site_rule_takes_precedence(spark, without_python):
    rows = [(page_id, *case) for page_id, case in enumerate(CASES)] + [
        (None, *CASES[3]),
        (3, *CASES[3]),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [row[:2] for row in rows]),
        build_rule_table(spark, queries.SITE_RULES),
    )
    assert_rows(verdicts_df.drop("pattern"), [(row[0], *row[2:]) for row in rows])


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    words = ["ad", "ads", "bad", "shop", "news", "a1", "img", "top"]

    def join_random_words(separators: str, n: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n - 1)
        ) + rng.choice(words)

    urls = [
        f"{join_random_words('..-', 3)}/{join_random_words('/._?=+(', rng.randint(1, 4))}"
        for _ in range(600)
    ]
    patterns = {
        rng.choice(["", "", "|", "||", "^", "/"])
        + join_random_words("./*^?+(", rng.randint(1, 4))
        + rng.choice(["", "|", "^"])
        for _ in range(400)
    }
    rules = [
        (None, pattern, rng.choice(["allow", "block"]), rng.choice([0, 0, 1]))
        for pattern in sorted(patterns)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = [
            (priority, len(pattern.strip("|")), action == "allow", pattern, action)
            for _, pattern, action, priority in rules
            if matches(pattern, url)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "unknown"))[-2:]))
    rules += [
        (None, None, "block", 9),
        (None, "", "block", 9),
        (None, "*", None, 9),
        rules[0],
    ]
    pages_df = pages(
        spark, [(page_id, f"http://{url}") for page_id, url in enumerate(urls)]
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), default="unknown"
    )
    assert_rows(verdicts_df.select("page_id", "pattern", "verdict"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    postings = create_df(
        spark,
        [(token,) for token in ["", "com", "com", "com", "shop", "shop", "cart"]],
        "token string",
    )
    patterns = [
        "||shop.com/cart/",
        "||shop.com/cart",
        "sho*.com^",
        "cart",
        "||unseen.com/",
    ]
    index_df = build_rule_index(
        build_rule_table(
            spark, [(None, pattern, "block", None) for pattern in patterns]
        ),
        postings,
    )
    assert_rows(
        index_df.select("rule.pattern", "token"),
        zip(patterns, ["cart", "shop", "com", ""]),
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), build_rule_table(spark, queries.SITE_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a.net/b")]), build_rule_table(spark, [])
    )
    assert_rows(verdicts_df, [(1, "a.net", "/b", None, "allow", None)])


def test_site_rule_rejects_wildcards():
    with pytest.raises(ValueError, match="plain"):
        site_rule("block", "*.net")


def test_crawl_verdicts_match_brute_force_sql(spark, sample_dir):
    expected = run_sql(
        queries_sql.URL_VERDICTS, pages=queries.table(spark, sample_dir, "pages")
    )
    assert_same_table(queries.url_verdicts(spark, sample_dir).toArrow(), expected)
