from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import broadcasting, plans
from rollbook.llm.url_filter import RuleTrie, classify_urls
from tests.helpers import multiset, connect_duckdb, get_physical_plan, rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=5).map("/{}".format)
RULES = st.lists(st.tuples(HOSTS, PATHS), max_size=12)


@settings(max_examples=400, deadline=None, database=None)
@given(RULES, RULES, HOSTS, PATHS)
def test_trie_returns_longest_matching_rule(allow, block, host, path):
    matches = [
        (len(rule_host), len(rule_path), rule_host + rule_path, verdict)
        for verdict, rules in (("allow", allow), ("block", block))
        for rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    trie = RuleTrie(map("".join, allow), map("".join, block))
    assert trie.longest_match(host, path) == (max(matches)[2:] if matches else None)


def test_parses_and_classifies_urls_without_shuffle(frame):
    long_path = "/es/" + "x/" * 50_000
    expected = [
        (
            "https://M.Example.ORG/es/1?x=/y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/es/ok#top",
            "example.org",
            "/es/ok",
            "example.org/es/ok",
            "allow",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "block"),
        ("ftp://É.net/a://b", "É.net", "/a://b", None, "block"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = frame("url string", *(row[:1] for row in expected))
    allow = ["org/", "example.org/es/ok"]
    block = ["Example.org/es/", "example.org/en/1"]
    classified_df = classify_urls(pages, allow, block, default="block")
    assert rows(classified_df) == multiset(*expected)
    assert "Exchange" not in get_physical_plan(classified_df)


def test_overwrites_conflicting_columns_and_preserves_others(frame):
    pages = frame(
        "url string, HOST int, rule int, _work int", ("http://a.org/", 1, 2, 3)
    )
    classified_df = classify_urls(pages, block=["org"])
    assert rows(classified_df.select("host", "rule", "_work")) == multiset(
        ("a.org", "org", 3)
    )
    assert classify_urls(pages.limit(0), block=["org"]).collect() == []


def test_rejects_rules_exceeding_broadcast_limit(frame, monkeypatch):
    monkeypatch.setattr(broadcasting, "MAX_MODEL_BYTES", 10_000)
    with pytest.raises(ValueError, match="too large"):
        classify_urls(frame("url string"), block=[f"host{n}.org/" for n in range(1000)])


def test_url_verdicts_plan_matches_reference_sql(spark, extract):
    with connect_duckdb(extract) as connection:
        expected = Counter(connection.sql(plans.URL_VERDICTS_SQL).fetchall())
    assert rows(plans.url_verdicts(spark, extract)) == expected
