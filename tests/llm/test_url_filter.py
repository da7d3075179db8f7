"""Tests for the glob automaton against equivalent regexes, and for filtering synthetic URLs."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import jobs
from statloom.llm.corpus import read_table
from statloom.llm.shift_and import GlobAutomaton
from statloom.llm.url_filter import with_url_verdicts
from tests.support import make_df


@given(
    st.lists(st.text("aé#*?", max_size=9), max_size=40),
    st.lists(st.text("abé你#", max_size=8), max_size=20),
)
@settings(deadline=None, max_examples=200)
def test_returns_index_of_first_matching_pattern(patterns, texts):
    regexes = [
        pattern.replace("*", "[^#]*").replace("?", "[^#]") for pattern in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton.compile(patterns, "#")
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_pattern_can_span_multiple_machine_words():
    automaton = GlobAutomaton.compile(["x" * 60, "a" * 100 + "*" + "b" * 100], "#")
    texts = [
        "a" * 100 + "b" * 100,
        "a" * 150 + "c" + "b" * 100,
        "a" * 100 + "b" * 99,
        "x" * 61,
    ]
    assert automaton.first_match(pa.array(texts)).tolist() == [1, 1, -1, -1]


def test_verdicts_for_edge_case_urls(spark):
    long_path = "/" + "deep/" * 2000 + "file.exe"
    expected = [
        (None, "", "", None, None, "allow"),
        ("", "", "", None, None, "allow"),
        ("example.net/x", "", "", None, None, "allow"),
        ("http://NET/", "net", "/", "net/", None, "block"),
        ("http://example.net", "example.net", "", None, None, "allow"),
        ("http://internet/x", "internet", "/x", None, None, "allow"),
        (
            "x://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            None,
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", None, "block"),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", None, "block"),
        ("x://example.com/de", "example.com", "/de", None, None, "allow"),
        ("x://a.com/b.net/", "a.com", "/b.net/", None, None, "allow"),
        ("x://a.com?u=y://b.net/", "a.com", "", None, None, "allow"),
        ("x://Ä.net:80/\n", "Ä.net:80", "/\n", None, None, "allow"),
        ("x://casino.org/fr/", "casino.org", "/fr/", "org/fr/", None, "allow"),
        ("x://casino.org#/fr/", "casino.org", "", None, "*casino*", "block"),
        (
            "x://casino-history.org/",
            "casino-history.org",
            "/",
            None,
            "*-history.*",
            "allow",
        ),
        ("x://a.org/casino", "a.org", "/casino", None, None, "allow"),
        (f"x://a.org{long_path}", "a.org", long_path, None, "*/*.ex?", "block"),
    ] * 2
    pages_df = make_df(
        spark, [(n, row[0]) for n, row in enumerate(expected)], "n int, url string"
    )
    globs = {"*casino*": "block", "*-history.*": "allow", "*/*.ex?": "block"}
    verdicts_df = with_url_verdicts(pages_df, jobs.SITE_RULES, globs)
    assert verdicts_df.orderBy("n").drop("n").collect() == expected


def test_default_verdict_applies_without_rules_and_is_validated(spark):
    pages_df = make_df(spark, [("http://example.org/",)], "url string")
    assert (
        with_url_verdicts(pages_df, {}, {}, default="block").first().verdict == "block"
    )
    with pytest.raises(ValueError, match="maybe"):
        with_url_verdicts(pages_df, {}, {}, default="maybe")


def test_url_verdicts_job_applies_longest_matching_rule(spark, data_dir):
    url_by_page_id = dict(
        read_table(spark, data_dir, "pages").select("page_id", "url").collect()
    )
    rows = jobs.url_verdicts(spark, data_dir).collect()
    assert len(rows) == len(url_by_page_id) and any(row.glob for row in rows)
    for row in rows:
        assert f"://{row.host}{row.path}" in url_by_page_id[row.page_id]
        matching_rules = [
            rule
            for rule in jobs.SITE_RULES
            if f".{rule}" in f".{row.host}{row.path[:4]}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == jobs.SITE_RULES.get(
            row.rule, "block" if row.glob else "allow"
        )
