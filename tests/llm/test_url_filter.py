"""Trie lookup selects the same rule as a linear scan of all rules."""

import itertools

import pytest

from tallyline.llm.url_filter import filter_urls
from tests.llm import corpus

RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.net", "/en/ad", "block"),
    ("a.example.net", None, "allow"),
    ("tie.example", "/", "allow"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "block"),
    (None, "/", "block"),
    ("example.org", "/", None),
]
EXPECTED_BY_URL = {
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "HTTP://WWW.Example.Net/en/1?q=/x#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en/adverts": (
        "example.net",
        "/en/adverts",
        "example.net/en/ad",
        "block",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://a.example.net/en/ad": ("a.example.net", "/en/ad", "a.example.net", "allow"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?u=http://b.net/": ("example.net", "", None, "allow"),
    "http://tie.example/": ("tie.example", "/", "tie.example/", "block"),
    "http://É.example.org/a\nb": ("É.example.org", "/a\nb", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"://{'a.' * 9999}net{'/b' * 99999}": (
        "a." * 9999 + "net",
        "/b" * 99999,
        "net/",
        "block",
    ),
}


def run_url_filter(spark, urls, rules, **options):
    pages = corpus.table(spark, [[url] for url in urls], "url string")
    rules = corpus.table(spark, rules, "host string, path string, verdict string")
    pages = corpus.with_conflicting_columns(pages, "host", "rule")
    return filter_urls(pages, rules, **options).collect()


def test_returns_expected_verdicts_and_preserves_duplicate_rows(spark):
    result = run_url_filter(spark, [*EXPECTED_BY_URL] * 2, RULES)
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict) for r in result
    } == EXPECTED_BY_URL
    assert len(result) == 2 * len(
        EXPECTED_BY_URL
    ) and corpus.conflicting_columns_preserved(result)


def test_longest_matching_rule_takes_precedence(spark, any_limits):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("ab", repeat=n)
    ]
    host_paths = list(
        itertools.product(hosts, ["", "/", "/a", "/a/", "/ab", "/a/b", "//a"])
    )
    rules = [
        (*host_path, ("allow", "block")[i % 2])
        for i, host_path in enumerate(host_paths[1::3])
    ]
    result = run_url_filter(
        spark, [f"http://{host}{path}" for host, path in host_paths], rules
    )
    assert len(result) == len(host_paths) and corpus.conflicting_columns_preserved(
        result
    )
    for row in result:
        matches = [
            (len(host), len(path), host + path, verdict)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(matches, default=(None, "allow"))[-2:]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], RULES) == []
    assert [
        r.verdict for r in run_url_filter(spark, ["http://a.net/"], [], default="block")
    ] == ["block"]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        run_url_filter(spark, [], [("net", "/", "maybe")])
