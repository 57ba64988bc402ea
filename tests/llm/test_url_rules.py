"""Address rules against a plain loop over all rules."""

from __future__ import annotations

import re

from revisit.llm.url_rules import url_verdicts

RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
    ("block", "a.org", "/fr/x"), ("block", "", "/"), ("allow", None, "/"), ("allow", "b.net", ""), ("block", "b.net", ""),
]
URLS = [
    "http://example.net/en/1", "https://WWW.Example.NET/en/", "http://example.net/de/1", "http://example.net", "http://net/",
    "http://notexample.com/de/", "http://m.example.com/de/?q=/en/", "http://example.com/DE/", "ftp://a.org/fr/xyz#top",
    "http://a.org/fr/", "b.org/fr/", "", None, "x://", "http://b.net?x://c.org/fr/", "http://c.b.net", "http://" + "s." * 3000 + "net/" + "d/" * 3000,
    "http://example.net/en/1", "http://exa\nmple.org/fr/a\nb",
]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for v, h, p in RULES
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_match_a_loop_over_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = {r[0]: tuple(r[1:]) for r in url_verdicts(pages, rules).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    assert url_verdicts(pages, rules.limit(0), default="block").first().verdict == "block"
    assert url_verdicts(pages.limit(0), rules).count() == 0
