"""URL verdicts against a plain comparison of every URL with every rule."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from petstar.llm import url_filter

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.org/x", "block"), ("a.org/x", "allow"), (None, "block")]
URLS = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/page?x=/de/", "http://example.net/en", "http://xexample.net/en/",
    "http://example.com/de/1#y", "http://badexample.com/de/", "http://m.example.com/DE/", "http://a.org/xyz", "http://b.a.org/fr/x", "http://.net/", "http://a..org/fr/",
    "http://x.net:80/", "http://x.net/a://b.com/", "x://y?a.net/", "http://É.NET/ß\n/?", "http://example.net/en/", "http://example.net/en/", "https://other.info/",
]


def brute(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    found = []
    for rule, verdict in RULES:
        if rule and host:
            at = rule.index("/")
            if ("." + host).endswith("." + rule[:at]) and path.startswith(rule[at:]):
                found.append((len(rule), rule, verdict))
    return (host, path, *(max(found)[1:] if found else (None, "allow")))


@pytest.mark.parametrize("rule_count", [0, len(RULES)])
def test_every_url_against_every_rule(spark, rule_count):
    pages = spark.createDataFrame([(i if i else None, u, "own", "r") for i, u in enumerate(URLS)], "page_id bigint, url string, host string, rule string")
    rules = spark.createDataFrame(RULES[:rule_count], "rule string, verdict string")
    got = {r[0] or 0: tuple(r[1:]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        expected = brute(url)
        assert got[i] == (expected if rule_count else (*expected[:2], None, "allow")), url


def test_filter_drops_unlisted_and_keeps_listed(spark):
    rules = spark.range(4000).select(F.concat(F.lit("site"), "id", F.lit(".com/")).alias("rule"))
    other = spark.range(4000, 8000).select(F.concat(F.lit("site"), "id", F.lit(".com/")).alias("rule"))
    words = url_filter.bloom_words(rules, 1024)
    bits = url_filter._bits_of(F.col("rule"))
    passed = F.get(words.scalar(), url_filter._word_of(F.col("rule"), 1024)).bitwiseAND(bits) == bits
    assert rules.filter(passed).count() == 4000
    assert other.filter(passed).count() < 200
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string"), rules.withColumn("verdict", F.lit("block"))).count() == 0
