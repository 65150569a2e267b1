"""Block or allow URLs by a list of canonical URL prefixes, through a Bloom filter and an exact join.

A listed rule is a host, which also covers its subdomains, and a path prefix, written together
as in `example.com/shop/`. Every URL is expanded to the rules that could cover it; a blocked
Bloom filter (all bits of a rule lie in one 64-bit word, so a probe reads one word) drops nearly
all of those that are not listed, and a hash join with the list itself removes the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits set per listed rule, and rules per 64-bit word that the filter is sized for.
BITS_PER_RULE = 4
RULES_PER_WORD = 4
# Largest filter: 8 MB. A longer list only sends more candidates on to the exact join.
MAX_WORDS = 1 << 20


def url_host(url: Column) -> Column:
    """Host of a URL: from the first `://` to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL: from the end of the host to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word_of(rule: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(rule), F.lit(words)).cast("int")


def _bits_of(rule: Column) -> Column:
    spread = F.xxhash64(rule, F.lit(1))
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int") for i in range(BITS_PER_RULE)]
    return reduce(lambda x, y: x.bitwiseOR(y), [F.call_function("shiftleft", F.lit(1).cast("bigint"), at) for at in places])


def bloom_words(rules: DataFrame, words: int) -> DataFrame:
    """One row with the filter of the listed `rule`s: an array of `words` 64-bit words."""
    filled = rules.groupBy(_word_of(F.col("rule"), words).alias("word")).agg(F.bit_or(_bits_of(F.col("rule"))).alias("bits"))
    every = rules.sparkSession.range(words).join(filled, F.col("id") == F.col("word"), "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(in_order.getField("bits").alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on the URL of every row of `pages` (`page_id`, `url`).

    `rules` has `rule` (host and path prefix) and `verdict` (`allow` or `block`). A rule covers
    URLs of its host and all subdomains whose path starts with the rule's path; the longest
    covering rule wins, and `block` wins if one rule is listed with both verdicts. Returns
    `page_id`, `host`, `path`, `rule` (null if none covers the URL) and `verdict` (then
    `default`), one row per input row. A null URL or one without `://` has an empty host and
    path and is covered by no rule; null rules are ignored.
    """
    listed = rules.filter("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    known = listed.agg(F.count(F.lit(1)), F.collect_set(F.length("rule") - F.instr("rule", "/") + 1)).first()
    words = min(MAX_WORDS, max(1, 1 << (known[0] // RULES_PER_WORD).bit_length()))

    # All that could be listed and cover the URL: each suffix of the host's labels with each
    # path prefix as long as some listed path.
    urls = pages.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice("labels", i + 1, F.size("labels")), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(known[1])]).cast("array<int>"), lambda n: n <= F.length("path"))
    paths = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = (
        urls.filter("host <> ''")
        .withColumn("labels", labels)
        .select("url", F.explode(hosts).alias("suffix"), "path")
        .select("url", "suffix", F.explode(paths).alias("prefix"))
        .select("url", F.concat("suffix", "prefix").alias("rule"))
    )
    bits = _bits_of(F.col("rule"))
    word = F.get(bloom_words(listed, words).scalar(), _word_of(F.col("rule"), words))
    possible = candidates.filter(word.bitwiseAND(bits) == bits)
    covered = (
        possible.join(listed, "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select(F.col("url").alias("_url"), "best")
    )
    return pages.select("page_id", "url").join(covered, F.col("url") == F.col("_url"), "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
