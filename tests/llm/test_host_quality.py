"""Text measures against a plain count, and host verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from petstar.llm import host_quality

SCHEMA = "doc_id bigint, text string, source string, words int, row string"


def brute(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x", "\x0b\x0c a\r\nb \n\na\r", "\x1f\x85 q", "🎉|é <b>&"]
    for size in (10, 60, 400, 30_000):
        for variety in (2, 20, 3000):
            texts.append("".join(rng.choice(["w", "é", "🎉#"]) + str(rng.randrange(variety)) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(size)))
    docs = spark.createDataFrame([(i, t, "s", 0, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in host_quality.document_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        expected = brute(text)
        assert tuple(got[i][1:6]) == expected, (i, text and text[:50])
        assert got[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (got[i].kept and got[i].base_failed)


def page(rng: random.Random, symbols: bool) -> str:
    return " ".join(f"word{rng.randrange(10**6)}{' # |' * symbols}" for _ in range(80))


def test_bad_host_loses_only_documents_that_break_its_rule(spark):
    rng = random.Random(4)
    rows = []
    for host, good, bad in [("junk", 5, 95), ("fine", 95, 5), (None, 50, 1), ("tiny", 0, 1), *[(f"h{n}", 20, 1) for n in range(200)]]:
        rows += [(len(rows) + i, page(rng, i >= good), host, int(i >= good), "r") for i in range(good + bad)]
    rows += [rows[0], (None, rows[0][1], "junk", 0, "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = host_quality.keep_good(docs, max_rate=0.5)
    assert kept.columns == docs.columns
    left = Counter((r.source, r.words) for r in kept.collect())
    assert left["junk", 1] == 0 and left["junk", 0] == 7
    assert left["fine", 1] == 5 and left["fine", 0] == 95 and left[None, 1] == 1 and left["tiny", 1] == 1
    assert host_quality.document_verdicts(docs, max_rate=0.5).filter("kept").count() == sum(left.values())
    assert host_quality.keep_good(docs.filter(F.lit(False))).count() == 0


def test_short_pages_count_against_their_host(spark):
    rng = random.Random(5)
    rows = [(i, "some words # | # |", "junk", 1, "r") for i in range(90)] + [(90 + i, page(rng, i == 0), "junk", int(i == 0), "r") for i in range(10)]
    rows += [(100 + i, page(rng, i == 0), "fine", int(i == 0), "r") for i in range(100)]
    kept = Counter((r.source, r.words) for r in host_quality.keep_good(spark.createDataFrame(rows, SCHEMA), max_rate=0.5).collect())
    assert kept == {("junk", 0): 9, ("fine", 0): 99, ("fine", 1): 1}


def test_columns_of_any_name_come_back_unchanged(spark):
    rng = random.Random(6)
    names = ["_kept", "_measures", "_host", "_bad_for", "_broken", "a.b"]
    rows = [(i, page(rng, False), "fine", *[f"{name}{i}" for name in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    assert sorted(map(tuple, host_quality.keep_good(docs).collect())) == rows
