"""Licence phrases against a plain search, and notices with words changed."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from petstar.llm import license_scan as L

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SCHEMA = "doc_id bigint, text string, words string, label string, pair int"


def brute(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def scan(spark, docs):
    return L.document_licenses(docs, spark.sql(L.PHRASES), spark.sql(L.NOTICES))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", "...", "cc", "CC BY", "cc-by cc by by cc", "GNU\nGeneral-Public License", "gnu gnu general public license license", "Émit License", "mit\x1flicense apache\x85license", "cc by " * 3000]
    vocabulary = ["gnu", "general", "public", "License", "apache", "CC", "by", "MIT", "ß", "x1"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, "w", "l", 1) for i, t in enumerate(texts)] + [(None, "cc by", None, None, None)] * 2 + [(0, "cc by", "", "", 0)]
    got = scan(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id}
    for i, text in enumerate(texts[1:], 1):
        assert tuple(by_id[i][1:6]) == brute(text), text and text[:80]
        assert set(by_id[i].base_labels.split(",")) <= set(by_id[i].labels.split(",")) and 0 <= by_id[i].score <= 1
    assert sorted(r.n_base for r in got if not r.doc_id) == [0, 1, 1, 1]


def test_notices_survive_small_changes(spark):
    rows = [
        (1, "Foo. This work is licensed under the GNU General Public License, version 3.", "", "", 0),
        (2, "This fine work is hereby licensed under the GNU General Public License, version 3", "", "", 0),
        (3, "Licensed under CC BY-NC 4.0.", "", "", 0),
        (4, "a general license for the public work", "", "", 0),
        (5, "licensed under cc by 4 0 4 0 4 0 4 0 4 0", "", "", 0),
    ]
    got = {r.doc_id: r.labels.split(",") for r in scan(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ["gpl", "gpl-3.0"], 2: ["gpl", "gpl-3.0"], 3: ["cc-by", "cc-by-nc-4.0"], 4: [""], 5: ["cc-by", "cc-by-4.0"]}
    assert scan(spark, spark.createDataFrame(rows, SCHEMA).filter(F.lit(False))).count() == 0
