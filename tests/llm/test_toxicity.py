"""Toxicity scores on held-out made-up texts, and on rows without anything to learn from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from petstar.llm import toxicity

SCHEMA = "doc_id bigint, text string, _id string, score string"


def made_up(rng: random.Random, toxic: bool) -> str:
    """A text of invented words; toxic ones hold some of a few invented insults."""
    words = ["".join(rng.choices(["ba", "ne", "ti", "ro", "lu", "ska"], k=rng.randint(1, 4))) for _ in range(rng.randint(40, 300))]
    if toxic:
        for at in range(0, len(words), 25):
            words[at] = rng.choice(["Grumblehead", "vilewort", "zorkbrain", "drekface"])
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 4 == 0), None, "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None, None, None), (601, "", None, None), (5, rows[5][1], None, None), (602, "zorkbrain " * 50_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.score >= 0.7 for r in got}
    assert not found[600] and not found[601] and found[602]
    wrong = [i for i in range(400, 600) if found[i] != (i % 4 == 0)]
    assert len(wrong) <= 4


def test_long_labelled_texts_are_learned_from(spark):
    """Toxic texts are all very long here, and labels of documents that don't exist are plenty."""
    rng = random.Random(4)
    rows = [(i, " ".join(made_up(rng, True) for _ in range(30)) if i % 4 == 0 else made_up(rng, False), None, None) for i in range(300)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(i, 1) for i in range(1000, 9000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.score >= 0.7 for r in toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()}
    assert sum(found[i] != (i % 4 == 0) for i in range(200, 300)) <= 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None), (None, None, None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_documents(docs, none).collect()} == {0.5}
    assert toxicity.score_documents(docs.filter(F.lit(False)), none).count() == 0
    one_kind = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score_documents(docs, one_kind).collect())


def test_the_middle_of_a_very_long_word_is_scored():
    rng = random.Random(3)
    scorer = toxicity.train([(made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)], 0.25)
    plain = "0123456789" * 20
    assert scorer.score(toxicity.words(plain + plain)) < 0.5
    assert scorer.score(toxicity.words(plain + "zorkbrainvilewort" + plain)) >= 0.7
