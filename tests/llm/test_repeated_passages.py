"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from petstar.llm import queries, repeated_passages

SCHEMA = "doc_id bigint, text string, key string, anchor int"


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(words[i : i + window]) for words in split for i in range(len(words) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    return out


def made_up_texts(window: int) -> list[str | None]:
    """Made-up texts with shared passages of about a window's length, copies, and runs of one or two words."""
    rng = random.Random(window)
    words = ["a", "b", "É", "word", "Word", "\x1c", "　"]
    fresh = lambda n: [rng.choice(words) + str(rng.randrange(400)) for _ in range(n)]
    passages = [fresh(window + d) for d in (-1, 0, 1, 3 * window)]
    texts = [None, "", " \n", " ".join(fresh(window)), "x " * (3 * window), "x " * (5 * window), "x y " * (2 * window)]
    for _ in range(80):
        parts = [fresh(rng.randrange(2 * window)), rng.choice(passages), fresh(rng.randrange(window)), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    return texts + texts[-3:]


@pytest.mark.parametrize("window, shard_segments", [(35, 256), (35, 3), (6, 0), (2, 256), (1, 256)])
def test_removed_words_match_the_plain_count(spark, monkeypatch, window, shard_segments):
    monkeypatch.setattr(repeated_passages, "SHARD_SEGMENTS", shard_segments)
    texts = made_up_texts(window)
    docs = spark.createDataFrame([(i if i % 4 else None, text, "x", i) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = repeated_passages.remove_repeated_passages(docs, window).collect()
    expected = plain_removal(texts, window)
    assert sum(removed for _, removed, _ in expected) > 100
    assert sorted((r.doc_id or 0, *r[1:]) for r in found) == sorted((i if i % 4 else 0, *row) for i, row in enumerate(expected))


def test_query_and_empty_table(spark, tmp_path):
    texts = made_up_texts(35)
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r[1:] for r in queries.texts_without_repeats(spark, str(tmp_path)).collect()}
    assert found == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in enumerate(plain_removal(texts, 35))}
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
