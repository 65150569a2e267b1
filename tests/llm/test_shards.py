"""Shards are even, their slots gapless, and equal texts stay together as far as the quotas allow."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from petstar.llm import shards

SCHEMA = "doc_id bigint, text string, shard string, slot string, n int"


def placed(spark, texts: list[str | None], count: int = 16) -> list:
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = shards.balanced_shards(docs, F.coalesce("text", F.lit("")), count).collect()
    assert Counter(r.doc_id for r in rows) == Counter(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = [len(slots[s]) for s in range(count)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(texts)
    return rows


def spread(rows: list) -> dict[str, int]:
    held = defaultdict(set)
    for r in rows:
        held[r.text].add(r.shard)
    return {text: len(found) for text, found in held.items()}


@pytest.mark.parametrize("single", [0, 3000])
def test_groups_stay_together(spark, single):
    texts = [f"pair {i // 2}" for i in range(2000)] + [f"ten {i // 10}" for i in range(1000)] + ["hot"] * 2000 + [f"single {i}" for i in range(single)]
    found = spread(placed(spark, texts))
    assert found["hot"] <= 2000 // (len(texts) // 16) + 6
    small = [n for text, n in found.items() if text.startswith(("pair", "ten"))]
    assert sum(n > 1 for n in small) <= 0.01 * len(small)


def test_shards_that_fill_one_after_another_leave_no_group_waiting(spark):
    """Groups of uneven sizes that fill forty shards to the brim: at most one of them is parted for each shard."""
    texts = [f"group {i}" for i in range(1300) for _ in range(2 + i % 9)]
    found = spread(placed(spark, texts, 40))
    assert sum(n > 1 for n in found.values()) <= 40


def test_odd_tables(spark):
    placed(spark, [])
    placed(spark, ["only"])
    placed(spark, [None, "", "a", None, "a"])
    placed(spark, ["same"] * 1003, 7)
    rows = [(1, "a", "x", "y", 1), (1, "a", "x", "y", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")
    assert shards.balanced_shards(docs, F.col("text")).count() == 3
