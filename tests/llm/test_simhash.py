"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from petstar.llm import simhash

SCHEMA = "doc_id bigint, text string, root string, fp string, a int"


def brute_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}

    def find(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                label[b] = a
    return {i: find(i) for i in prints}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß　", k=4)) for _ in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "\x1c sep\x85arated"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts.append(" ".join(words))
        for _ in range(3):
            edited = list(words)
            edited[rng.randrange(len(edited))] = "changed"
            texts.append("\n".join(edited))
    rows = [(i + 10, t, "x", None, i) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: brute_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = brute_groups(prints, 2)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(expected) - 20


def test_crowds_and_pairs_find_the_same_links(spark, monkeypatch):
    rng = random.Random(7)
    prints = set()
    for _ in range(25):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    for bits in (1, 2):
        expected = brute_groups({p: p & (1 << 64) - 1 for p in signed}, bits)
        for few in (1, 64):
            monkeypatch.setattr(simhash, "PAIRED_BUCKET", few)
            roots = {r.node: r.root for r in simhash.component_roots(simhash.close_links(table, bits)).collect()}
            assert {p: roots.get(p, p) for p in signed} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here", "r", "f", 1), (2, "Same  text here", "r", "f", 2), (2, "Same  text here", "r", "f", 2), (None, "same text here", None, None, None), (9, None, None, None, None), (8, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [2, 8]
    assert simhash.keep_one_of_each(docs.filter(F.lit(False))).count() == 0
    assert simhash.duplicate_groups(docs.filter(F.lit(False))).count() == 0


def test_repeated_and_missing_ids_neither_lose_nor_keep_copies(spark):
    texts = ["red fish swim in the pond", "a train leaves at nine", "bread needs flour and salt", "snow fell on the hill"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (None, None), (None, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(i, t, "r", "f", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, texts[0]), (1, texts[1]), (0, texts[2]), (0, texts[3]), (0, "")])


def test_columns_of_any_name_come_back_unchanged(spark):
    rows = [(1, "red fish swim in the pond", "a", "b", "c"), (2, "bread needs flour and salt", "d", "e", "f")]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "_hash", "_kept_id", "a.b"])
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect())) == rows
