"""Vector codes against a plain version that uses Python's unbounded integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from petstar.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, _label string"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks, one component at a time."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // parts
    cut = [[tuple(v[p * step : (p + 1) * step]) for _, v in kept] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for x in cut[p]:
                members[nearest(x, books[p])[1]].append(x)
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else old for m, old in zip(members, books[p])]
    found = {}
    for n, (i, _) in enumerate(kept):
        hits = [nearest(cut[p][n], books[p]) for p in range(parts)]
        found[i] = ("".join(f"{e:02x}" for _, e in hits), sum(d for d, _ in hits))
    return found, books


def made_up_vectors(count: int, width: int) -> list[tuple]:
    rng = random.Random(3)
    rows = [(i * 7 % 1009, [float(np.float32(rng.gauss(0, 0.2))) for _ in range(width)], rng.choice([None, 1, 2])) for i in range(count)]
    rows += [(2000 + i, rows[5][1], 2) for i in range(40)]  # many copies of one vector
    rows += [(3000, None, 1), (3001, [None] * width, 1), (3002, [float("nan")] * width, 1), (3003, [float("inf")] + [0.0] * (width - 1), None)]
    return [(*row, "x", "y") for row in rows]


def test_codes_match_the_plain_version(spark):
    rows = made_up_vectors(300, 12)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vector_codes.learn_codebooks(vectors, parts=4, entries=20, rounds=4)
    expected, plain_books = plain_codes(rows, 4, 20, 4)
    assert [[tuple(e) for e in book.tolist()] for book in books] == plain_books
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(vectors, books).collect()} == expected


def test_query_adds_errors_of_equal_labels(spark, tmp_path):
    rows = made_up_vectors(400, 8)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in queries.vector_codes_by_label(spark, str(tmp_path)).collect()}
    expected, books = plain_codes(rows, 4, 256, 4)
    label = {row[0]: row[2] for row in rows}
    totals = {name: sum(e for i, (_, e) in expected.items() if label[i] == name) for name in (None, 1, 2)}
    assert {i: (r.code, r.error, r.label_error) for i, r in found.items()} == {i: (*e, totals[label[i]]) for i, e in expected.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


@pytest.mark.parametrize("size", [1, 1 << 20, 1 << 27])
def test_products_of_large_numbers_are_exact(size):
    rng = random.Random(size)
    a, b = ([[rng.randint(-size, size) for _ in range(16)] for _ in range(n)] for n in (9, 7))
    assert vector_codes.exact_products(np.array(a), np.array(b)).tolist() == [[sum(x * y for x, y in zip(p, q)) for q in b] for p in a]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty)).collect() == []
    rows = [(1, [], 1, "", ""), (2, [1.0, 2.0, 3.0, 4.0, 5.0], 1, "", ""), (2, [1.0, 2.0, 3.0, 4.0, 5.0], 1, "", ""), (None, [3e38] * 5, 1, "", ""), (4, [1.0], None, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_codes.encode_vectors(vectors, vector_codes.learn_codebooks(vectors)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found if r.code) == [(0, "02020202", 0), (2, "00000000", 0), (2, "00000000", 0)]
    assert sorted(r.vec_id for r in found if r.code is None) == [1, 4]
