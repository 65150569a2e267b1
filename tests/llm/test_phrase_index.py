"""Benchmark passages found in documents, against a plain search word by word."""

from __future__ import annotations

import random
import re
import uuid

from petstar.llm import phrase_index

DOCS = "doc_id bigint, text string, item_id string, segment int"


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text: str | None, items: list[tuple], width: int) -> tuple[int, int, list[str]]:
    found, hit, ids = split(text), set(), set()
    for item_id, passage in items:
        wanted = split(passage)
        for i in range(max(1, len(wanted) - width + 1) if wanted else 0):
            window = wanted[i : i + width]
            for at in range(len(found) - len(window) + 1):
                if found[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item_id)
    return len(found), len(hit), sorted(str(i) for i in ids if i is not None)


def made_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    vocabulary = ["a", "B", "über", "3", "x9", "日本", "the", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 14)))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "- . -"), (103, "The"), (None, "of the b"), (7, items[7][1]), (7, "x9 x9 x9 x9")]
    texts = [None, "", "...", "a", "A  b\tc", "\x00x\x7fy\x85z"]
    for _ in range(60):
        parts = [rng.choice([", ", " "]).join(rng.choices(vocabulary, k=rng.randint(0, 30)))]
        parts += [rng.choice(items)[1] or "" for _ in range(rng.randint(0, 3))]
        texts.append("\n".join(parts))
    texts += ["a " * 3000, texts[-1]]
    return [(i if i != 9 else None, t, "q", i) for i, t in enumerate(texts)], items


def test_contamination_matches_plain_search(spark, scratch, monkeypatch):
    rows, items = made_rows()
    docs = spark.createDataFrame(rows, DOCS)
    passages = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted((-1 if i is None else i, *brute(text, items, 4)) for i, text, *_ in rows)
    for block in (phrase_index.BLOCK_BYTES, 300):
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
        got = phrase_index.contamination(docs, passages, f"{scratch}/{uuid.uuid4().hex}", window=4).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == expected
    kept = phrase_index.drop_contaminated(docs, passages, f"{scratch}/{uuid.uuid4().hex}", window=4, least_words=1)
    assert kept.columns == docs.columns
    assert sorted(r.segment for r in kept.collect()) == [n for n, row in enumerate(rows) if not brute(row[1], items, 4)[1]]


def test_an_item_of_a_word_or_two_drops_nothing(spark, scratch):
    docs = spark.createDataFrame([(1, "the red fish swims in the pond"), (2, "the end of the day was near")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "The"), ("b", "end of"), ("c", "red fish swims in the")], "item_id string, text string")
    assert [r.doc_id for r in phrase_index.drop_contaminated(docs, items, f"{scratch}/{uuid.uuid4().hex}").collect()] == [2]


def test_small_segments_hold_all_documents():
    import numpy as np
    import pyarrow as pa

    found, sizes = phrase_index.words(pa.array(["One two", None, "", " - ", "três"]).slice(1))
    assert found.to_pylist() == ["três"] and sizes.tolist() == [0, 0, 0, 1]
    batch = phrase_index._segment(*phrase_index.words(pa.array(["b a b", "a"])), pa.array([5, 6]))
    steps = np.frombuffer(batch.column("steps")[0].as_buffer(), "<u4")
    places = np.cumsum(steps, dtype=np.uint32).tolist()
    gap = phrase_index.GAP
    assert places == [gap, gap + 2, gap + 1, 2 * gap + 3]


def test_an_index_of_large_segments_is_read_a_few_rows_at_a_time(spark, scratch):
    import pyarrow.dataset as ds

    folder = f"{scratch}/{uuid.uuid4().hex}"
    texts = spark.range(0, 8, 1, 1).selectExpr("id AS doc_id", "repeat('a ', 2000000) AS text")
    assert phrase_index.build_index(texts, folder).count() == 8
    groups = [group.num_rows for part in ds.dataset(folder, format="parquet").get_fragments() for group in part.row_groups]
    assert sum(groups) == 8 and max(groups) <= 4


def test_slack_finds_changed_passages(spark, scratch):
    docs = spark.createDataFrame([(1, "so one two three big four five six end"), (2, "one two"), (3, "three four five six"), (4, "one five two six three")], "doc_id int, text string")
    index = phrase_index.build_index(docs, f"{scratch}/{uuid.uuid4().hex}")
    passages = spark.createDataFrame([("p", "One two three four five six")], "item_id string, text string")
    assert phrase_index.find_passages(index, passages, window=6).count() == 0
    found = phrase_index.find_passages(index, passages, window=6, slack=1).collect()
    assert [(r.document, r.start, r.stop) for r in found] == [(0, 1, 8)]


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "one two")], "doc_id int, text string")
    passages = spark.createDataFrame([("p", "one")], "item_id string, text string")
    none = phrase_index.contamination(docs, passages.limit(0), f"{scratch}/{uuid.uuid4().hex}").collect()
    assert [(r.n_words, r.n_hit) for r in none] == [(2, 0)]
    assert phrase_index.contamination(docs.limit(0), passages, f"{scratch}/{uuid.uuid4().hex}").count() == 0
