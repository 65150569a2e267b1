"""Encoded ids against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import hashlib
import random
import struct

import tiktoken

from petstar.llm import byte_bpe
from petstar.llm.queries import ranks_path


def odd_texts() -> list[str | None]:
    """Made-up texts: empty, null, very long runs, several scripts and random characters."""
    rng = random.Random(4)
    scripts = "aeinrst ,.'\n\t 0123äßéжщя中文字🙂 ​"
    mixed = ["".join(rng.choices(scripts, k=rng.randint(1, 400))) for _ in range(150)]
    return [None, "", " ", "a" * 50_000, "ab" * 9_000 + " end", "don't we'll  \n\n x", *mixed, mixed[0]]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_BYTES", 5_000)
    ranks = byte_bpe.read_ranks(ranks_path())
    library = tiktoken.Encoding("bytes", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' AS ids", "1 AS n_tokens")
    expected = {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}

    found = byte_bpe.encode_documents(docs, ranks_path()).collect()
    assert {r.doc_id: r.ids for r in found} == expected
    assert all(r.n_tokens == len(r.ids) for r in found)

    for row in byte_bpe.encode_documents(docs, ranks_path(), digests=True).collect():
        ids = expected[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert byte_bpe.encode_documents(docs, ranks_path()).collect() == []
