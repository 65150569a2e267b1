"""Token alignment against a plain version that encodes whole texts and compares byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from petstar.llm import queries, token_alignment

SCHEMA = "doc_id bigint, text string, n_a string, pair int"


def made_up_texts() -> list[str | None]:
    """Made-up texts: empty, null, special tokens as plain text, runs of blanks, several scripts and random characters."""
    rng = random.Random(8)
    scripts = "aeinrst  ,.'\n\t 0123äßéжщя中文字🙂 \x1c\x85​́"
    mixed = ["".join(rng.choices(scripts, k=rng.randint(1, 200))) for _ in range(250)]
    words = ["the", "tokenizer", "Überraschung", "don't", "l'été", "naïve", "42", "<|endoftext|>", "<s>", "▁x"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "  two  blanks ", "a<|endoftext|>b <0x41>", "x" * 3000, *mixed, *prose, *prose[:5]]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(byte): byte for byte in shown} | {chr(0x100 + n): byte for n, byte in enumerate(sorted({*range(256)} - {*shown}))}

    def b_bytes(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def ranges(ids, tokens):
        at, out = 0, []
        for i, token in zip(ids, tokens):
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    docs, held = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [b_bytes(i) for i in b_ids]
        if not text or not (b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode()):
            docs.append(None)
            continue
        left, right = ranges(a_ids, a_tokens), ranges(b_ids, b_tokens)
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        cuts = sorted({e for *_, e in left} & {f for *_, f in right})
        groups, start = [], 0
        for cut in cuts:
            groups.append([[i for i, s, e in side if start <= s and e <= cut] for side in (left, right)])
            start = cut
        held.update(set(links))
        docs.append((a_ids, b_ids, groups, links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    out = []
    for doc in docs:
        if doc is None:
            out.append((0, 0, 0, 0, 0, "", 0, 0))
            continue
        a_ids, b_ids, groups, links = doc
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        counts = [held[link] for link in links]
        out.append((len(a_ids), len(b_ids), len(groups), len(links), sum(len(x) * len(y) for x, y in groups), hashlib.sha256(text.encode()).hexdigest(), sum(n == most[i] for n, (i, _) in zip(counts, links)), sum(counts)))
    return out


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 0])
def test_figures_match_whole_text_encoding(spark, monkeypatch, tmp_path, sent_pairs):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", 500)
    monkeypatch.setattr(token_alignment, "PART_BYTES", 3000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2 if i % 5 else None, text, "x", i) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = token_alignment.align_documents(docs, os.environ["TOKENIZER_DIR"], str(tmp_path / "ids"), sent_pairs)
    expected = plain_alignment(texts)
    assert sum(row[0] > 0 for row in expected) > 100 and sum(row[0] == 0 for row in expected) >= 3
    assert sorted((r.doc_id or 0, *r[1:]) for r in found.collect()) == sorted((i // 2 if i % 5 else 0, *row) for i, row in enumerate(expected))


def test_query_and_empty_table(spark, tmp_path):
    texts = ["to be or not to be", "to be", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    names = [*token_alignment.SUMS, "groups_sha256", "n_best", "count_sum"]
    assert [tuple(found[i][name] for name in names) for i in range(3)] == plain_alignment(texts)
    blanks = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b")], "doc_id bigint, text string")
    assert token_alignment.align_documents(blanks, os.environ["TOKENIZER_DIR"], str(tmp_path / "blanks")).first().n_a > 1_000_000
    empty = spark.createDataFrame([], SCHEMA)
    for sent_pairs in (10, -1):
        assert token_alignment.align_documents(empty, os.environ["TOKENIZER_DIR"], str(tmp_path / f"ids{sent_pairs}"), sent_pairs).collect() == []


def test_row_products_equal_the_dense_product():
    rng = np.random.default_rng(1)
    dense = [(rng.random(shape) < 0.3).astype(int) for shape in ((7, 9), (9, 5))]
    a, b = (token_alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in dense)
    product = np.zeros((7, 5), int)
    rows, columns, values = a.row_products(b)
    product[rows, columns] = values
    assert (product == dense[0] @ dense[1]).all() and (values > 0).all()
