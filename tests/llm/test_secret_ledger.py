"""Secret spans against a plain search, and scans that the ledger spares. All secrets are made up."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from petstar.llm import secret_ledger as S

SCHEMA = "doc_id bigint, text string, blob string, spans string, done int"


def brute(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = []
    word = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "apikey", "api_key"))
    for m in re.finditer(rf"""({word.replace("_[__]", "_")})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def base(row) -> list[tuple[str, int, int]]:
    return [tuple(s) for s in row.spans if s["kind"] in ("assign", "access", "hex")]


def test_spans_match_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    parts = ["password", "PassWd", "toKen", "toKen", "api_key", "APIKEY", "secret", "=", ":", " = ", '"', "'", "AKIA", "AKIAABCDEFGH2345", "0123456789abcdef", "deadbeef" * 5, "abcdefgh1", "é🎉", "\n", "x", "-----BEGIN PRIVATE KEY-----"]
    texts = [None, "", "password=token=abcdefgh1", "password: token : abcdefghij", "f" * 200_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "b", "s", 1) for i, t in enumerate(texts)] + [(None, texts[9], None, None, None)]
    got = S.document_secrets(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "ledger")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert base(row) == brute(texts[9 if row.doc_id is None else row.doc_id])
    assert any(s["kind"] == "private_key" for row in got for s in row.spans)


def test_only_unseen_texts_and_rules_are_scanned(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(1, "secret: abcdefgh1"), (2, "secret: abcdefgh1"), (3, "none")], "doc_id bigint, text string")
    pairs = len(S.RULES)
    assert S.update_ledger(docs, folder).count() == 2 * pairs
    assert S.update_ledger(docs, folder).count() == 2 * pairs
    more = docs.union(spark.createDataFrame([(3, "a later version"), (4, "none")], docs.schema))
    assert S.update_ledger(more, folder).count() == 3 * pairs
    stricter = (replace(S.RULES[0], version=2, least=20), *S.RULES[1:])
    assert S.update_ledger(more, folder, stricter).count() == 3 * pairs + 3
    assert [len(r.spans) for r in S.document_secrets(more, folder, stricter).collect()] == [0] * 5
    assert sum(len(r.spans) for r in S.document_secrets(more, folder).collect()) == 2
    assert S.document_secrets(docs.filter(F.lit(False)), str(tmp_path / "new")).count() == 0
