"""Personal data against Python's own regular expressions, and terms that give a value away. All data is made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from petstar.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id bigint, text string, _id string, hits string, _hash string, term string, spans int"


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def real(kind: str, value: str) -> bool:
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if real(kind, m[0])]
    return [(kind, start, stop) for start, _, stop, kind in sorted(found)]


def test_spans_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["a@b.co", "x.y+z@mail-1.example.com", "@", ".", "_q@r.st.", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "0010.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112"]
    parts += ["+1 (437) 555-0689", "+49 30 1234567", "+1", " ", "\n", "é", "😀", "7", "-", "word", "5500005555555559", "."]
    texts: list[str | None] = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.co " * 3000, "9" * 1000, "a" * 1000, "1.2.3.4"]
    docs = spark.createDataFrame([(i, t, None, None, None, None, 1) for i, t in enumerate(texts)] + [(3, texts[3], "", "", "", "", 0), (None, "u@v.wx", "", "", "", "", 0)], SCHEMA)
    got = disclosure.personal_spans(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = "u@v.wx" if row.doc_id is None else texts[row.doc_id]
        assert [tuple(s) for s in row.spans if s.kind != "term"] == expected(text), text


def test_long_runs_take_linear_time(spark):
    runs = ["9" * 1_000_000, "a" * 1_000_000, "1." * 500_000, "+1 " * 300_000, "a@" * 500_000, "9 " * 500_000]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id bigint, text string")
    found = {r.doc_id: len(r.spans) for r in disclosure.personal_spans(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 125_000, 3: 0, 4: 0, 5: 0}


def test_telling_terms_go_with_the_value(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(["we", "met", "at", "noon", "and", "spoke", "about", "rain"]) for _ in range(12))
    rows = [(i, f"{filler()} Quillfeather, {rng.random()} mayor, jq@town.example {filler()}") for i in range(6)]
    rows += [(i, f"{filler()} mayor {filler()}") for i in range(6, 9)] + [(i, filler()) for i in range(9, 400)] + [(400, None)]
    docs = spark.createDataFrame([(i, t, "a", "b", "c", "d", 1) for i, t in rows], SCHEMA)
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert len(texts) == 401 and texts[400] is None
    for i, text in rows[:6]:
        assert "<email>" in texts[i] and "Quillfeather" not in texts[i] and "<term>" in texts[i] and "mayor" not in texts[i]
    assert all(texts[i] == text for i, text in rows[6:])
    spans = {r.doc_id: [s.kind for s in r.spans] for r in disclosure.personal_spans(docs).collect()}
    assert spans[0].count("email") == 1 and spans[0].count("term") >= 2 and not spans[7]
    assert disclosure.sanitise(docs.filter(F.lit(False))).count() == 0


def test_a_signature_shared_word_for_word_is_telling_and_a_copied_document_is_not(spark):
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choice(["we", "met", "at", "noon", "and", "spoke", "about", "rain"]) for _ in range(12))
    signature = "with the kindest regards from all of us, Quillfeather, jq@town.example, call in at any time of the day or night"
    copied = f"{filler()} Thistlewick, tw@town.example {filler()}"
    texts = [f"{filler()} {signature} {filler()}" for _ in range(6)] + [copied] * 6 + [filler() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all("<email>" in clean[i] and "Quillfeather" not in clean[i] for i in range(6))
    assert all("<email>" in clean[i] and "Thistlewick" in clean[i] for i in range(6, 12))


def test_terms_far_from_the_value_are_telling(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choice(["we", "met", "at", "noon", "and", "spoke", "about", "rain"]) for _ in range(n))
    texts = [f"Quillfeather {filler(30 * i + 1)} email jq@town.example {filler(12)}" for i in range(6)] + [filler(40) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    for i, text in enumerate(texts):
        assert clean[i] == text.replace("Quillfeather", "").replace("email", "").replace("jq@town.example", "<email>")


def test_overlapping_values_leave_nothing_behind(spark):
    texts = ["call +1 415 555 0100x@y.com now", "é😀 a@b.co, 10.0.0.255 and +1 (437) 555-0689.", "a@b.co " * 3000 + "end", None, "none"]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert clean == {0: "call <phone> now", 1: "é😀 <email>, <ip> and <phone>.", 2: "<email> " * 3000 + "end", 3: None, 4: "none"}


def test_a_staff_directory_takes_time_in_proportion(spark):
    """Made-up documents that share thousands of addresses."""
    staff = " ".join(f"name{i} n{i}@firm.example" for i in range(8000))
    texts = [f"{staff} edition{i}" for i in range(4)] + [f"word{i} rain" for i in range(400)]
    started = time.monotonic()
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert time.monotonic() - started < 60
    assert all("@" not in clean[i] and "name7" not in clean[i] and f"edition{i}" in clean[i] for i in range(4))
    assert all(clean[i] == texts[i] for i in range(4, 404))
