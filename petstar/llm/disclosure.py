"""Personal data in texts, and the words around it that would still give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Taking these out is
not enough where other words point at the same person: a name or a job title that is found in texts
with one address again and again. How much a term tells about a protected value is estimated from the
whole corpus. It is the pointwise mutual information of the two, as a share of all the information
that the value carries: 1 if the term only ever stands in documents with the value. Telling terms
are replaced by a general placeholder, and those that tell nearly everything are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.license_scan import words
from petstar.operators.joins import size_bound
from petstar.session import broadcast_limit, ensure_checkpoint_dir

# Different texts in which a term has to stand together with a value before it can count as telling.
MIN_TEXTS = 3
# Words in more than this share of the documents are looked up before they are paired with values.
COMMON_SHARE = 1 / 2000
# Share of a value's information from which a term is replaced, and from which it is removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95
GENERAL_TERM = "<term>"
# What `words` takes for a word.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Matches whose places are summed up in one go.
STRIDE = 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what it looks like, and which matches are real."""

    name: str
    pattern: str
    real: Callable[[Column], Column]


# A match that could begin at several places of one run of characters begins at the first, so the
# patterns start nowhere else; with possessive repeats they take linear time.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", lambda value: F.when(F.length(_digits(value)).between(14, 19), F.call_function("luhn_check", _digits(value))).otherwise(False)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(10, 15)),
)
HIT = "struct<start:bigint,rank:int,stop:bigint,kind:string,value:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(steps: Column) -> Column:
    """Start and stop of matches given with the length of the `gap` before each; `steps` is not empty."""
    span = "array<struct<start:bigint,stop:bigint,value:string>>"

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        stop = start + F.length(s["value"])
        found = F.struct(start.alias("start"), stop.alias("stop"), s["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(found)).alias("spans"))

    def stride(done: Column, first: Column, held: Column) -> Column:
        part = F.aggregate(F.slice(held, first, STRIDE), F.struct(done["at"].alias("at"), F.array().cast(span).alias("spans")), step)
        return _with(part, lambda p: F.struct(p["at"].alias("at"), F.concat(done["parts"], F.array(p["spans"])).alias("parts")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("parts"))
    return _with(steps, lambda held: F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(held), F.lit(STRIDE)), start, lambda done, first: stride(done, first, held))["parts"]))


def occurrences(text: Column, pattern: Column | str) -> Column:
    """Matches of `pattern` in `text` from left to right: `start` and `stop` (code points), and `value`."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def steps(between: Column) -> Column:
        found = F.zip_with(between, F.regexp_extract_all(text, regex, F.lit(0)), lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("value")))
        return F.filter(found, lambda s: s["value"].isNotNull())

    return F.when(F.regexp_like(text, regex), _placed(_with(F.split(text, regex, -1), steps)))


def _hits(text: Column) -> Column:
    """All real matches of all kinds in order of start, then of kind."""

    def of(rank: int, kind: Kind) -> Column:
        real = F.filter(occurrences(text, kind.pattern), lambda s: kind.real(s["value"]))
        full = F.transform(real, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["stop"], F.lit(kind.name).alias("kind"), s["value"]))
        return F.coalesce(full.cast(f"array<{HIT}>"), F.array().cast(f"array<{HIT}>"))

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _masked(value: Column, kind: Kind, mask: str) -> Column:
    """A text with `mask` in place of the matches of a kind."""
    masked_match = lambda m: F.when(m.isNull(), F.lit("")).when(kind.real(m), F.lit(mask)).otherwise(m)

    def masked(text: Column) -> Column:
        parts = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda b, m: F.array(b, masked_match(m)))
        return F.when(text.rlike(kind.pattern), F.array_join(F.flatten(parts), "")).otherwise(text)

    return _with(value, masked)


def _values() -> Column:
    """Hashes of the different values among `hits`."""
    return F.array_distinct(F.transform("hits", lambda h: F.xxhash64(h["kind"], F.lower(h["value"]))))


def protected_values(docs: DataFrame) -> DataFrame:
    """`doc_id`, `_hash` (of the text), `hits` (the personal data found), `beside` (the different other words of the text, if any is found) and `_row` (a number) of every row of `docs`, written out."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"), _hits(F.coalesce("text", F.lit(""))).alias("hits"))
    rest = F.col("text")
    for kind in KINDS:
        rest = _masked(rest, kind, "\n")  # no value goes on after a line break
    beside = F.when(F.size("hits") > 0, F.array_distinct(words(rest)))
    return marked.select("doc_id", "_hash", "hits", beside.alias("beside"), F.monotonically_increasing_id().alias("_row")).checkpoint()


def telling_terms(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms that give a value away: `_group` (of values), `term` and `disclosure` (0 to 1); and the `_group` of each `_value` (hash of a protected value).

    `found` are the `protected_values` of `docs`. How telling a term is depends only on the documents
    that hold the value, so values that stand in the same documents, such as the addresses of
    one staff directory, are one group.
    """
    # Copies of a document make no case of their own; a signature that different documents share does.
    copies = found.filter(F.size("hits") > 0).groupBy("_hash").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("copies"))
    texts = found.join(copies.drop("_hash"), F.col("_row") == F.col("_first")).select("_row", "copies", _values().alias("values"), "beside").checkpoint()
    valued = texts.select("_row", "copies", F.explode("values").alias("_value"))
    total = found.count()
    known = F.least(F.lit(0.5), F.col("holders") / F.lit(total))
    # A term in more documents than this falls short even if it stands in all that hold the value.
    most = F.ceil(F.col("holders") * F.pow(known, F.lit(GENERALISE_FROM - 1)))
    spread = valued.groupBy("_value").agg(
        F.sum("copies").alias("holders"), F.count(F.lit(1)).alias("texts"), F.sum(F.xxhash64("_row").cast("decimal(38,0)")).alias("rows")
    ).filter(F.col("texts") >= MIN_TEXTS)
    grouped = spread.select("_value", F.xxhash64("holders", "texts", "rows").alias("_group"), "holders", most.alias("most")).checkpoint()
    groups = grouped.select("_value", "_group")
    if grouped.isEmpty():
        return groups.select("_group", F.lit("").alias("term"), F.lit(0.0).alias("disclosure")), groups
    repeated = grouped.select(F.col("_value").alias("_v"), F.struct("_group", "holders", "most").alias("value"))

    # Counted before any join, so that a common word is one row there and not one for each document.
    spoken = docs.select(F.explode(F.transform(F.array_distinct(words(F.col("text"))), lambda word: F.xxhash64(word))).alias("_term"))
    usage = spoken.groupBy("_term").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") >= MIN_TEXTS).checkpoint()
    common = usage.filter(F.col("documents") > COMMON_SHARE * total)

    held = valued.join(_small(repeated), F.col("_value") == F.col("_v")).groupBy(F.col("_row").alias("_r")).agg(F.collect_set("value").alias("held"))
    beside = texts.join(held, F.col("_row") == F.col("_r")).select("copies", "held", F.explode("beside").alias("term"))
    beside = beside.join(_small(common), F.xxhash64("term") == F.col("_term"), "left")
    possible = F.filter("held", lambda value: value["most"] >= F.coalesce("documents", F.lit(0)))
    pairs = beside.select("copies", "term", F.explode(possible).alias("value")).groupBy("value._group", "value.holders", "term")
    often = pairs.agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts")).filter(F.col("texts") >= MIN_TEXTS)
    # 1 less what is left to know about the value once the term is seen, out of what there was to know.
    left = F.log(F.least(F.lit(1.0), F.col("together") / F.col("documents")))
    told = often.join(usage, F.xxhash64("term") == F.col("_term")).withColumn("disclosure", 1 - left / F.log(known))
    return told.filter(F.col("disclosure") >= GENERALISE_FROM).select("_group", "term", "disclosure"), groups


def _exposed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The protected values of `docs`, and `_id`, `_text` (hash) and `terms` (where telling terms stand) of the documents with such terms."""
    found = protected_values(docs)
    telling, groups = telling_terms(docs, found)
    of_group = telling.select(F.col("_group").alias("_g"), "term", "disclosure")
    values = found.select("doc_id", "_hash", F.explode(_values()).alias("_v"))
    held = values.join(_small(groups), F.col("_v") == F.col("_value")).select("doc_id", "_hash", "_group").distinct()
    strongest = held.join(of_group, F.col("_group") == F.col("_g")).groupBy(F.col("doc_id").alias("_id"), F.col("_hash").alias("_text"), "term").agg(F.max("disclosure").alias("disclosure")).checkpoint()

    # The words of these documents are looked up like any key: a pattern of many terms would be tried at every letter.
    named = strongest.select("_id", "_text").distinct()
    texts = docs.join(_small(named), _same_row(docs, F.xxhash64(docs["text"]), named))
    texts = texts.select(F.col("_id").alias("_i"), F.col("_text").alias("_t"), occurrences(F.col("text"), WORD).alias("words")).dropDuplicates(["_i", "_t"])
    spoken = texts.select("_i", "_t", F.explode("words").alias("word"))
    same = F.col("_i").eqNullSafe(F.col("_id")) & (F.col("_t") == F.col("_text")) & (F.lower("word.value") == F.col("term"))
    mask = F.when(F.col("disclosure") >= REMOVE_FROM, F.lit("")).otherwise(F.lit(GENERAL_TERM))
    place = F.struct("word.start", F.lit(len(KINDS)).alias("rank"), "word.stop", F.lit("term").alias("kind"), mask.alias("value"))
    placed = spoken.join(strongest, same).groupBy("_id", "_text").agg(F.collect_list(place).cast(f"array<{HIT}>").alias("terms")).checkpoint()
    return found, placed


def _same_row(docs: DataFrame, text_hash: Column, other: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(other["_id"]) & (text_hash == other["_text"])


def _small(exposed: DataFrame) -> DataFrame:
    return F.broadcast(exposed) if size_bound(exposed) <= broadcast_limit(exposed.sparkSession) else exposed


def _with_terms(hits: Column, terms: Column) -> Column:
    """Personal data and telling terms in order of start, then of kind."""
    return F.array_sort(F.concat(hits, F.coalesce(terms, F.array().cast(f"array<{HIT}>"))))


def personal_spans(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans` (`kind`, `start`, `stop`, in order of start) of personal data and telling terms in `docs` (`doc_id`, `text`).

    One row per input row. Start and stop are in code points, the stop exclusive. Spans of
    telling terms have the kind `term` and may lie inside another span. Null and empty texts
    have no spans.
    """
    found, exposed = _exposed(docs.select("doc_id", "text"))
    joined = found.join(_small(exposed), _same_row(found, F.col("_hash"), exposed), "left")
    return joined.select("doc_id", F.transform(_with_terms(F.col("hits"), F.col("terms")), lambda h: F.struct(h["kind"], h["start"], h["stop"])).alias("spans"))


def _cut(text: Column, hits: Column) -> Column:
    """`text` with every stretch that `hits` cover replaced by the mask of its first hit; `hits` are in order of start."""

    def part(source: Column, start: Column, stop: Column) -> Column:
        return source.substr((start + 1).cast("int"), F.greatest(stop - start, F.lit(0)).cast("int"))

    def step(done: Column, h: Column, chunk: Column, base: Column) -> Column:
        mask = F.when(h["kind"] == "term", h["value"]).otherwise(F.concat(F.lit("<"), h["kind"], F.lit(">")))
        fresh = F.concat(done["out"], part(chunk, done["at"] - base, h["start"] - base), mask)
        return F.struct(F.greatest(done["at"], h["stop"]).alias("at"), F.when(h["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    def stride(done: Column, first: Column, source: Column, held: Column) -> Column:
        # Finding a place in a text takes time in proportion to the place, so a long text is cut up first.
        block = F.slice(held, first, STRIDE)
        stop = F.greatest(done["at"], F.array_max(F.transform(block, lambda h: h["stop"])))
        begin = F.struct(done["at"].alias("at"), F.lit("").alias("out"))
        piece = _with(part(source, done["at"], stop), lambda chunk: F.aggregate(block, begin, lambda d, h: step(d, h, chunk, done["at"])))
        return _with(piece, lambda p: F.struct(p["at"].alias("at"), F.concat(done["parts"], F.array(p["out"])).alias("parts")))

    def whole(source: Column, held: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
        strides = F.sequence(F.lit(1), F.size(held), F.lit(STRIDE))
        cut = F.aggregate(strides, start, lambda done, first: stride(done, first, source, held))
        return _with(cut, lambda c: F.concat(F.array_join(c["parts"], ""), part(source, c["at"], F.length(source))))

    return _with(text, lambda source: _with(hits, lambda held: F.when(F.size(held) > 0, whole(source, held)).otherwise(source)))


def sanitise(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind, and telling terms replaced or removed.

    Everything that `personal_spans` finds is taken out of the original text; stretches that overlap
    go as one. All rows and columns are kept; null texts stay null. Only documents that hold a
    protected value lose the terms that tell about it.
    """
    _, exposed = _exposed(docs.select("doc_id", "text"))
    joined = docs.join(_small(exposed), _same_row(docs, F.xxhash64(docs["text"]), exposed), "left")
    text = _cut(docs["text"], _with_terms(_hits(F.coalesce(docs["text"], F.lit(""))), exposed["terms"]))
    return joined.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns])
