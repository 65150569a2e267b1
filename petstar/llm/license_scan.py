"""Licence notices in texts, found by diagonal voting of word pairs.

Every rolling pair of words of a text is hashed and joined with the same hashes of a set of
templates. A match at text word `i` and template word `j` votes for the diagonal `i - j`: the
place where the template would start. A verbatim copy puts all its votes on one diagonal; a
copy with words added or left out spreads them over neighbouring ones, which are merged. A span
is reported when enough of its template's pairs are found within a length that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.operators.joins import size_bound
from petstar.session import broadcast_limit, ensure_checkpoint_dir

# Phrases that name a licence, looked for word by word. `slack` is how many words a copy may
# have gained or lost; `share` is the part of the template's word pairs that must be found.
PHRASES = """
SELECT *, 0 AS slack, 1.0D AS share FROM VALUES
    ('gnu general public license', 'gpl'),
    ('apache license', 'apache'),
    ('cc by', 'cc-by'),
    ('mit license', 'mit')
AS phrases(template, label)
"""
# Notices that put a work under one version of a licence.
NOTICES = """
SELECT *, 3 AS slack, 0.7D AS share FROM VALUES
    ('this work is licensed under the gnu general public license version 3', 'gpl-3.0'),
    ('this work is licensed under the gnu general public license version 2', 'gpl-2.0'),
    ('licensed under the apache license version 2 0', 'apache-2.0'),
    ('licensed under cc by 4 0', 'cc-by-4.0'),
    ('licensed under cc by sa 4 0', 'cc-by-sa-4.0'),
    ('licensed under cc by nc 4 0', 'cc-by-nc-4.0'),
    ('released under the mit license', 'mit-notice'),
    ('permission is hereby granted free of charge to any person obtaining a copy of this software', 'mit-text')
AS notices(template, label)
"""
# Notices that start within so many words of each other are readings of one notice.
SAME_PLACE = 4


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(column: str) -> Column:
    """Hashes of all pairs of neighbouring words of the array `column`."""
    pairs = F.transform(column, lambda word, i: F.xxhash64(word, F.get(column, i + 1)))
    return F.slice(pairs, 1, F.greatest(F.size(column) - 1, F.lit(0)))


def license_spans(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Places where the texts of `docs` (`doc_id`, `text`) hold a template.

    `templates` has `template` (two words or more), `label`, `slack` and `share`. Returns
    `doc_id`, `_text_hash`, `label`, `slack`, `start` (word number of the template's first word,
    from 0; where the copy is not verbatim, near it) and `found` (share of the template's word
    pairs). Rows equal in id and text give one set of spans.
    """
    known = templates.select("label", "slack", "share", words(F.col("template")).alias("words"))
    known = known.withColumn("length", F.size("words") - 1).select("*", F.posexplode(_pairs("words")).alias("place", "pair")).drop("words")
    if size_bound(known) <= broadcast_limit(docs.sparkSession):
        known = F.broadcast(known)
    worded = docs.select("doc_id", F.xxhash64("text").alias("_text_hash"), words(F.col("text")).alias("words"))
    rolling = worded.select("doc_id", "_text_hash", F.posexplode(_pairs("words")).alias("at", "pair"))
    key = ["doc_id", "_text_hash", "label", "length"]
    votes = rolling.join(known, "pair").select(*key, "slack", "share", "place", (F.col("at") - F.col("place")).alias("diagonal")).distinct()

    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    parted = votes.withColumn("apart", apart.cast("int"))
    band = F.sum("apart").over(along.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    banded = parted.withColumn("band", band)
    within = Window.partitionBy(*key, "band")
    first, last = F.min("diagonal").over(within), F.max("diagonal").over(within)
    # Votes of unrelated places can chain up into a band wider than any copy could be; every stretch of it that a copy could fill is judged by itself.
    stretches = F.when(last - first <= 2 * F.col("slack"), F.array(first)).otherwise(F.sequence(F.col("diagonal") - 2 * F.col("slack"), F.col("diagonal")))
    spans = banded.withColumn("stretches", stretches).withColumn("start", F.explode("stretches")).groupBy(*key, "slack", "share", "start").agg(
        F.min("diagonal").alias("begins"), (F.count_distinct("place") / F.col("length")).alias("found")
    )
    fits = (F.col("found") >= F.col("share")) & (F.col("begins") == F.col("start"))
    # Notices for different versions share most words: of those at one place the fullest wins.
    here = Window.partitionBy("doc_id", "_text_hash", F.col("slack") == 0).orderBy("start").rangeBetween(-SAME_PLACE, SAME_PLACE)
    best = spans.filter(fits).withColumn("best", F.max("found").over(here)).filter("slack = 0 or found = best")
    return best.select("doc_id", "_text_hash", "label", "slack", "start", "found")


def document_licenses(docs: DataFrame, phrases: DataFrame, notices: DataFrame) -> DataFrame:
    """Licences named in every row of `docs` (`doc_id`, `text`).

    One row per input row: `doc_id`, `n_words`, `n_base` (places of a phrase), `first_word` and
    `last_word` (smallest and largest start of these, else null), `base_labels` (of the phrases
    found) and `labels` (of the notices too; both sorted and comma-joined, empty if none) and
    `score` (largest share of a template found, 0 if none). Null texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base = F.col("slack") == 0
    spans = license_spans(docs, phrases.union(notices.select(phrases.columns)))
    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("found").alias("score"),
    )
    counted = docs.select("doc_id", F.xxhash64("text").alias("_text_hash"), F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
