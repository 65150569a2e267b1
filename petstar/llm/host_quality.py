"""Quality rules judged per host: a document answers for its own text and for where it comes from.

Every document is measured against a set of rules. The share of a host's documents that fail a
rule is shrunk towards the share over all hosts by a beta prior fitted to the hosts themselves,
so that a host with three documents is not condemned by three failures. An odd document on a host
that rarely breaks a rule is taken for an exception and stays; on a host that breaks it again
and again it is one of many of its kind and goes. Documents that break no rule stay wherever
they come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.operators.joins import size_bound
from petstar.session import broadcast_limit, ensure_checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
# A document below these limits is rejected on any host.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Rules that count against a host: name and condition on the measures.
HOST_RULES = {
    "symbols": "3 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_words": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
# A host is bad for a rule when it is expected to break it in more than this share of documents.
MAX_HOST_RATE = 0.02


def measured(docs: DataFrame) -> DataFrame:
    """The columns of `docs` and a struct `_measures` of its `text`; a null text counts as empty.

    Words are runs without ASCII white space. `n_words`; `word_chars` (code points in words);
    `n_symbols` (characters of `#*$%&|<>`); `n_lines` (with a word) and of these `n_dup_lines`
    (equal to an earlier one); `n_repeat_words` (words inside three-word windows that occur at
    least twice in the text).
    """
    text = F.coalesce("text", F.lit(""))
    step = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"))
    step = step.withColumn("words", F.array_remove(F.split("text", f"[{BLANKS}]+"), ""))
    step = step.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    # Windows as 64-bit hashes; the last two places have no whole window.
    window = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    step = step.withColumn("windows", F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Only texts that repeat a window are sorted: equal windows become neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
    step = step.withColumn("placed", F.when(repeats, placed))

    def twin(entry: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1).getField("w"), F.get("placed", i + 1).getField("w")
        return F.coalesce(entry.getField("w") == before, F.lit(False)) | F.coalesce(entry.getField("w") == after, F.lit(False))

    step = step.withColumn("starts", F.sort_array(F.filter("placed", twin).getField("at")))
    # A window covers three words, or as many as lie before the next repeated window.
    covered = F.transform("starts", lambda at, i: F.least(F.lit(3), F.get("starts", i + 1) - at))
    measures = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )
    # Filters on the measures stay above the generated column; pushed below it, they would be
    # written out in terms of the text and measure it over and over.
    return step.select("row", F.explode(F.array(measures)).alias("_measures")).select("row.*", "_measures")


def _broken() -> Column:
    """Names of the host rules that a document breaks."""
    fields = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

    def condition(rule: str) -> Column:
        return F.expr(" ".join(f"_measures.{part}" if part in fields else part for part in rule.split()))

    return F.array_compact(F.array(*[F.when(condition(rule), F.lit(name)) for name, rule in HOST_RULES.items()]))


def _base_failed() -> Column:
    words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def bad_hosts(documents: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """`_host` and `_bad_for` (rule names) of hosts expected to break a rule in more than `max_rate` of their documents.

    All documents count, also those below the common limits. The prior's mean is the failure rate over all documents and its weight comes from how far
    the hosts' rates spread around it (method of moments, hosts weighted by their documents). Documents with a null host are one host.
    """
    flags = [F.sum(F.array_contains("_broken", name).cast("int")).alias(name) for name in HOST_RULES]
    hosts = documents.select(F.col(host).alias("_host"), _broken().alias("_broken")).groupBy("_host").agg(F.count(F.lit(1)).alias("docs"), *flags)
    long = hosts.select("_host", "docs", F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed")) for n in HOST_RULES])).alias("r"))
    long = long.select("_host", "docs", "r.rule", "r.failed", (F.col("r.failed") / F.col("docs")).alias("rate"))
    totals = (F.sum("failed") / F.sum("docs")).alias("mean"), (F.sum(F.col("failed") * F.col("rate")) / F.sum("docs")).alias("square")
    prior = long.groupBy("rule").agg(*totals).withColumn("spread", F.col("square") - F.col("mean") * F.col("mean"))
    even = F.col("mean") * (1 - F.col("mean"))
    # As many documents as the prior weighs: none if hosts differ as much as they can, very many if not at all.
    weight = F.greatest(F.lit(1.0), even / F.greatest("spread", F.lit(1e-6)) - 1)
    expected = (F.col("failed") + F.col("mean") * weight) / (F.col("docs") + weight)
    return (
        long.join(F.broadcast(prior), "rule")  # one row for each rule
        .filter(expected > max_rate)
        .groupBy("_host")
        .agg(F.collect_set("rule").alias("_bad_for"))
    )


def _judged(documents: DataFrame, hosts: DataFrame, host: str) -> DataFrame:
    """`documents` with `_kept`: neither below the common limits nor breaking a rule its host is bad for."""
    if size_bound(hosts.select("_host")) <= broadcast_limit(documents.sparkSession):
        hosts = F.broadcast(hosts)
    joined = documents.join(hosts, documents[host].eqNullSafe(hosts["_host"]), "left")
    at_fault = F.coalesce(F.arrays_overlap(_broken(), F.col("_bad_for")), F.lit(False))
    return joined.withColumn("_kept", ~_base_failed() & ~at_fault).drop("_host", "_bad_for")


def document_verdicts(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of every row of `docs` (`doc_id`, `text` and the `host` column).

    One row per input row, repeated rows and null ids included: `doc_id`, `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed` and `kept`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    documents = measured(docs.select("doc_id", F.col(host).alias("_from"), "text")).drop("text").checkpoint()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return _judged(documents, bad_hosts(documents, "_from", max_rate).checkpoint(), "_from").select(
        "doc_id", *[F.col(f"_measures.{n}") for n in names], _base_failed().alias("base_failed"), F.col("_kept").alias("kept")
    )


def keep_good(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of `docs` that `document_verdicts` keeps, with all their columns.

    Texts are measured once to judge the hosts and once more to judge the documents, which
    spares shuffling them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Other columns may have any name, also one that is used here.
    plain = docs.toDF(*[name if name in ("text", host) else f"column {i}" for i, name in enumerate(docs.columns)])
    documents = measured(plain)
    good = _judged(documents, bad_hosts(documents, host, max_rate).checkpoint(), host).filter("_kept")
    return good.select(*[F.col(f"`{name}`") for name in plain.columns]).toDF(*docs.columns)
