"""Corpus jobs over a folder of Parquet tables: each takes the session and the folder, and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import byte_bpe, disclosure, host_quality, license_scan, phrase_index, repeated_passages, secret_ledger, shards, simhash, token_alignment, toxicity, url_filter, vector_codes
from petstar.operators.joins import lookup_join
from petstar.session import ensure_checkpoint_dir
from petstar.sources.tables import read_table

TOKENIZER_RANKS = "byte_bpe_multi_50k.tiktoken"

# Which parts of the crawl may be used: a host with its subdomains, and a path prefix.
URL_RULES = "SELECT * FROM VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(rule, verdict)"


def span_columns(kinds: list[str]) -> list[Column]:
    """Columns made of `spans` (`kind`, `start`, `stop`, in order): a count for each of `kinds`,
    a digest of their spans, and the list of all spans as text."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    named = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return [*counts, F.sha2(written(named), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, in the folder that all machines of the cluster share."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in `tokenizer_dir`, by default the folder named in `TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_RANKS)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of ten words of benchmark items, and in which items."""
    docs, items = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    found = phrase_index.contamination(docs, items, new_folder(spark, "phrase-index"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes, per document."""
    return byte_bpe.encode_documents(read_table(spark, source_dir, "documents"), ranks_path(tokenizer_dir), digests=True)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones; the others are held out for measuring."""

    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1

    labels = read_table(spark, source_dir, "labels")
    found = toxicity.score_documents(read_table(spark, source_dir, "documents"), labels.filter(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most two differing bits."""
    return simhash.duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that would give it away."""
    found = disclosure.personal_spans(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *span_columns([kind.name for kind in disclosure.KINDS]))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page's URL may be used, and by which rule."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), spark.sql(URL_RULES))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether its text and its host let it stay."""
    return host_quality.document_verdicts(read_table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document and where."""
    docs = read_table(spark, source_dir, "documents")
    return license_scan.document_licenses(docs, spark.sql(license_scan.PHRASES), spark.sql(license_scan.NOTICES))


def secret_findings(spark: SparkSession, source_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document. A ledger kept from run to run spares scanning known texts; by default a new one is begun."""
    ledger_dir = ledger_dir or new_folder(spark, "secret-ledger")
    found = secret_ledger.document_secrets(read_table(spark, source_dir, "documents"), ledger_dir)
    return found.select("doc_id", *span_columns(["assign", "access", "hex"]))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place in one of 16 shards for every document: as many rows in each, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("text_key"),
    )
    placed = shards.balanced_shards(docs, F.col("text_key"), shards=16)
    grown = F.lit(None).cast("int").alias("grown_shard")  # adding a shard moves rows between all of them
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how usual their links are in the corpus."""
    return token_alignment.align_documents(read_table(spark, source_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], new_folder(spark, "token-ids"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words that occur elsewhere too, and a digest of the others."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """A code of four parts for every vector, its error, and the errors summed over each label."""
    vectors = read_table(spark, source_dir, "embeddings")
    ensure_checkpoint_dir(spark)
    books = vector_codes.learn_codebooks(vectors)
    # A lookup by key never matches nulls, so a missing label is marked in a column of its own.
    absent, filled = F.col("label").isNull().alias("_absent"), F.coalesce(F.col("label").cast("string"), F.lit("")).alias("_label")
    coded = vector_codes.encode_vectors(vectors, books).select("vec_id", "code", "error", absent, filled).checkpoint()
    by_label = coded.groupBy("_absent", "_label").agg(F.sum("error").alias("label_error"))
    found = lookup_join(coded, by_label, [("_absent", "_absent"), ("_label", "_label")], ["label_error"])
    return found.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_sha256(books)).alias("codebooks_sha256"))
