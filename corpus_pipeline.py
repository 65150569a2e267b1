"""From raw documents to token ids for training: clean, deduplicate, decontaminate, sanitise and encode.

Every stage is a function of the session, the documents that the stage before it kept, and the
folder of source tables. Its result is written as Parquet before the next stage reads it, so a
lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.llm import byte_bpe, disclosure, host_quality, phrase_index, simhash
from petstar.llm.queries import new_folder, ranks_path
from petstar.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text and host pass the quality rules."""
    return host_quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return phrase_index.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"), new_folder(spark, "phrase-index"), window=10)


def sanitised_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that give it away taken out of their texts."""
    return disclosure.sanitise(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, ranks_path())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal_data", sanitised_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the table `documents`; returns the result of the last."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name)
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
