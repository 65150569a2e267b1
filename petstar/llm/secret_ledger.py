"""Secrets in texts, scanned once per content and rule version.

Every version of every document is addressed by the SHA-256 of its text. A ledger records
which contents have been scanned by which version of which rule, with what was found. A run scans
only the pairs of content and rule version that the ledger lacks, each content once however many
documents hold it, and joins the findings back to all of them. Changing one rule therefore
costs one scan for that rule, and adding documents costs a scan of the new texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.session import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern, searched without overlaps from the left; matches whose `group` is shorter than `least` are dropped.

    `version` is raised whenever any of the other fields change.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", 1, r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 16),
    # A run of hex digits is taken whole, so only its first digit needs looking at.
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"
LEDGER_SCHEMA = f"blob string, kind string, version int, spans {SPANS}"


def find(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Start and end (exclusive) of the rule's matches in `text`, in code points."""
    return [m.span() for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]


def _scan(unseen: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for contents (`blob`, `text`, and `done`: rule versions that are in the ledger)."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blob, text, done in zip(*(batch.column(name) for name in ("blob", "text", "done"))):
                text, done = text.as_py() or "", set(done.as_py() or ())
                for rule in rules:
                    if f"{rule.kind}:{rule.version}" not in done:
                        found = [{"kind": rule.kind, "start": a, "stop": b} for a, b in find(rule, text)]
                        rows.append((blob.as_py(), rule.kind, rule.version, found))
            types = pa.string(), pa.string(), pa.int32(), spans
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["blob", "kind", "version", "spans"])

    return unseen.mapInArrow(scan, LEDGER_SCHEMA)


def update_ledger(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in `ledger_dir` lacks for the texts of `docs`, append it, and return the ledger.

    The folder is made on first use and only ever added to. A run that dies leaves no rows
    behind; two runs at once may both add a pair, which readers fold.
    """
    spark = docs.sparkSession
    # Copies fold before the shuffle, so a text that fills the table is still sent once per task.
    blobs = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger_dir):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
        done = ledger.groupBy(F.col("blob").alias("_blob")).agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
        blobs = blobs.join(done, F.col("blob") == F.col("_blob"), "left").drop("_blob")
        current = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
        unseen = blobs.filter(F.col("done").isNull() | (F.size(F.array_except(current, "done")) > 0))
    else:
        unseen = blobs.withColumn("done", F.lit(None).cast("array<string>"))
    _scan(unseen, rules).write.mode("append").parquet(ledger_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def document_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of `docs` (`doc_id`, `text`): `doc_id` and `spans`, ordered by start, then by rule.

    One row per input row. Start and end are in code points, the end exclusive. Null and empty
    texts hold nothing.
    """
    ledger = update_ledger(docs, ledger_dir, rules)
    order = F.array(*[F.lit(r.kind) for r in rules])
    current = F.concat_ws(":", "kind", "version").isin([f"{r.kind}:{r.version}" for r in rules])
    # At most one list per rule meets in a group; contents without findings have no row.
    lists = ledger.filter(current & (F.size("spans") > 0)).groupBy("blob", "kind").agg(F.first("spans").alias("spans"))
    placed = F.transform(F.flatten(F.collect_list("spans")), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span")))
    found = lists.groupBy(F.col("blob").alias("_blob")).agg(F.array_sort(placed).getField("span").alias("spans"))
    held = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return held.join(found, F.col("blob") == F.col("_blob"), "left").select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
