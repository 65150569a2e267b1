"""Streaming ingestion of CSV delivery files into the flat sales table.

The stream carries delivery lines (file_name, line_no, line) as they land, in any grouping:
one landing file may hold several export files, and an export file's lines may arrive over
several micro-batches. Every micro-batch first stages its lines in a Parquet table,
partitioned by the micro-batch id, and then loads the export files that are complete.

A file's own lines don't tell when it is complete, so the caller says so: `finished` names the
files whose lines have all landed, and the flush at the end of the input (`flush_delivery_ingest`)
takes what is left. Until then a file only waits in the staging table, for however long its lines
take. A small arrivals index (one row per file and micro-batch) finds its lines again, so a
micro-batch never scans staged lines of other files. Complete files go through the same load as
the batch job: parsing, whole-file rejection, skipping of committed files, dynamic partition
overwrite, and start and finish rows in the load log. Files that loaded nothing (rejected ones,
or a header alone) are noted as handled and not parsed again.

Restarts: the stream's checkpoint records which landing files were processed; a replayed
micro-batch rewrites its own staging partition with the same lines, and the load log makes
every export file commit at most once (a file whose load stopped half way is rewritten in
place, never duplicated).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petstar import load as LD
from petstar.session import ensure_checkpoint_dir, path_exists

STAGED = "staged_lines"
ARRIVALS = "arrivals"
HANDLED = "handled_files"


def _staged_dir(target_dir: str) -> str:
    return os.path.join(target_dir, STAGED)


def _arrivals_dir(target_dir: str) -> str:
    return os.path.join(target_dir, ARRIVALS)


def _overwrite_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("arrival_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_batch")
        .parquet(path)
    )


def _open_files(spark: SparkSession, target_dir: str, prior_log: DataFrame) -> DataFrame:
    """`file_name` and `arrival_batch` of staged files that are neither committed nor handled."""
    arrivals = spark.read.schema("file_name string, arrival_batch bigint").parquet(os.path.join(target_dir, ARRIVALS))
    log = LD.read_log(spark, prior_log, os.path.join(target_dir, "load_log"))
    done = log.filter(F.col("finished_at").isNotNull()).select("file_name")
    handled = os.path.join(target_dir, HANDLED)
    if path_exists(spark, handled):
        done = done.union(spark.read.schema("file_name string").parquet(handled))
    return arrivals.join(done.distinct(), "file_name", "left_anti")


def _load_files(spark: SparkSession, files: DataFrame, prior_log: DataFrame, manifest: DataFrame, target_dir: str) -> None:
    """Load the staged `files` (`file_name`, `arrival_batch`), one copy per line, and note them as handled."""
    staged = spark.read.schema("file_name string, line_no bigint, line string, arrival_batch bigint").parquet(os.path.join(target_dir, STAGED))
    lines = staged.join(files, ["file_name", "arrival_batch"], "left_semi")
    # The list is fixed before the load, whose log would change what is still open.
    names = files.select("file_name").distinct().checkpoint()
    LD.load_delivery(spark, lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"]), prior_log, manifest, target_dir)
    names.write.mode("append").parquet(os.path.join(target_dir, HANDLED))


def start_delivery_ingest(
    spark: SparkSession,
    lines_stream: DataFrame,
    prior_log: DataFrame,
    manifest: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    finished: Callable[[], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of `lines_stream` into `target_dir`; returns the running query.

    `finished` is called in every micro-batch for the names (`file_name`) of export files that
    have landed completely, such as those a sender has marked. Without it files are loaded by
    the flush alone.
    """
    ensure_checkpoint_dir(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        _overwrite_batch(lines, batch_id, _staged_dir(target_dir))
        _overwrite_batch(lines.select("file_name").distinct(), batch_id, _arrivals_dir(target_dir))
        if finished is not None:
            ready = _open_files(spark, target_dir, prior_log).join(finished().select("file_name").distinct(), "file_name", "left_semi")
            if not ready.isEmpty():
                _load_files(spark, ready, prior_log, manifest, target_dir)

    writer = lines_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush_delivery_ingest(spark: SparkSession, prior_log: DataFrame, manifest: DataFrame, target_dir: str) -> None:
    """At the end of the input: load every staged export file that is still open."""
    if path_exists(spark, _arrivals_dir(target_dir)):
        ensure_checkpoint_dir(spark)
        _load_files(spark, _open_files(spark, target_dir, prior_log), prior_log, manifest, target_dir)


def ingested_records(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every record the ingest has appended to the flat sales table under `target_dir`."""
    files = spark.read.schema(LD.LOG_SCHEMA).parquet(os.path.join(target_dir, "load_log"))
    finished = files.filter(files.finished_at.isNotNull()).select("file_name").distinct()
    return LD.loaded_records(spark, target_dir, finished)
