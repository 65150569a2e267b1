"""Builds side by side, repeated appends, late lines of a delivery, exact averages and e-mail variants."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from petstar import jobs, lake
from petstar.functions.numeric import decimal_avg
from petstar.plans.quality import email_variant_collisions
from petstar.schemas import FLAT_COLUMNS, FLAT_SCHEMA
from petstar.sources.tables import read_table
from petstar.streaming import ingest


def test_tables_in_use_outlive_a_rebuild(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    before = jobs.dim_customer(spark, source)
    jobs.star_schema_build(spark, source)
    assert before.count() == jobs.dim_customer(spark, source).count()
    assert jobs.report_marts_build(spark, source).filter("row_count > 0").count() == 6


def test_appending_a_delivery_twice_adds_nothing(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = jobs.incremental_fact_append(spark, source)
    assert first.count() > 0
    assert jobs.incremental_fact_append(spark, source).count() == 0
    other = spark.read.parquet(os.path.join(source, "pet_sales_flat.parquet")).select(*FLAT_COLUMNS).limit(5)
    other = other.select(F.lit("another delivery").alias("file_name"), F.monotonically_increasing_id().cast("int").alias("record_no"), *FLAT_COLUMNS)
    more = lake.grow_star(spark, source, other).count()
    facts = lake.grown_star(spark, source)["fact_sales"]
    assert more >= 5 and facts.count() == jobs.fact_sales(spark, source).count() + first.count() + more
    assert facts.select("sales_key").distinct().count() == facts.count()


def test_lines_may_arrive_at_any_time_until_a_file_is_finished(spark, tmp_path):
    """The delivery is made up: records of fifty fields in which only the id is set."""
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "target", "checkpoint"))
    schema = "file_name string, line_no bigint, line string"
    log = spark.createDataFrame([], "run_id bigint, file_name string, started_at timestamp, finished_at timestamp")
    manifest = spark.createDataFrame([], "file_name string, expected_records int, sent_at timestamp")
    done: list[tuple[str]] = []

    def arrive(name: str, lines: range) -> None:
        rows = [(name, n, ",".join(FLAT_COLUMNS) if n == 1 else f"{n}" + "," * 49) for n in lines]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        finished = lambda: spark.createDataFrame(done, "file_name string")
        ingest.start_delivery_ingest(spark, stream, log, manifest, target, checkpoint, finished).awaitTermination()

    arrive("a.csv", range(1, 4))
    arrive("b.csv", range(1, 3))
    arrive("header.csv", range(1, 2))
    done += [("b.csv",), ("header.csv",)]
    arrive("a.csv", range(4, 6))
    assert [r.file_name for r in ingest.ingested_records(spark, target).collect()] == ["b.csv"]
    done.append(("a.csv",))
    arrive("c.csv", range(1, 2))
    ingest.flush_delivery_ingest(spark, log, manifest, target)
    got = sorted((r.file_name, r.id) for r in ingest.ingested_records(spark, target).collect())
    assert got == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2)]


def test_averages_are_rounded_once(spark):
    rows = [("100.00", 20001), ("0.01", 2), ("-0.01", 2), ("10.00", 3), ("1.00", 0), (None, 1), ("9999999999999.99", 1)]
    averages = decimal_avg(F.col("total").cast("decimal(20,2)"), F.col("n")).cast("string")
    got = spark.createDataFrame(rows, "total string, n bigint").select(averages.alias("average"))
    assert [r.average for r in got.collect()] == ["0.00", "0.01", "-0.01", "3.33", None, None, "9999999999999.99"]


def test_variants_by_simple_lower_case(spark):
    emails = ["ΝΙΚΟΣ@x.example", "νικοσ@x.example", "İda@x.example", " ida@x.example"]
    flat = spark.createDataFrame([(e,) for e in emails], "customer_email string")
    assert sorted((r.variants, r.sale_rows) for r in email_variant_collisions(flat).collect()) == [(2, 2), (2, 2)]
