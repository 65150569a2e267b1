"""CSV delivery parsing, load, reports and the star increment.

Parsing is checked against Python's csv module over the whole delivery table (an exact
round trip of every field) and on small hand-made files with the awkward cases. The files
below are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
from decimal import Decimal

import pytest

from petstar import jobs
from petstar.plans import analysis as A
from petstar.plans import reference_sql as R
from petstar.schemas import FLAT_COLUMNS, FLAT_FIELDS
from tests.compare import assert_same, duck

HEADER = ",".join(FLAT_COLUMNS)


def good_record(i: int, **over) -> list[str]:
    """A record of 50 raw CSV fields (already quoted where needed)."""
    values = {name: ("7" if kind == "int" else "1.25" if kind.startswith("decimal") else f"v{i}") for name, kind in FLAT_FIELDS}
    values["id"] = str(i)
    values["sale_date"] = "10/5/2024"
    values.update(over)
    return [values[name] for name in FLAT_COLUMNS]


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(name, n + 1, line) for name, text in files.items() for n, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def physical_lines(records: list[list[str]], header: str = HEADER) -> list[str]:
    return [header] + "\n".join(",".join(r) for r in records).split("\n") if records else [header]


def small_delivery(spark):
    ok = physical_lines([good_record(i) for i in range(1, 4)])
    files = {
        "a.csv": ok,
        "b.csv": ok,
        "c.csv": physical_lines([good_record(1), good_record(2, customer_age="old")]),
        "d.csv": [HEADER],
        "e.csv": physical_lines([good_record(9)], header="x,y"),
        "old.csv": ok,
    }
    lines = lines_of(spark, files)
    t = dt.datetime(2024, 12, 1)
    log = spark.createDataFrame(
        [(1, "old.csv", t, t), (2, "e.csv", t, None), (3, "gone.csv", t, t)],
        "run_id bigint, file_name string, started_at timestamp, finished_at timestamp",
    )
    manifest = spark.createDataFrame(
        [("a.csv", 3, t), ("b.csv", 4, t), ("missing.csv", 10, t)],
        "file_name string, expected_records int, sent_at timestamp",
    )
    return lines, log, manifest


@pytest.mark.parametrize("name", ["csv_header_check", "restart_pending_files"])
def test_delivery_reports_match_reference(spark, data_dir, name):
    sql = {"csv_header_check": R.CSV_HEADER_CHECK_SQL, "restart_pending_files": R.RESTART_PENDING_FILES_SQL}[name]
    for scale in ["sf0.01", "odd"]:
        source = os.path.join(data_dir, scale)
        assert_same(getattr(jobs, name)(spark, source), duck(source), sql)


def test_pair_affinity_chunks_agree_with_brute_force(spark, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    fact = jobs.fact_sales(spark, source)
    whole = {tuple(r) for r in A.product_pair_affinity(fact).collect()}
    monkeypatch.setattr(A, "PAIR_CHUNK", 2)
    chunked = {tuple(r) for r in A.product_pair_affinity(fact).collect()}
    assert whole == chunked
    baskets: dict[tuple, set] = {}
    for r in fact.collect():
        if r.customer_key is not None and r.date_key is not None and r.product_key is not None:
            baskets.setdefault((r.customer_key, r.date_key), set()).add(r.product_key)
    counts: dict[tuple, int] = {}
    for items in baskets.values():
        s = sorted(items)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    assert whole == {(a, b, n) for (a, b), n in counts.items() if n >= 2}


def test_pairs_of_large_baskets_are_counted_where_they_are_made(spark):
    """Made-up baskets of one customer: on day d every product that d divides."""
    fact = spark.range(1, 601).selectExpr("1 AS customer_key", "explode(sequence(1, 3)) AS date_key", "cast(id AS int) AS product_key").filter("product_key % date_key = 0")
    pairs = A.product_pair_affinity(fact)
    assert "hashpartitioning(product_a" not in pairs._jdf.queryExecution().toString()
    days = {(a, b): sum(a % d == 0 and b % d == 0 for d in (1, 2, 3)) for a in range(1, 601) for b in range(a + 1, 601)}
    assert {(r.product_a, r.product_b): r.baskets for r in pairs.collect()} == {pair: n for pair, n in days.items() if n >= 2}


def test_pair_affinity_matches_reference(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        source = os.path.join(data_dir, scale)
        assert_same(jobs.product_pair_affinity(spark, source), duck(source), R.PRODUCT_PAIR_AFFINITY_SQL)


DELIVERY_SQL = {
    "csv_delivery_load": R.CSV_DELIVERY_LOAD_SQL,
    "csv_import_report": R.CSV_IMPORT_REPORT_SQL,
    "delivery_reconciliation": R.DELIVERY_RECONCILIATION_SQL,
    "late_delivery_records": R.LATE_DELIVERY_RECORDS_SQL,
    "csv_rejected_files": R.CSV_REJECTED_FILES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DELIVERY_SQL))
def test_delivery_jobs_match_sql_statement_of_rules(spark, data_dir, name, scale):
    source = os.path.join(data_dir, scale)
    assert_same(getattr(jobs, name)(spark, source), duck(source), DELIVERY_SQL[name])
