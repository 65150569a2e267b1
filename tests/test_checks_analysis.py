"""Checks and analyses over the star schema against their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from petstar import jobs, lake
from petstar.functions.dates import parse_us_date
from petstar.plans import checks as C
from petstar.plans import reference_sql as R
from petstar.plans import star as S
from petstar.sources.tables import read_flat
from tests.compare import assert_same, duck

CASES = {
    "star_table_counts": R.STAR_TABLE_COUNTS_SQL,
    "mart_table_counts": R.MART_TABLE_COUNTS_SQL,
    "fk_null_audit": R.FK_NULL_AUDIT_SQL,
    "control_totals": R.CONTROL_TOTALS_SQL,
    "top5_products_by_revenue": R.TOP5_PRODUCTS_BY_REVENUE_SQL,
    "top5_customers_by_spend": R.TOP5_CUSTOMERS_BY_SPEND_SQL,
    "natural_key_collisions": R.NATURAL_KEY_COLLISIONS_SQL,
    "unmatched_natural_keys": R.UNMATCHED_NATURAL_KEYS_SQL,
    "seller_performance": R.SELLER_PERFORMANCE_SQL,
    "category_revenue_yoy": R.CATEGORY_REVENUE_YOY_SQL,
    "store_revenue_share": R.STORE_REVENUE_SHARE_SQL,
    "country_category_rollup": R.COUNTRY_CATEGORY_ROLLUP_SQL,
    "monthly_revenue_running_total": R.MONTHLY_REVENUE_RUNNING_TOTAL_SQL,
    "fact_year_partitioned_write": R.FACT_YEAR_PARTITIONED_WRITE_SQL,
    "star_schema_build": R.STAR_SCHEMA_BUILD_SQL,
    "report_marts_build": R.REPORT_MARTS_BUILD_SQL,
    "report_views_publish": R.REPORT_VIEWS_PUBLISH_SQL,
    "verification_report": R.VERIFICATION_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, scale):
    source = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, source)
    assert_same(df, duck(source), CASES[name])


def test_star_build_is_idempotent(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.star_schema_build(spark, source).collect()}
    second = {r.table_name: r.row_count for r in jobs.star_schema_build(spark, source).collect()}
    assert first == second
    assert set(first) == {"dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"}
    for name in ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier"]:
        df = getattr(jobs, name)(spark, source)
        key = df.columns[0]
        assert df.select(key).distinct().count() == df.count()


def test_a_star_of_dated_sales_has_no_missing_dates(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    counts = {r.table_name: r.row_count for r in jobs.star_schema_build(spark, source, str(tmp_path / "star")).collect()}
    fact = spark.read.parquet(str(tmp_path / "star" / "fact_sales"))
    assert fact.filter("date_key is null").isEmpty()
    # Dimension rows that only undated sales describe are missing too, so sales may match fewer rows than in the full star.
    dated = read_flat(spark, source).filter(parse_us_date("sale_date").isNotNull()).count()
    assert dated <= counts["fact_sales"] == fact.count() <= jobs.fact_sales(spark, source).filter("date_key is not null").count()


def test_key_audit_counts_rows_that_break_a_constraint(spark, data_dir):
    star = dict(lake.star_of(spark, os.path.join(data_dir, "sf0.001")))
    sound = C.star_key_audit(star).collect()
    assert len(sound) == 14 and not any(r.violations for r in sound)
    assert {r.constraint_type: r.checked_rows for r in sound if r.table_name == "fact_sales"} == {k: star["fact_sales"].count() for k in ("primary key", "foreign key")}

    # Made-up faults: a store key given twice, two missing, days listed repeatedly or unknown, and sales of a store that no row describes.
    star["dim_store"] = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "store_key int")
    star["dim_date"] = spark.createDataFrame([(20240101, "a"), (20240102, "a"), (20240103, None), (20240104, None)], "date_key int, full_date string")
    sales = [(1, 1), (2, 2), (3, 9), (4, 9), (5, None)]
    other_keys = ["customer_key", "seller_key", "product_key", "supplier_key", "date_key"]
    star["fact_sales"] = spark.createDataFrame(sales, "sales_key bigint, store_key int").withColumns(
        {name: F.lit(None).cast("int") for name in other_keys}
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in C.star_key_audit(star).collect()}
    assert found["dim_store", "store_key", "primary key"] == (5, 4)
    assert found["dim_date", "full_date", "unique"] == (4, 2)
    assert found["fact_sales", "store_key", "foreign key"] == (5, 2)
    assert sum(violations for _, violations in found.values()) == 8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_revenue_of_every_layer_is_explained(spark, data_dir, scale):
    rows = jobs.revenue_reconciliation(spark, os.path.join(data_dir, scale)).collect()
    flat = next(r.revenue for r in rows if r.layer == "flat")
    assert len(rows) == 7 and all(r.revenue == flat + r.repeated_revenue - r.dropped_revenue for r in rows)
    assert any(r.repeated_revenue for r in rows) and any(r.dropped_revenue for r in rows)


def test_fact_and_reconciliation_without_broadcasts(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    flat, star, marts = read_flat(spark, source), lake.star_of(spark, source), lake.marts_of(spark, source)
    expected = sorted(map(tuple, C.revenue_reconciliation(flat, star, marts).collect()))
    spark.conf.set("spark.petstar.broadcastLimitBytes", "-1")
    try:
        assert sorted(map(tuple, C.revenue_reconciliation(flat, star, marts).collect())) == expected
        fact = S.fact_sales(flat, *[star[name] for name in S.FACT_LOOKUPS])
        plan = fact._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.petstar.broadcastLimitBytes")
    measures = ["customer_key", "seller_key", "product_key", "store_key", "supplier_key", "date_key", "quantity", "total_price"]
    assert fact.select(measures).exceptAll(star["fact_sales"].select(measures)).isEmpty()
    # A natural key is not carried past its own lookup.
    assert not [line for line in plan.splitlines() if "Project [" in line and "customer_email#" in line and "seller_key#" in line]


def test_marts_views_and_verification(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    marts = {r.mart_name: r.row_count for r in jobs.report_marts_build(spark, source).collect()}
    assert set(marts) == {"rep1", "rep2", "rep3", "rep4", "rep5", "rep6"}
    assert spark.catalog.databaseExists("reports")
    views = {r.view_name: r.row_count for r in jobs.report_views_publish(spark, source).collect()}
    assert len(views) == 20 and spark.table("sales_trends_month").count() == views["sales_trends_month"]
    report = {r.check_name: (r.actual, r.passed) for r in jobs.verification_report(spark, source).collect()}
    assert len(report) == 1 + 7 + 1 + 6 + 20
    assert report["namespace:reports"] == (1, True)
    assert report["flat_rows"][1] is False
    assert all(passed for name, (_, passed) in report.items() if name != "flat_rows")
