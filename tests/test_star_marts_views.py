"""Star schema, marts and report views against their reference SQL."""

from __future__ import annotations

import os
import re

import pytest

from petstar import jobs
from petstar.operators.joins import lookup_join
from petstar.plans import reference_sql as R
from tests.compare import assert_same, duck

CASES = {
    "dim_customer": R.DIM_CUSTOMER_SQL,
    "dim_seller": R.DIM_SELLER_SQL,
    "dim_store": R.DIM_STORE_SQL,
    "dim_supplier": R.DIM_SUPPLIER_SQL,
    "dim_date": R.DIM_DATE_SQL,
    "dim_product": R.DIM_PRODUCT_SQL,
    "mart_product_sales": R.MART_PRODUCT_SALES_SQL,
    "mart_customers": R.MART_CUSTOMERS_SQL,
    "mart_time": R.MART_TIME_SQL,
    "mart_stores": R.MART_STORES_SQL,
    "mart_suppliers": R.MART_SUPPLIERS_SQL,
    "mart_product_quality": R.MART_PRODUCT_QUALITY_SQL,
    "top10_products_by_quantity": R.TOP10_PRODUCTS_BY_QUANTITY_SQL,
    "revenue_by_category": R.REVENUE_BY_CATEGORY_SQL,
    "product_rating_reviews": R.PRODUCT_RATING_REVIEWS_SQL,
    "top10_customers_by_spent": R.TOP10_CUSTOMERS_BY_SPENT_SQL,
    "customers_by_country": R.CUSTOMERS_BY_COUNTRY_SQL,
    "avg_check_per_customer": R.AVG_CHECK_PER_CUSTOMER_SQL,
    "sales_trends_month": R.SALES_TRENDS_MONTH_SQL,
    "sales_trends_year": R.SALES_TRENDS_YEAR_SQL,
    "avg_order_by_month": R.AVG_ORDER_BY_MONTH_SQL,
    "top5_stores_by_revenue": R.TOP5_STORES_BY_REVENUE_SQL,
    "sales_by_city": R.SALES_BY_CITY_SQL,
    "sales_by_country": R.SALES_BY_COUNTRY_SQL,
    "avg_check_per_store": R.AVG_CHECK_PER_STORE_SQL,
    "top5_suppliers_by_revenue": R.TOP5_SUPPLIERS_BY_REVENUE_SQL,
    "avg_price_per_supplier": R.AVG_PRICE_PER_SUPPLIER_SQL,
    "sales_by_supplier_country": R.SALES_BY_SUPPLIER_COUNTRY_SQL,
    "top_rated_products": R.TOP_RATED_PRODUCTS_SQL,
    "lowest_rated_products": R.LOWEST_RATED_PRODUCTS_SQL,
    "rating_sales_correlation": R.RATING_SALES_CORRELATION_SQL,
    "top_products_by_reviews": R.TOP_PRODUCTS_BY_REVIEWS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, scale):
    source = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, source)
    assert_same(df, duck(source), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_rows_match_reference(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    fact = jobs.fact_sales(spark, source)
    assert fact.select("sales_key").distinct().count() == fact.count()
    assert_same(fact.drop("sales_key"), duck(source), R.with_star(
        "SELECT customer_key, seller_key, product_key, store_key, supplier_key, date_key, quantity, total_price FROM fact_sales"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_marts_reconcile_with_fact(spark, data_dir, scale):
    """Inner-joined marts hold exactly the fact rows whose key is set; the left-joined rep1 holds all."""
    from pyspark.sql import functions as F

    source = os.path.join(data_dir, scale)
    fact = jobs.fact_sales(spark, source)
    rep1, rep4, rep6 = (jobs.mart_product_sales(spark, source), jobs.mart_stores(spark, source),
                        jobs.mart_product_quality(spark, source))
    assert rep1.count() == fact.count()
    stores = fact.filter(F.col("store_key").isNotNull())
    assert rep4.agg(F.sum("sales_count")).first()[0] == stores.count()
    assert rep4.agg(F.sum("revenue")).first()[0] == stores.agg(F.sum("total_price")).first()[0]
    products = fact.filter(F.col("product_key").isNotNull())
    assert rep6.agg(F.sum("total_sold")).first()[0] == products.agg(F.sum("quantity")).first()[0]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_fact_without_broadcast_matches_reference(spark, data_dir, scratch, limit):
    """Some lookups (limit 10 kB) or all of them (0) are too large to broadcast and joined by key and salt."""
    from petstar import lake
    from petstar.sources.tables import read_flat

    source = os.path.join(data_dir, "sf0.01")
    star = lake.build_star(read_flat(spark, source), os.path.join(scratch, f"star_limit_{limit}"), broadcast_limit=limit)
    assert_same(star["fact_sales"].drop("sales_key"), duck(source), R.with_star(
        "SELECT customer_key, seller_key, product_key, store_key, supplier_key, date_key, quantity, total_price FROM fact_sales"))


def test_shuffled_lookups_add_a_fixed_number_of_scans(spark, data_dir):
    """Each further lookup above the broadcast budget reads the probe's source as often as the one before."""
    from petstar.operators.joins import lookup_join

    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pet_sales_flat.parquet")).select("customer_email", "seller_email")
    lookup = spark.createDataFrame([("nobody@here.example", 1)], "email string, key int")
    joined, scans = rows, []
    for n in range(4):
        joined = lookup_join(joined, lookup.withColumnRenamed("key", f"key_{n}"), [("customer_email", "email")], [f"key_{n}"], 0, keys_from=rows)
        scans.append(joined._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
    assert len({b - a for a, b in zip(scans, scans[1:])}) == 1
    assert joined.count() == rows.count()


@pytest.mark.parametrize("limit", [None, 0])
def test_lookups_by_text_are_broadcast_by_one_number(spark, limit):
    """Broadcast rows keyed by text take 64 MB, however few they are."""
    schema = "name string, price decimal(10,2)"
    probe = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 1), ("A", 1)], schema.replace("decimal(10,2)", "int")).selectExpr("name", "cast(price AS decimal(10,2)) AS price")
    lookup = probe.dropna().filter("name = 'a' AND price = 1").selectExpr("name", "price", "row_number() OVER (ORDER BY name) AS key")
    found = lookup_join(probe, lookup, [("name", "name"), ("price", "price")], ["key"], limit)
    assert sorted((str(r.name), str(r.price), r.key or 0) for r in found.collect()) == sorted(
        [("a", "1.00", 1), ("a", "1.00", 2)] * 2 + [("a", "2.00", 0), ("b", "None", 0), ("None", "1.00", 0), ("A", "1.00", 0)]
    )
    modes = re.findall(r"HashedRelationBroadcastMode\(List\((\w+)", found._jdf.queryExecution().toString())
    assert "xxhash64" in modes


def test_marts_broadcast_no_dimension(spark):
    """However small a dimension's files look, its rows are not sent through the driver to join the totals."""
    from petstar.plans import marts as M

    rows = spark.range(1, 7)
    fact = rows.selectExpr("20240100 + int(id) AS date_key", "int(id % 2) + 1 AS quantity", "CAST(id AS decimal(10,2)) AS total_price",
                           *[f"int(id) AS {key}" for key in ("customer_key", "store_key", "supplier_key", "product_key")])
    star = {
        "dim_customer": rows.selectExpr("int(id) AS customer_id", "'a' AS first_name", "'b' AS last_name", "'c' AS email", "'d' AS country"),
        "dim_store": rows.selectExpr("int(id) AS store_key", "'a' AS store_name", "'b' AS city", "'c' AS country"),
        "dim_supplier": rows.selectExpr("int(id) AS supplier_key", "'a' AS supplier_name", "'b' AS country"),
        "dim_product": rows.selectExpr("int(id) AS product_id", "'a' AS product_name", "CAST(2 AS decimal(10,2)) AS price", "1 AS rating", "1 AS reviews"),
    }
    built = M.grouped_marts({name: M.mart_totals(fact, name) for name in M.TOTALS_BY}, star)
    for name in ("rep2", "rep4", "rep5", "rep6"):
        assert "Broadcast" not in built[name]._jdf.queryExecution().executedPlan().toString(), name
        assert built[name].count() == 6
