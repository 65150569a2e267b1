"""The six report marts (rep1..rep6) over the star schema.

Each grouped mart is made of totals of the fact by surrogate key, so the join with a dimension
sees one row per key instead of one per sale and a hot key is already folded by the map-side
partial aggregation. Totals of separate deliveries add up, so a mart can follow a growing fact
without reading the sales that it counted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.numeric import decimal_avg
from petstar.operators.joins import lookup_join


def mart_product_sales(fact: DataFrame, products: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """rep1: one row per fact row with its product's name, category, rating and reviews."""
    lookup = products.select(
        F.col("product_id").alias("_pid"),
        F.col("product_id"),
        "product_name",
        "category_name",
        "rating",
        "reviews",
    )
    rows = lookup_join(
        fact.select("product_key", "quantity", "total_price"),
        lookup,
        [("product_key", "_pid")],
        ["product_id", "product_name", "category_name", "rating", "reviews"],
        broadcast_limit,
    )
    return rows.select("product_id", "product_name", "category_name", "rating", "reviews", "quantity", "total_price")


# Grouped mart -> what its totals are kept by. Year and month come from the yyyymmdd date key, so no join with dim_date is needed.
TOTALS_BY: dict[str, list[str]] = {
    "rep2": ["customer_key"],
    "rep3": ["year", "month"],
    "rep4": ["store_key"],
    "rep5": ["supplier_key", "product_key"],
    "rep6": ["product_key"],
}
# Measures of the totals, with their types: money and priced sales, units and sales with units, all sales.
MEASURES = {"revenue": "decimal(20,2)", "priced": "bigint", "units": "bigint", "counted": "bigint", "sales": "bigint"}


def mart_totals(fact: DataFrame, mart: str) -> DataFrame:
    """Totals of `fact` for one grouped mart; sales without one of its keys drop out."""
    month = F.floor(F.col("date_key") / 100)
    dated = fact.select("*", F.floor(month / 100).cast("int").alias("year"), (month % 100).cast("int").alias("month"))
    return dated.dropna(subset=TOTALS_BY[mart]).groupBy(*TOTALS_BY[mart]).agg(
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("counted"),
        F.count(F.lit(1)).alias("sales"),
    )


def add_totals(parts: DataFrame, mart: str) -> DataFrame:
    """One row per key from the totals of several deliveries."""
    return parts.groupBy(*TOTALS_BY[mart]).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()])


def mart_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """rep2: spend and average check per customer; customers without sales have nulls."""
    spend = totals.select("customer_key", F.col("revenue").alias("total_spent"), F.col("priced").alias("_n"))
    joined = customers.join(spend, customers["customer_id"] == spend["customer_key"], "left")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        decimal_avg(F.col("total_spent"), F.col("_n")).alias("avg_check"),
    )


def mart_time(totals: DataFrame) -> DataFrame:
    """rep3: revenue, orders and quantities per (year, month) of the sale date."""
    return totals.select(
        "year",
        "month",
        "revenue",
        decimal_avg(F.col("revenue"), F.col("priced")).alias("avg_order_price"),
        F.col("sales").alias("orders_count"),
        F.col("units").alias("total_quantity"),
        decimal_avg(F.col("units").cast("decimal(38,2)"), F.col("counted")).alias("avg_quantity"),
    )


def mart_stores(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """rep4: revenue, average check and sale count per store."""
    return totals.join(stores.select("store_key", "store_name", "city", "country"), "store_key").select(
        "store_key",
        "store_name",
        "city",
        "country",
        "revenue",
        decimal_avg(F.col("revenue"), F.col("priced")).alias("avg_check"),
        F.col("sales").alias("sales_count"),
    )


def mart_suppliers(totals: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """rep5: revenue, average product price over sales and sale count per supplier.

    The totals are by supplier and product; weighting each product's price by its sales
    equals averaging the price over every sale row.
    """
    priced = totals.join(products.select(F.col("product_id").alias("product_key"), "price"), "product_key")
    agg = priced.groupBy("supplier_key").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.col("price") * F.col("sales")).alias("_price_sum"),
        F.sum("sales").alias("sales_count"),
    )
    joined = agg.join(suppliers.select("supplier_key", "supplier_name", "country"), "supplier_key")
    return joined.select(
        "supplier_key",
        "supplier_name",
        "country",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        decimal_avg(F.col("_price_sum"), F.col("sales_count")).alias("avg_price"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
    )


def mart_product_quality(totals: DataFrame, products: DataFrame) -> DataFrame:
    """rep6: units sold per product with its rating and review count (products without sales absent)."""
    return totals.join(products, totals["product_key"] == products["product_id"]).select(
        "product_id", "product_name", "rating", "reviews", F.col("units").alias("total_sold")
    )


def grouped_marts(totals: dict[str, DataFrame], star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """rep2..rep6 from their totals and the star's dimensions.

    The totals have few rows for each key, so both sides are shuffled. Left to itself, Spark goes by the size
    of a dimension's compressed files and broadcasts one that takes many times as much memory on the driver.
    """
    dims = {name: star[name].hint("merge") for name in ("dim_customer", "dim_store", "dim_supplier", "dim_product")}
    return {
        "rep2": mart_customers(totals["rep2"], dims["dim_customer"]),
        "rep3": mart_time(totals["rep3"]),
        "rep4": mart_stores(totals["rep4"], dims["dim_store"]),
        "rep5": mart_suppliers(totals["rep5"], dims["dim_supplier"], dims["dim_product"]),
        "rep6": mart_product_quality(totals["rep6"], dims["dim_product"]),
    }
