"""Data-quality checks over the star schema and marts: counts, key audits, control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.functions.dates import date_key, parse_us_date
from petstar.operators.joins import lookup_join
from petstar.plans import star as S


def labelled_counts(spark: SparkSession, tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its label and row count, as a union of single-row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def fk_null_audit(fact: DataFrame) -> DataFrame:
    """Fact rows in total and with a null foreign key, per dimension, in one pass."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[
            F.count_if(F.col(f"{dim}_key").isNull()).alias(f"null_{dim}")
            for dim in ["customer", "seller", "product", "store", "supplier", "date"]
        ],
    )


# Columns of the star that must name one row each. Only dates may be missing.
UNIQUE_COLUMNS = [
    ("dim_customer", "customer_id", "primary key"),
    ("dim_seller", "seller_id", "primary key"),
    ("dim_product", "product_id", "primary key"),
    ("dim_store", "store_key", "primary key"),
    ("dim_supplier", "supplier_key", "primary key"),
    ("dim_date", "date_key", "primary key"),
    ("fact_sales", "sales_key", "primary key"),
    ("dim_date", "full_date", "unique"),
]


def star_key_audit(star: dict[str, DataFrame]) -> DataFrame:
    """The star's 14 key constraints, with the rows checked and the rows that break each.

    Parquet tables enforce no constraints, so this is where a bad build or append shows. All rows
    that share a key break it, and a null primary key does; a null foreign key doesn't.
    Both sides of a join are folded to one row per key first.
    """

    def result(table: str, column: str, kind: str, per_key: DataFrame, broken: Column) -> DataFrame:
        totals = [F.coalesce(F.sum(rows), F.lit(0)).alias(name) for name, rows in (("checked_rows", F.col("_rows")), ("violations", F.when(broken, F.col("_rows"))))]
        return per_key.agg(*totals).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("constraint_type"), "checked_rows", "violations")

    def rows_per_key(table: str, column: str) -> DataFrame:
        return star[table].groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))

    parts = []
    for table, column, kind in UNIQUE_COLUMNS:
        repeated = F.col("_key").isNotNull() & (F.col("_rows") > 1)
        broken = repeated | F.col("_key").isNull() if kind == "primary key" else repeated
        parts.append(result(table, column, kind, rows_per_key(table, column), broken))
    keys = {table: column for table, column, kind in UNIQUE_COLUMNS if kind == "primary key"}
    references = {table: fact_key for table, (_, _, fact_key) in S.FACT_LOOKUPS.items()} | {"dim_date": "date_key"}
    for table, fact_key in references.items():
        known = star[table].select(F.col(keys[table]).alias("_known")).distinct()
        used = rows_per_key("fact_sales", fact_key).join(known, F.col("_key") == F.col("_known"), "left")
        parts.append(result("fact_sales", fact_key, "foreign key", used, F.col("_key").isNotNull() & F.col("_known").isNull()))
    return reduce(DataFrame.unionByName, parts)


# What each layer of the reports leaves out: sales without a row in one of these dimensions, or without a date.
LAYER_NEEDS: dict[str, list[str]] = {
    "flat": [],
    "fact_sales": [],
    "rep1": [],
    "rep2": ["dim_customer"],
    "rep3": ["dim_date"],
    "rep4": ["dim_store"],
    "rep5": ["dim_supplier", "dim_product"],
}
LAYER_REVENUE = {"flat": "sale_total_price", "fact_sales": "total_price", "rep1": "total_price", "rep2": "total_spent", "rep3": "revenue", "rep4": "revenue", "rep5": "total_revenue"}


def revenue_reconciliation(flat: DataFrame, star: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """Revenue of the flat table, the fact and the marts, with the part counted repeatedly and the part left out.

    A sale whose natural key matches several rows of a dimension becomes as many fact rows. How many is
    the product of the matches per key, so the sales are never multiplied here; the layers'
    own totals are read from their tables, and the three figures must agree.
    """
    sales = flat.select(*S.JOIN_COLUMNS, F.col("sale_total_price").alias("_price"), parse_us_date("sale_date").isNotNull().cast("int").alias("dim_date"))
    for name, (pairs, _, _) in S.FACT_LOOKUPS.items():
        keys = [b for _, b in pairs]
        matches = star[name].dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        sales = lookup_join(sales, matches, pairs, [name], keys_from=flat).drop(*[a for a, _ in pairs])
    fact_rows = reduce(lambda x, y: x * y, [F.coalesce(F.col(name), F.lit(1)) for name in S.FACT_LOOKUPS]).cast("decimal(18,0)")

    explained = []
    for layer, needs in LAYER_NEEDS.items():
        counted = reduce(lambda x, y: x & y, [F.coalesce(F.col(name), F.lit(0)) > 0 for name in needs], F.lit(True))
        repeated = F.lit(0) if layer == "flat" else F.sum(F.when(counted, F.col("_price") * (fact_rows - 1)))
        dropped = F.sum(F.when(~counted, F.col("_price")))
        amounts = [F.coalesce(amount, F.lit(0)).cast("decimal(20,2)").alias(name) for name, amount in (("repeated_revenue", repeated), ("dropped_revenue", dropped))]
        explained.append(F.struct(F.lit(layer).alias("layer"), *amounts))
    causes = sales.agg(F.array(*explained).alias("_layers")).select(F.inline("_layers"))

    tables = {"flat": flat, "fact_sales": star["fact_sales"], **marts}
    totals = [
        tables[layer].agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)").alias("revenue")).select(F.lit(layer).alias("layer"), "revenue")
        for layer, column in LAYER_REVENUE.items()
    ]
    return reduce(DataFrame.unionByName, totals).join(causes, "layer").select("layer", "revenue", "repeated_revenue", "dropped_revenue")


def control_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def top5_products_by_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Top five products by revenue through the star; the product id breaks ties and is not returned."""
    agg = (
        fact.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("total_sold"), F.sum("total_price").alias("revenue"))
    )
    joined = agg.join(
        products.select(F.col("product_id").alias("product_key"), "product_name", "category_name"), "product_key"
    )
    return (
        joined.orderBy(F.desc_nulls_last("revenue"), "product_key")
        .limit(5)
        .select(
            "product_name",
            "category_name",
            F.col("total_sold").cast("bigint").alias("total_sold"),
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def top5_customers_by_spend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    agg = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(F.sum("total_price").alias("total_spent"))
    joined = agg.join(
        customers.select(F.col("customer_id").alias("customer_key"), "first_name", "last_name", "email"), "customer_key"
    )
    return (
        joined.orderBy(F.desc_nulls_last("total_spent"), "customer_key")
        .limit(5)
        .select("first_name", "last_name", "email", F.col("total_spent").cast("decimal(20,2)").alias("total_spent"))
    )


def _join_keys(flat: DataFrame, dims: dict[str, DataFrame]):
    """(dimension name, flat key columns, dimension frame projected to the same names)."""
    out = []
    for name, pairs, dim in [
        ("customer", S.CUSTOMER_JOIN, dims["dim_customer"]),
        ("seller", S.SELLER_JOIN, dims["dim_seller"]),
        ("product", S.PRODUCT_JOIN, dims["dim_product"]),
        ("store", S.STORE_JOIN, dims["dim_store"]),
        ("supplier", S.SUPPLIER_JOIN, dims["dim_supplier"]),
    ]:
        out.append((name, [a for a, _ in pairs], dim.select(*[F.col(b).alias(a) for a, b in pairs])))
    dates = dims["dim_date"].select(F.col("date_key").alias("_sale_key"))
    out.append(("date", ["_sale_key"], dates))
    return out


def _with_sale_key(flat: DataFrame) -> DataFrame:
    return flat.withColumn("_sale_key", date_key(parse_us_date("sale_date")))


def natural_key_collisions(flat: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: join keys held by several dimension rows, and the extra fact rows this fans out.

    Flat rows are folded to (key, rows) before meeting the per-key dimension counts, so the
    join works on distinct keys, never on raw sale rows.
    """
    flat = _with_sale_key(flat)
    parts = []
    for name, keys, dim in _join_keys(flat, dims):
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        per_key = dim.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
        multi = per_key.filter(F.col("_matches") > 1)
        flat_keys = flat.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        summary = multi.join(flat_keys, keys, "left").agg(
            F.count(F.lit(1)).alias("colliding_keys"),
            F.coalesce(F.sum(F.col("_rows") * (F.col("_matches") - 1)), F.lit(0)).cast("bigint").alias("extra_fact_rows"),
        )
        parts.append(summary.select(F.lit(name).alias("dimension"), "colliding_keys", "extra_fact_rows"))
    return reduce(DataFrame.unionByName, parts)


def unmatched_natural_keys(flat: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: flat rows with an incomplete join key, and complete keys finding no dimension row."""
    flat = _with_sale_key(flat)
    parts = []
    for name, keys, dim in _join_keys(flat, dims):
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        flat_keys = flat.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        known = dim.filter(complete).select(*keys).distinct().withColumn("_known", F.lit(True))
        tagged = flat_keys.join(known, keys, "left")
        parts.append(
            tagged.agg(
                F.coalesce(F.sum(F.when(~complete, F.col("_rows"))), F.lit(0)).cast("bigint").alias("incomplete_rows"),
                F.coalesce(F.sum(F.when(complete & F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
                .cast("bigint")
                .alias("unmatched_rows"),
            ).select(F.lit(name).alias("dimension"), "incomplete_rows", "unmatched_rows")
        )
    return reduce(DataFrame.unionByName, parts)
