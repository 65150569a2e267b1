"""Runnable jobs: each takes (spark, source_dir) and returns a result DataFrame.

`source_dir` is a folder of Parquet tables (`pet_sales_flat.parquet`, ...). Star schema
and marts are built and written once per session and source, then shared by the jobs.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar import lake
from petstar import load as LD
from petstar import warehouse as WH
from petstar.plans import analysis as A
from petstar.plans import approx as AP
from petstar.plans import checks as C
from petstar.plans import customers as CU
from petstar.plans import delivery as PD
from petstar.plans import export as EX
from petstar.plans import identity as ID
from petstar.plans import models as MD
from petstar.plans import quality as Q
from petstar.plans import recommend as RC
from petstar.plans import star as S
from petstar.plans import views as V
from petstar.session import modified_at, new_output, source_lake
from petstar.schemas import FLAT_SCHEMA
from petstar.sources import delivery as DV
from petstar.sources import jdbc as JD
from petstar.sources.tables import read_flat, read_table


# Star schema --------------------------------------------------------------------------


def dim_customer_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.dim_customer_literal(read_flat(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_customer"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_seller"]


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_store"]


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_supplier"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_date"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["dim_product"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.star_of(spark, source_dir)["fact_sales"]


# Marts -------------------------------------------------------------------------------


def mart_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep1"]


def mart_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep2"]


def mart_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep3"]


def mart_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep4"]


def mart_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep5"]


def mart_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.marts_of(spark, source_dir)["rep6"]


# Report views ------------------------------------------------------------------------


def _view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return V.report_view(lake.marts_of(spark, source_dir), name)


def top10_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top10_products_by_quantity")


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "revenue_by_category")


def product_rating_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "product_rating_reviews")


def top10_customers_by_spent(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top10_customers_by_spent")


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "customers_by_country")


def avg_check_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "avg_check_per_customer")


def sales_trends_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "sales_trends_month")


def sales_trends_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "sales_trends_year")


def avg_order_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "avg_order_by_month")


def top5_stores_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top5_stores_by_revenue")


def sales_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "sales_by_city")


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "sales_by_country")


def avg_check_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "avg_check_per_store")


def top5_suppliers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top5_suppliers_by_revenue")


def avg_price_per_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "avg_price_per_supplier")


def sales_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "sales_by_supplier_country")


def top_rated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top_rated_products")


def lowest_rated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "lowest_rated_products")


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "rating_sales_correlation")


def top_products_by_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "top_products_by_reviews")


# Checks ------------------------------------------------------------------------------


def star_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.labelled_counts(spark, lake.star_of(spark, source_dir))


def mart_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.labelled_counts(spark, lake.marts_of(spark, source_dir))


def fk_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.fk_null_audit(lake.star_of(spark, source_dir)["fact_sales"])


def star_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.star_key_audit(lake.star_of(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.revenue_reconciliation(read_flat(spark, source_dir), lake.star_of(spark, source_dir), lake.marts_of(spark, source_dir))


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.control_totals(lake.star_of(spark, source_dir)["fact_sales"])


def top5_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    star = lake.star_of(spark, source_dir)
    return C.top5_products_by_revenue(star["fact_sales"], star["dim_product"])


def top5_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    star = lake.star_of(spark, source_dir)
    return C.top5_customers_by_spend(star["fact_sales"], star["dim_customer"])


def natural_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.natural_key_collisions(read_flat(spark, source_dir), lake.star_of(spark, source_dir))


def unmatched_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.unmatched_natural_keys(read_flat(spark, source_dir), lake.star_of(spark, source_dir))


# Build and publish -------------------------------------------------------------------


def star_schema_build(spark: SparkSession, source_dir: str, dated_dir: str | None = None) -> DataFrame:
    """Write the six dimensions and the fact (replacing earlier tables); return their row counts.

    With `dated_dir`, a star of the sales with a valid date alone is written to that new folder instead.
    """
    if dated_dir:
        return C.labelled_counts(spark, lake.build_star(Q.sale_date_clean(read_flat(spark, source_dir)), dated_dir))
    return C.labelled_counts(spark, lake.rebuild_star(spark, source_dir))


def report_marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rep1..rep6 and register them in the `reports` namespace; return their row counts."""
    marts = lake.publish_marts(spark, source_dir)
    return C.labelled_counts(spark, {n: spark.table(f"reports.{n}") for n in marts}, label="mart_name")


def publish_views(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Publish the twenty report views in the `reports` namespace, for later sessions too, and in this session by their bare names."""
    lake.publish_marts(spark, source_dir)
    views = V.publish_views(spark, lake.REPORTS)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def report_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.labelled_counts(spark, publish_views(spark, source_dir), label="view_name")


def verification_report(spark: SparkSession, source_dir: str, expected_rows: int = 10000) -> DataFrame:
    """End-of-run checks: flat row count, non-empty star tables, namespace, marts and views."""
    star = lake.star_of(spark, source_dir)
    marts = lake.publish_marts(spark, source_dir)
    views = publish_views(spark, source_dir)
    counted = {"flat_rows": read_flat(spark, source_dir)}
    counted.update({f"star:{n}": df for n, df in star.items()})
    counted.update({f"mart:{n}": df for n, df in marts.items()})
    counted.update({f"view:{n}": df for n, df in views.items()})
    counts = C.labelled_counts(spark, counted, label="check_name").withColumnRenamed("row_count", "actual")
    namespace = spark.createDataFrame(
        [("namespace:reports", 1 if spark.catalog.databaseExists("reports") else 0)], "check_name string, actual bigint"
    )
    answer_only = [f"view:{n}" for n in V.ANSWER_ONLY_VIEWS]
    checks = counts.unionByName(namespace)
    passed = (
        F.when(F.col("check_name") == "flat_rows", F.col("actual") == F.lit(expected_rows))
        .when(F.col("check_name").isin(answer_only), F.lit(True))
        .otherwise(F.col("actual") > 0)
    )
    return checks.select("check_name", "actual", passed.alias("passed"))


def fact_year_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by sale year (null dates in their own partition); rows per partition."""
    fact = lake.star_of(spark, source_dir)["fact_sales"]
    year = F.floor(F.col("date_key") / 10000).cast("int")
    path = new_output(spark, source_dir, "fact_sales_by_year")
    written = lake.write_table(fact.withColumn("year", year), path, partition_by=["year"])
    return written.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


# Analyses ----------------------------------------------------------------------------


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = lake.star_of(spark, source_dir)
    return A.seller_performance(star["fact_sales"], star["dim_seller"])


def category_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    star = lake.star_of(spark, source_dir)
    return A.category_revenue_yoy(star["fact_sales"], star["dim_product"])


def store_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.store_revenue_share(lake.marts_of(spark, source_dir)["rep4"])


def country_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    star = lake.star_of(spark, source_dir)
    return A.country_category_rollup(star["fact_sales"], star["dim_store"], star["dim_product"])


def monthly_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_revenue_running_total(lake.marts_of(spark, source_dir)["rep3"])


# Flat-table quality ------------------------------------------------------------------


def flat_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.flat_exact_duplicates(read_flat(spark, source_dir))


def flat_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flat table without exact repeats and return the written table."""
    path = new_output(spark, source_dir, "flat_deduplicated")
    return lake.write_table(Q.flat_deduplicated(read_flat(spark, source_dir)), path)


def flat_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.flat_null_profile(read_flat(spark, source_dir))


def sale_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write quarantined rows and the clean remainder as two tables; return the quarantined rows."""
    flat = read_flat(spark, source_dir)
    lake.write_table(Q.sale_date_clean(flat), new_output(spark, source_dir, "flat_clean_dates"))
    return lake.write_table(Q.sale_date_quarantine(flat), new_output(spark, source_dir, "flat_quarantine"))


def price_mismatch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.price_mismatch_rows(read_flat(spark, source_dir))


def email_variant_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.email_variant_collisions(read_flat(spark, source_dir))


# Customers ---------------------------------------------------------------------------


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.customer_purchase_summary(read_flat(spark, source_dir))


def rfm_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.rfm_customer_scores(read_flat(spark, source_dir))


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.customer_retention_cohorts(read_flat(spark, source_dir))


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.customer_attribute_changes(read_flat(spark, source_dir), read_table(spark, source_dir, "customer_dim_prior"))


def customer_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged customer dimension and return it with each row's action."""
    merged = CU.customer_dim_upsert(read_flat(spark, source_dir), read_table(spark, source_dir, "customer_dim_prior"))
    return lake.write_table(merged, new_output(spark, source_dir, "customer_dim_merged"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ID.customer_identity_clusters(read_flat(spark, source_dir))


def customer_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one master record per person and the map from every dim_customer row to its record; return the records."""
    flat = read_flat(spark, source_dir)
    persons = ID.person_emails(flat)
    out = new_output(spark, source_dir, "customer_master")
    lake.write_table(ID.customer_map(lake.star_of(spark, source_dir)["dim_customer"], persons), os.path.join(out, "customer_map"))
    return lake.write_table(ID.master_records(flat, persons), os.path.join(out, "master_records"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return MD.customer_segments_kmeans(read_flat(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ten new products for every customer and return them."""
    found = RC.product_recommendations(read_flat(spark, source_dir))
    return lake.write_table(found, new_output(spark, source_dir, "product_recommendations"))


def product_stock_cover(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    return A.product_stock_cover(read_flat(spark, source_dir), days)


def sales_pseudonymised_export(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write all sales without personal data and return them.

    Exports made with the same `secret` can be joined. By default each gets a random one that nobody keeps.
    """
    exported = EX.pseudonymised_sales(read_flat(spark, source_dir), secret or secrets.token_bytes(32))
    return lake.write_table(exported, new_output(spark, source_dir, "sales_export"))


# Approximate aggregates and models ---------------------------------------------------


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_customers_by_country(read_flat(spark, source_dir))


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_sale_value_quantiles(read_flat(spark, source_dir))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.heavy_hitter_products(read_flat(spark, source_dir))


def rating_sales_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return MD.rating_sales_regression(lake.marts_of(spark, source_dir)["rep6"])


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return MD.monthly_revenue_forecast(read_flat(spark, source_dir))


# CSV delivery ------------------------------------------------------------------------


def run_delivery_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> LD.LoadResult:
    """Load the delivery of `source_dir` into `target_dir`, by default the standing folder for this source.

    Files that an earlier run has committed there are skipped. One load at a time may write to a folder.
    """
    return LD.load_delivery(
        spark,
        read_table(spark, source_dir, "sales_csv_lines"),
        read_table(spark, source_dir, "loaded_files"),
        read_table(spark, source_dir, "delivery_manifest"),
        target_dir or os.path.join(source_lake(spark, source_dir), "delivery"),
    )


def _parsed_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return DV.parse_delivery(read_table(spark, source_dir, "sales_csv_lines"))


def csv_delivery_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivery into a new table and return the rows of every accepted file that the
    runs in `loaded_files` had not committed: file_name, record_no and the 50 flat columns."""
    target = new_output(spark, source_dir, "delivery_load")
    return LD.loaded_records(spark, target, run_delivery_load(spark, source_dir, target).loaded_files)


def csv_import_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return PD.import_report(
        _parsed_delivery(spark, source_dir),
        read_table(spark, source_dir, "sales_csv_lines"),
        read_table(spark, source_dir, "loaded_files"),
        read_table(spark, source_dir, "delivery_manifest"),
    )


def csv_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return PD.rejected_files(_parsed_delivery(spark, source_dir), read_table(spark, source_dir, "loaded_files"))


def csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return PD.header_check(read_table(spark, source_dir, "sales_csv_lines"))


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "sales_csv_lines")
    return PD.reconciliation(DV.parse_delivery(lines), lines, read_table(spark, source_dir, "delivery_manifest"))


def restart_pending_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return PD.pending_files(read_table(spark, source_dir, "sales_csv_lines"), read_table(spark, source_dir, "loaded_files"))


def late_delivery_records(spark: SparkSession, source_dir: str, period_start: str = "2024-10-01") -> DataFrame:
    accepted = DV.accepted_records(_parsed_delivery(spark, source_dir), read_table(spark, source_dir, "loaded_files"))
    return PD.late_records(accepted, period_start)


def monthly_revenue_restatement(spark: SparkSession, source_dir: str, period_start: str = "2024-10-01") -> DataFrame:
    delivered = DV.accepted_records(_parsed_delivery(spark, source_dir), read_table(spark, source_dir, "loaded_files"))
    return A.monthly_revenue_restatement(read_flat(spark, source_dir), delivered, period_start)


def product_pair_affinity(spark: SparkSession, source_dir: str, min_baskets: int = 2) -> DataFrame:
    return A.product_pair_affinity(lake.star_of(spark, source_dir)["fact_sales"], min_baskets)


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the accepted delivery records to the star and return the new fact rows; none the second time."""
    records = DV.accepted_records(_parsed_delivery(spark, source_dir), read_table(spark, source_dir, "loaded_files"))
    return lake.grow_star(spark, source_dir, records)


def delivery_to_reports_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the newest delivery, append it to the lasting star, and refresh marts and report views.

    Returns the rows of each table and view without the delivery and with it. The warehouse stands
    in `warehouse_dir`, by default a folder for this state of the source, so repeating a delivery
    adds nothing, in a later session either.
    """
    standing = f"warehouse-{modified_at(spark, os.path.join(source_dir, 'pet_sales_flat.parquet'))}"
    root = warehouse_dir or os.path.join(source_lake(spark, source_dir), standing)
    landed = os.path.join(root, "delivery")
    run_delivery_load(spark, source_dir, landed)
    # Every file loaded so far, so that one whose refresh stopped halfway is caught up on.
    loaded = LD.loaded_records(spark, landed, LD.finished_files(spark, landed))
    newest = read_table(spark, source_dir, "sales_csv_lines").select("file_name").distinct()
    return WH.refresh(spark, root, lambda: read_flat(spark, source_dir), loaded, newest)


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versioned customer history and return it."""
    history = CU.customer_history_scd2(read_flat(spark, source_dir), read_table(spark, source_dir, "customer_dim_prior"))
    return lake.write_table(history, new_output(spark, source_dir, "customer_history"))


# External databases (need a reachable JDBC database) ---------------------------------


def flat_jdbc_extract(
    spark: SparkSession, url: str, table: str, props: dict[str, str], out_path: str, column: str = "id", slices: int = 64
) -> DataFrame:
    """Read the flat table from a database in `slices` parallel ranges of `column` (plus its nulls),
    cast it to the flat layout and land it as a Parquet table at `out_path`."""
    rows = JD.extract_table(spark, url, table, column, props, slices, FLAT_SCHEMA)
    return JD.land_table(rows, out_path)


def marts_database_publish(
    spark: SparkSession, source_dir: str, url: str, props: dict[str, str], create_table_options: str | None = None
) -> DataFrame:
    """Replace rep1..rep6 in an analytical database and compare the counts read back."""
    return JD.publish_tables(spark, lake.marts_of(spark, source_dir), url, props, create_table_options)


def sales_outside_product_life(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.sales_outside_product_life(read_flat(spark, source_dir))
