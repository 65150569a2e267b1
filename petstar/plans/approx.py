"""Sketch-based approximate aggregates for fast dashboards over very large sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Share of rows at which a product name is reported as a heavy hitter (between the 0.5% and 1% bounds).
HEAVY_HITTER_SHARE = 0.0075


def approx_customers_by_country(flat: DataFrame) -> DataFrame:
    """Estimated distinct customer emails per customer country (HyperLogLog++, mergeable per partition)."""
    return (
        flat.filter(F.col("customer_email").isNotNull())
        .groupBy(F.col("customer_country").alias("country"))
        .agg(F.approx_count_distinct("customer_email", rsd=DISTINCT_RSD).cast("double").alias("approx_customers"))
    )


def approx_sale_value_quantiles(flat: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of the sale total per store country (mergeable sketch)."""
    probs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.9)])
    agg = (
        flat.filter(F.col("sale_total_price").isNotNull())
        .groupBy("store_country")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("sale_total_price", probs, QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return agg.select(
        "store_country",
        "n",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def heavy_hitter_products(flat: DataFrame) -> DataFrame:
    """Product names holding at least 0.75% of named sale rows, with their row counts.

    The per-name count is a map-side combined aggregation, so its cost is one small shuffle of
    (name, partial count) pairs whatever the skew; the row total is a scalar.
    """
    named = flat.filter(F.col("product_name").isNotNull())
    counts = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("_rows"))
    total = named.count()
    return counts.filter(F.col("_rows") >= F.lit(total * HEAVY_HITTER_SHARE)).select(
        "product_name", F.col("_rows").cast("double").alias("approx_rows")
    )
