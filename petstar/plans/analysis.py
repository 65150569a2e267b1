"""Business analyses over the star schema and marts that the report views do not cover."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.dates import parse_us_date
from petstar.plans.star import PRODUCT_JOIN

# A product's natural key in the flat table.
PRODUCT_KEY = [column for column, _ in PRODUCT_JOIN]


def seller_performance(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue, sale count and distinct customers per seller (sellers without matching sales absent).

    Folding to distinct (seller, customer) pairs first keeps the distinct count a two-level
    aggregation that partial-aggregates on the map side, even for the bulk customer.
    """
    matched = fact.filter(F.col("seller_key").isNotNull())
    pairs = matched.groupBy("seller_key", "customer_key").agg(
        F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_rows")
    )
    agg = pairs.groupBy("seller_key").agg(
        F.sum("_rev").alias("revenue"),
        F.sum("_rows").alias("sales_count"),
        F.count("customer_key").alias("customers"),
    )
    joined = agg.join(
        sellers.select(F.col("seller_id").alias("seller_key"), "seller_id", "first_name", "last_name", "email"),
        "seller_key",
    )
    return joined.select(
        "seller_id",
        "first_name",
        "last_name",
        "email",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
        F.col("customers").cast("bigint").alias("customers"),
    )


def category_revenue_yoy(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, year) with the previous year's revenue and the change.

    The fact is folded to (product, year) first; the previous year comes from a self join on
    (category, year - 1), so no window has to hold a whole category.
    """
    dated = fact.filter(F.col("date_key").isNotNull() & F.col("product_key").isNotNull())
    by_product = dated.groupBy("product_key", F.floor(F.col("date_key") / 10000).cast("int").alias("year")).agg(
        F.sum("total_price").alias("_rev")
    )
    cats = products.select(F.col("product_id").alias("product_key"), "category_name")
    yearly = (
        by_product.join(cats, "product_key")
        .groupBy("category_name", "year")
        .agg(F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
    )
    prev = yearly.select(
        F.col("category_name").alias("_cat"), (F.col("year") + 1).alias("_year"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(
        prev, F.col("category_name").eqNullSafe(F.col("_cat")) & (F.col("year") == F.col("_year")), "left"
    )
    return joined.select(
        "category_name",
        "year",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(21,2)").alias("change"),
    )


def store_revenue_share(rep4: DataFrame) -> DataFrame:
    """Each store's revenue, its share of its country's store revenue and its rank in the country.

    rep4 holds one row per store, so the per-country window is bounded by the store count.
    """
    by_country = Window.partitionBy("country")
    return rep4.select(
        "store_key",
        "store_name",
        "country",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(by_country).cast("double")).alias("share"),
        F.rank().over(by_country.orderBy(F.desc_nulls_last("revenue"))).cast("int").alias("country_rank"),
    )


def country_category_rollup(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sales per (store country, category), per country, and in total (ROLLUP).

    The fact is folded to (store, product) pairs before the dimension joins.
    """
    pairs = (
        fact.filter(F.col("store_key").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("store_key", "product_key")
        .agg(F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_rows"))
    )
    joined = pairs.join(stores.select("store_key", "country"), "store_key").join(
        products.select(F.col("product_id").alias("product_key"), "category_name"), "product_key"
    )
    rolled = joined.rollup("country", "category_name").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("revenue"),
        F.sum("_rows").cast("bigint").alias("sales_count"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "category_name", "revenue", "sales_count")


def monthly_revenue_running_total(rep3: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals (rep3 has one row per month)."""
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # rep3 holds one row per calendar month, so a global ordering window stays tiny.
    overall = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return rep3.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(ytd).cast("decimal(30,2)").alias("ytd_revenue"),
        F.sum("revenue").over(overall).cast("decimal(30,2)").alias("cumulative_revenue"),
    )


# Products are dealt over this many parts. A basket's products of two parts travel together, so its pairs are never shuffled.
PAIR_PARTS = 64
# About as many pairs are listed by a task before it counts them.
PAIR_CHUNK = 4_000_000


def _count_pairs(min_baskets: int, chunk: int):
    """A task's work: counts the product pairs of two parts over all baskets, and returns those in enough of them."""

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ones, others = (table[side].combine_chunks() for side in ("ones", "others"))
        n, m = (x.value_lengths().to_numpy().astype(np.int64) for x in (ones, others))
        same = table["part_a"][0] == table["part_b"][0]
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n * m) // chunk)) + 1):
            left, right = (x.slice(rows[0], len(rows)).flatten().to_numpy().astype(np.int64) for x in (ones, others))
            of_row = np.repeat(np.arange(len(rows)), n[rows])
            width = m[rows][of_row]
            # Each product of the left list meets its basket's whole right list.
            at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            x, y = np.repeat(left, width), right[np.repeat((np.cumsum(m[rows]) - m[rows])[of_row], width) + at]
            if same:
                x, y = x[x < y], y[x < y]
            found, times = np.unique(np.minimum(x, y) << 32 | np.maximum(x, y), return_counts=True)
            codes, place = np.unique(np.concatenate([codes, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(codes)).astype(np.int64)
        codes, counts = codes[counts >= min_baskets], counts[counts >= min_baskets]
        return pa.table({"product_a": (codes >> 32).astype(np.int32), "product_b": (codes & 0xFFFFFFFF).astype(np.int32), "baskets": counts})

    return count


def product_pair_affinity(fact: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Product pairs (a < b) that appear together in at least `min_baskets` customer-day baskets.

    A basket is a (customer_key, date_key) pair; its products are its distinct product keys.
    Rows fold to distinct (basket, product) first, so repeated lines of the bulk buyer cost
    nothing, and products found in fewer than `min_baskets` baskets are left out before pairing.
    The pairs of a large basket grow with the square of its products. They are therefore made only
    where they are counted: products are dealt over `PAIR_PARTS` parts by a hash, and for every two
    parts one group gets the baskets' lists of these products, so a product travels once per part at most.
    """
    basket = ["customer_key", "date_key"]
    items = (
        fact.filter(F.col("customer_key").isNotNull() & F.col("date_key").isNotNull() & F.col("product_key").isNotNull())
        .select(*basket, "product_key")
        .distinct()
    )
    common = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("_baskets")).filter(F.col("_baskets") >= min_baskets)
    items = items.join(common, "product_key", "left_semi")
    part = F.pmod(F.xxhash64("product_key"), F.lit(PAIR_PARTS)).cast("int")
    lists = items.groupBy(*basket, part.alias("part")).agg(F.collect_list("product_key").alias("products"))
    left = lists.select(*basket, F.col("part").alias("part_a"), F.col("products").alias("ones"))
    right = lists.select(*basket, F.col("part").alias("part_b"), F.col("products").alias("others"))
    met = left.join(right, basket).filter((F.col("part_a") < F.col("part_b")) | ((F.col("part_a") == F.col("part_b")) & (F.size("ones") > 1)))
    # The lists are small for the work in them, so tasks are not merged by their size.
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = met.select("part_a", "part_b", "ones", "others").repartition(tasks, "part_a", "part_b")
    return dealt.groupBy("part_a", "part_b").applyInArrow(_count_pairs(min_baskets, PAIR_CHUNK), "product_a int, product_b int, baskets bigint")


def product_stock_cover(flat: DataFrame, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the pace of the last `days` days up to the latest sale.

    Stock is what the product's rows of its latest day say, the smallest value if they differ. One
    aggregate finds both: of the latest day's rows, the one with the least stock is the largest by
    (day, negated stock), and a row without a stock figure sorts below those with one.
    """
    dated = flat.withColumn("_day", parse_us_date("sale_date")).dropna(subset=["_day", *PRODUCT_KEY])
    latest = dated.agg(F.max("_day")).first()[0]
    recent = F.col("_day") > F.date_sub(F.lit(latest).cast("date"), days)
    last = F.max(F.struct("_day", (-F.col("product_quantity").cast("bigint")).alias("_negated")))
    products = dated.groupBy(*PRODUCT_KEY).agg(last.alias("_last"), F.coalesce(F.sum(F.when(recent, F.col("sale_quantity"))), F.lit(0)).alias("units_sold"))
    stock = (-F.col("_last._negated")).cast("int")
    return products.select(
        *PRODUCT_KEY,
        F.col("_last._day").alias("last_sale"),
        stock.alias("stock"),
        "units_sold",
        F.try_divide(stock.cast("double") * days, F.col("units_sold").cast("double")).alias("days_of_cover"),
    )


def monthly_revenue_restatement(flat: DataFrame, delivered: DataFrame, period_start: str = "2024-10-01") -> DataFrame:
    """Revenue before and after a delivery for every month that it adds sales to; `closed` marks months that ended before `period_start`."""

    def by_month(sales: DataFrame, revenue: str) -> DataFrame:
        day = parse_us_date("sale_date")
        months = sales.select(F.year(day).alias("year"), F.month(day).alias("month"), "sale_total_price").dropna(subset=["year"])
        return months.groupBy("year", "month").agg(F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(20,2)").alias(revenue), F.count(F.lit(1)).alias("sales_added"))

    both = by_month(delivered, "revenue_added").join(by_month(flat, "_earlier").drop("sales_added"), ["year", "month"], "left")
    before = F.coalesce("_earlier", F.lit(0)).cast("decimal(20,2)")
    return both.select(
        "year",
        "month",
        before.alias("revenue_before"),
        "revenue_added",
        (before + F.col("revenue_added")).cast("decimal(20,2)").alias("revenue_after"),
        "sales_added",
        F.try_divide(F.col("revenue_added").cast("double") * 100, before.cast("double")).alias("change_pct"),
        (F.last_day(F.make_date("year", "month", F.lit(1))) < F.lit(period_start).cast("date")).alias("closed"),
    )
