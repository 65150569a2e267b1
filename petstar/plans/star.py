"""Star schema from the flat sales table: six dimensions and one fact table.

Every builder is a pure `DataFrame -> DataFrame` function. Dimension keys are dense
1..n in natural-key order, so a rerun on the same input gives the same keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.dates import date_key, parse_us_date
from petstar.operators.joins import lookup_join
from petstar.operators.keys import with_dense_key, with_row_number

# Output column <- flat column, per dimension.
CUSTOMER_COLUMNS = [
    ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"),
    ("age", "customer_age"),
    ("email", "customer_email"),
    ("country", "customer_country"),
    ("postal_code", "customer_postal_code"),
    ("pet_name", "customer_pet_name"),
    ("pet_type", "customer_pet_type"),
    ("pet_breed", "customer_pet_breed"),
]
SELLER_COLUMNS = [
    ("first_name", "seller_first_name"),
    ("last_name", "seller_last_name"),
    ("email", "seller_email"),
    ("country", "seller_country"),
    ("postal_code", "seller_postal_code"),
]
STORE_COLUMNS = [
    ("store_name", "store_name"),
    ("location", "store_location"),
    ("city", "store_city"),
    ("state", "store_state"),
    ("country", "store_country"),
    ("phone", "store_phone"),
    ("email", "store_email"),
]
SUPPLIER_COLUMNS = [
    ("supplier_name", "supplier_name"),
    ("contact_person", "supplier_contact"),
    ("email", "supplier_email"),
    ("phone", "supplier_phone"),
    ("address", "supplier_address"),
    ("city", "supplier_city"),
    ("country", "supplier_country"),
]
PRODUCT_COLUMNS = [
    ("product_name", "product_name"),
    ("category_name", "product_category"),
    ("pet_category", "pet_category"),
    ("brand_name", "product_brand"),
    ("color_name", "product_color"),
    ("material_name", "product_material"),
    ("size", "product_size"),
    ("price", "product_price"),
    ("weight", "product_weight"),
    ("rating", "product_rating"),
    ("reviews", "product_reviews"),
    ("release_date", "product_release_date"),
    ("expiry_date", "product_expiry_date"),
    ("description", "product_description"),
]
PRODUCT_DATE_COLUMNS = {"release_date", "expiry_date"}

# Natural join keys of the fact: flat column -> dimension column.
CUSTOMER_JOIN = [("customer_email", "email")]
SELLER_JOIN = [("seller_email", "email")]
PRODUCT_JOIN = [
    ("product_name", "product_name"),
    ("product_price", "price"),
    ("product_size", "size"),
    ("product_weight", "weight"),
]
STORE_JOIN = [
    ("store_name", "store_name"),
    ("store_location", "location"),
    ("store_city", "city"),
    ("store_country", "country"),
]
SUPPLIER_JOIN = [("supplier_email", "email")]
# Flat columns that the fact is joined by.
JOIN_COLUMNS = [a for a, _ in CUSTOMER_JOIN + SELLER_JOIN + PRODUCT_JOIN + STORE_JOIN + SUPPLIER_JOIN]


def _rename(flat: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return flat.select(*[F.col(src).alias(dst) for dst, src in mapping])


def _all_present(columns: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def customer_rows(flat: DataFrame) -> DataFrame:
    """Customer attributes of every sale with a customer email, repeats kept."""
    return _rename(flat.filter(F.col("customer_email").isNotNull()), CUSTOMER_COLUMNS)


def dim_customer_literal(flat: DataFrame) -> DataFrame:
    """One customer row per sale with an email, without removing repeats, keyed 1..n."""
    return with_row_number(customer_rows(flat), "customer_id")


def customer_members(flat: DataFrame) -> DataFrame:
    """Distinct customer tuples (emails kept as written)."""
    return customer_rows(flat).distinct()


def seller_members(flat: DataFrame) -> DataFrame:
    """Distinct seller tuples, nulls kept."""
    return _rename(flat, SELLER_COLUMNS).distinct()


def store_members(flat: DataFrame) -> DataFrame:
    """Distinct store tuples, nulls kept."""
    return _rename(flat, STORE_COLUMNS).distinct()


def supplier_members(flat: DataFrame) -> DataFrame:
    """Distinct, fully filled supplier tuples; the null filter runs first so it reaches the scan."""
    sources = [src for _, src in SUPPLIER_COLUMNS]
    return _rename(flat.filter(_all_present(sources)), SUPPLIER_COLUMNS).distinct()


def product_members(flat: DataFrame) -> DataFrame:
    """Distinct, fully filled product tuples with parsed release and expiry dates."""
    cols = []
    for dst, src in PRODUCT_COLUMNS:
        value = parse_us_date(src) if dst in PRODUCT_DATE_COLUMNS else F.col(src)
        cols.append(value.alias(dst))
    names = [dst for dst, _ in PRODUCT_COLUMNS]
    return flat.select(*cols).filter(_all_present(names)).distinct()


def date_rows(days: DataFrame) -> DataFrame:
    """Date dimension rows of a frame with one `full_date` column of distinct days."""
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def date_members(flat: DataFrame) -> DataFrame:
    """Distinct parsed sale days; two spellings of one day give one row."""
    return flat.select(parse_us_date("sale_date").alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()


# Per keyed dimension: surrogate key column and the builder of its distinct member tuples.
KEYED_DIMENSIONS = {
    "dim_customer": ("customer_id", customer_members),
    "dim_seller": ("seller_id", seller_members),
    "dim_product": ("product_id", product_members),
    "dim_store": ("store_key", store_members),
    "dim_supplier": ("supplier_key", supplier_members),
}


def dim_customer(flat: DataFrame) -> DataFrame:
    """Distinct customer tuples (emails kept as written), keyed 1..n in tuple order."""
    return with_dense_key(customer_members(flat), "customer_id", [c for c, _ in CUSTOMER_COLUMNS])


def dim_seller(flat: DataFrame) -> DataFrame:
    """Distinct seller tuples, nulls kept, keyed 1..n."""
    return with_dense_key(seller_members(flat), "seller_id", [c for c, _ in SELLER_COLUMNS])


def dim_store(flat: DataFrame) -> DataFrame:
    """Distinct store tuples, nulls kept, keyed 1..n."""
    return with_dense_key(store_members(flat), "store_key", [c for c, _ in STORE_COLUMNS])


def dim_supplier(flat: DataFrame) -> DataFrame:
    """Distinct, fully filled supplier tuples, keyed 1..n."""
    return with_dense_key(supplier_members(flat), "supplier_key", [c for c, _ in SUPPLIER_COLUMNS])


def dim_date(flat: DataFrame) -> DataFrame:
    """One row per distinct parsed sale day."""
    return date_rows(date_members(flat))


def dim_product(flat: DataFrame) -> DataFrame:
    """Distinct, fully filled product tuples with parsed release and expiry dates, keyed 1..n."""
    return with_dense_key(product_members(flat), "product_id", [dst for dst, _ in PRODUCT_COLUMNS])


# Per dimension joined by the fact: natural-key pairs, dimension key, fact key column.
FACT_LOOKUPS = {
    "dim_customer": (CUSTOMER_JOIN, "customer_id", "customer_key"),
    "dim_seller": (SELLER_JOIN, "seller_id", "seller_key"),
    "dim_product": (PRODUCT_JOIN, "product_id", "product_key"),
    "dim_store": (STORE_JOIN, "store_key", "store_key"),
    "dim_supplier": (SUPPLIER_JOIN, "supplier_key", "supplier_key"),
}


def fact_lookup(name: str, dim: DataFrame) -> DataFrame:
    """The columns of dimension `name` the fact join reads: natural key and surrogate key."""
    pairs, dim_key, fact_key = FACT_LOOKUPS[name]
    return dim.select(*[b for _, b in pairs], F.col(dim_key).alias(fact_key))


def fact_sales(
    flat: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    suppliers: DataFrame,
    broadcast_limit: int | None = None,
    lookup_bytes: dict[str, int] | None = None,
) -> DataFrame:
    """Sales fact: each flat row left-joined to its dimensions by natural key.

    Only the join-key columns are read from the flat table. The date key needs no join:
    it is computed from the parsed sale date, and every parsed day is in dim_date by
    construction. A row matching k rows of a dimension appears k times. `sales_key` is a
    unique bigint.
    """
    probe = flat.select(
        *JOIN_COLUMNS,
        date_key(parse_us_date("sale_date")).alias("date_key"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
    )
    dims = {
        "dim_customer": customers,
        "dim_seller": sellers,
        "dim_product": products,
        "dim_store": stores,
        "dim_supplier": suppliers,
    }
    sizes = lookup_bytes or {}
    joined = probe
    for name, dim in dims.items():
        pairs, _, fact_key = FACT_LOOKUPS[name]
        joined = lookup_join(joined, fact_lookup(name, dim), pairs, [fact_key], broadcast_limit, sizes.get(name), keys_from=flat)
        # Once looked up, a natural key has no place in the shuffles that follow.
        joined = joined.drop(*[a for a, _ in pairs])
    return joined.select(
        F.monotonically_increasing_id().alias("sales_key"),
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        "date_key",
        "quantity",
        "total_price",
    )
