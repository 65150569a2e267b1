"""Fixed schemas of the flat sales layout and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 columns of the flat sales layout, in file order, with their types.
FLAT_FIELDS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "string"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(10,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,2)"),
    ("product_reviews", "int"),
    ("product_release_date", "string"),
    ("product_expiry_date", "string"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

FLAT_COLUMNS: list[str] = [name for name, _ in FLAT_FIELDS]

FLAT_DDL: str = ", ".join(f"{name} {kind}" for name, kind in FLAT_FIELDS)

_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "decimal(10,2)": T.DecimalType(10, 2), "decimal(3,2)": T.DecimalType(3, 2)}

FLAT_SCHEMA: T.StructType = T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in FLAT_FIELDS])

STRING_COLUMNS: list[str] = [name for name, kind in FLAT_FIELDS if kind == "string"]

STAR_TABLES: list[str] = [
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
]

MART_TABLES: list[str] = ["rep1", "rep2", "rep3", "rep4", "rep5", "rep6"]
