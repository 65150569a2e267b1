"""Which customer records denote one person, and what is known of each person.

Records link through a shared e-mail or a shared name and postal code, written the same up to case
and surrounding blanks. The links are edges between e-mails and name keys, so a person is a
connected component, and its smallest e-mail names it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.dates import parse_us_date
from petstar.operators.components import component_roots
from petstar.operators.joins import lookup_join
from petstar.plans.quality import normalized_email as normalized

RECORD = ["customer_first_name", "customer_last_name", "customer_email", "customer_postal_code"]
NAME_KEY = ["customer_first_name", "customer_last_name", "customer_postal_code"]


def person_emails(flat: DataFrame) -> DataFrame:
    """`email` (normalised) and `cluster_email`, the smallest normalised e-mail of its person, for every customer e-mail."""
    # E-mails sort before name keys, so the least node of a component is its smallest e-mail.
    email = F.concat(F.lit("0"), normalized("customer_email"))
    name = F.concat(F.lit("1"), F.concat_ws("\u0001", *map(normalized, NAME_KEY)))
    complete = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in NAME_KEY])
    records = flat.filter(F.col("customer_email").isNotNull()).select(email.alias("a"), F.when(complete, name).alias("b")).distinct()
    roots = component_roots(records.filter("b is not null")).filter(F.col("node").startswith("0"))
    emails = records.select(F.col("a").alias("node")).distinct()
    found = lookup_join(emails, roots, [("node", "node")], ["root"])
    return found.select(F.substring("node", 2, 1 << 30).alias("email"), F.substring(F.coalesce("root", "node"), 2, 1 << 30).alias("cluster_email")).checkpoint()


def customer_identity_clusters(flat: DataFrame) -> DataFrame:
    """Distinct customer records with the person that each denotes and the number of that person's records."""
    records = flat.filter(F.col("customer_email").isNotNull()).select(*RECORD).distinct().withColumn("_email", normalized("customer_email"))
    named = lookup_join(records, person_emails(flat), [("_email", "email")], ["cluster_email"])
    sizes = named.groupBy("cluster_email").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_email").select(*RECORD, "cluster_email", "cluster_size")


def master_records(flat: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person of `persons` (see `person_emails`) with the whole purchase history.

    Name, age, country and postal code are those of one sale of the latest day. Sales are folded
    by e-mail as written first, so a customer with very many sales meets the others as one row.
    """
    day = parse_us_date("sale_date")
    shown = F.struct(
        day.alias("day"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_age").alias("age"),
        F.col("customer_country").alias("country"),
        F.col("customer_postal_code").alias("postal_code"),
    )
    by_email = (
        flat.filter(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("sale_total_price").alias("spent"), F.min(day).alias("first"), F.max(shown).alias("last"))
        .withColumn("_email", normalized("customer_email"))
    )
    by_person = lookup_join(by_email, persons, [("_email", "email")], ["cluster_email"]).groupBy("cluster_email").agg(
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("written_emails"),
        F.sum("rows").alias("sale_rows"),
        F.sum("spent").cast("decimal(20,2)").alias("total_spent"),
        F.min("first").alias("first_sale"),
    )
    known = ["first_name", "last_name", "age", "country", "postal_code"]
    return by_person.select("cluster_email", *[f"last.{c}" for c in known], "written_emails", "sale_rows", "total_spent", "first_sale", F.col("last.day").alias("last_sale"))


def customer_map(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """`customer_id` of every row of the customer dimension and the `cluster_email` of its master record."""
    keyed = customers.select("customer_id", normalized("email").alias("_email"))
    return lookup_join(keyed, persons, [("_email", "email")], ["cluster_email"]).select("customer_id", "cluster_email")
