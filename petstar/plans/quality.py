"""Quality checks and clean-up of the flat sales table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.dates import parse_us_date
from petstar.operators.joins import size_bound
from petstar.schemas import FLAT_COLUMNS, STRING_COLUMNS
from petstar.session import broadcast_limit, ensure_checkpoint_dir


def _hashed_rows(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`flat` with a `_hash` of each whole row, and the hashes that occur at least twice.

    Where few hashes repeat, they are broadcast, so that a join with them shuffles no row.
    """
    spark = flat.sparkSession
    ensure_checkpoint_dir(spark)
    rows = flat.withColumn("_hash", F.xxhash64(*FLAT_COLUMNS))
    hashes = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    repeated = hashes.select("_hash").checkpoint()
    return rows, F.broadcast(repeated) if size_bound(repeated) <= broadcast_limit(spark) else repeated


def flat_exact_duplicates(flat: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (all 50 columns, nulls equal), with their copy count.

    Row hashes are counted first, so that only rows whose hash repeats are compared whole.
    """
    rows, repeated = _hashed_rows(flat)
    copies = rows.join(repeated, "_hash", "left_semi").groupBy("_hash", *FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter(F.col("copies") > 1).drop("_hash")


def flat_deduplicated(flat: DataFrame) -> DataFrame:
    """One copy of every distinct 50-column row.

    A row whose hash occurs once has no copy and passes as it is. Only the others are compared
    whole, so no task holds all the rows that it reads.
    """
    rows, repeated = _hashed_rows(flat)
    single = rows.join(repeated, "_hash", "left_anti")
    return single.union(rows.join(repeated, "_hash", "left_semi").distinct()).drop("_hash")


def flat_null_profile(flat: DataFrame) -> DataFrame:
    """Per column: total rows, nulls, and (text columns) empty or blank values, in one scan.

    All 100 counters are computed by a single global aggregate; the one wide row is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for name in FLAT_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        if name in STRING_COLUMNS:
            aggs.append(F.count_if(F.col(name).rlike(r"^\s*$")).alias(f"b_{name}"))
    wide = flat.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n_{name}").alias("null_count"),
            (F.col(f"b_{name}") if name in STRING_COLUMNS else F.lit(None).cast("bigint")).alias("blank_count"),
        )
        for name in FLAT_COLUMNS
    ]
    return wide.select(F.col("_total").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "total_rows", "e.null_count", "e.blank_count"
    )


def sale_date_reason(flat: DataFrame) -> DataFrame:
    """Flat rows tagged with a quarantine reason: 'missing', 'unparsable' or null for a good date."""
    reason = F.when(F.col("sale_date").isNull(), "missing").when(parse_us_date("sale_date").isNull(), "unparsable")
    return flat.withColumn("reason", reason)


def sale_date_quarantine(flat: DataFrame) -> DataFrame:
    """Rows whose sale date is missing or not a valid `M/d/yyyy` day, with the reason."""
    return sale_date_reason(flat).filter(F.col("reason").isNotNull())


def sale_date_clean(flat: DataFrame) -> DataFrame:
    """The remainder of the flat table: rows with a valid sale date."""
    return flat.filter(parse_us_date("sale_date").isNotNull())


def price_mismatch_rows(flat: DataFrame) -> DataFrame:
    """Rows whose total price differs from unit price times quantity, with the expected total and difference."""
    expected = (F.col("product_price") * F.col("sale_quantity")).cast("decimal(21,2)")
    present = reduce(
        lambda a, b: a & b, [F.col(c).isNotNull() for c in ["product_price", "sale_quantity", "sale_total_price"]]
    )
    return (
        flat.filter(present)
        .withColumn("expected_total", expected)
        .filter(F.col("expected_total") != F.col("sale_total_price"))
        .withColumn("difference", (F.col("expected_total") - F.col("sale_total_price")).cast("decimal(22,2)"))
    )


def normalized_email(column: str = "customer_email"):
    """Email with surrounding white space removed and every letter lower-cased by itself."""
    trimmed = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    # `lower` would turn a dotted capital I into two characters, and a capital sigma at the end
    # of a word into another letter than elsewhere.
    return F.lower(F.translate(trimmed, "\u0130\u03a3", "i\u03c3"))


def email_variant_collisions(flat: DataFrame) -> DataFrame:
    """Normalised emails written in two or more ways, with the number of forms and their sale rows.

    Two-level aggregation: (normalised, written) first, which folds the bulk customer's rows
    on the map side, then per normalised email.
    """
    forms = (
        flat.filter(F.col("customer_email").isNotNull())
        .groupBy(normalized_email().alias("normalized_email"), "customer_email")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        forms.groupBy("normalized_email")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("sale_rows"))
        .filter(F.col("variants") >= 2)
    )


def sales_outside_product_life(flat: DataFrame) -> DataFrame:
    """Sale rows dated before their product's release date or after its expiry date.

    All three dates parse as `M/d/yyyy`; rows where any of the needed dates does not parse
    are left out. problem is 'before_release' or 'after_expiry' (a row can only be one of
    them when release precedes expiry; otherwise 'before_release' wins).
    """
    sale = parse_us_date("sale_date")
    release = parse_us_date("product_release_date")
    expiry = parse_us_date("product_expiry_date")
    dated = flat.select(
        "id",
        "customer_email",
        "product_name",
        "store_name",
        "sale_date",
        "product_release_date",
        "product_expiry_date",
        sale.alias("sale_day"),
        release.alias("release_day"),
        expiry.alias("expiry_day"),
    )
    problem = (
        F.when(F.col("release_day").isNotNull() & (F.col("sale_day") < F.col("release_day")), "before_release")
        .when(F.col("expiry_day").isNotNull() & (F.col("sale_day") > F.col("expiry_day")), "after_expiry")
    )
    return dated.filter(F.col("sale_day").isNotNull()).withColumn("problem", problem).filter(F.col("problem").isNotNull())
