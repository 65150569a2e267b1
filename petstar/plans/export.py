"""Sales for outside analysts: personal data is left out, customers and sellers are told apart by pseudonyms.

A pseudonym is the keyed hash (HMAC-SHA256) of an e-mail, worked out with Spark's own functions. The
key comes in as a value that is read while the job runs, so neither it nor the secret stands in
a plan or a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BLOCK = 64

# What analysts get, next to the pseudonyms.
CUSTOMER_COLUMNS = ["customer_country", "customer_pet_type"]
SALE_COLUMNS = [
    "seller_country", "product_name", "product_category", "pet_category", "product_brand", "product_price", "sale_date", "sale_quantity",
    "sale_total_price", "store_name", "store_city", "store_country", "supplier_name", "supplier_country",
]


def pseudonymised_sales(flat: DataFrame, secret: bytes) -> DataFrame:
    """One row per sale, with `customer_ref` and `seller_ref` in place of the e-mails.

    The same e-mail and secret always give the same pseudonym, so exports made with one secret can
    be joined; a null e-mail has none. E-mails count as written.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    if len(secret) > HASH_BLOCK:
        raise ValueError(f"the secret has {HASH_BLOCK} bytes at most")
    padded = secret.ljust(HASH_BLOCK, b"\0")
    keys = flat.sparkSession.createDataFrame([tuple(bytes(b ^ mask for b in padded) for mask in (0x36, 0x5C))], "inner_key binary, outer_key binary")
    inner, outer = (keys.select(name).scalar() for name in keys.columns)

    def pseudonym(email: str) -> Column:
        once = F.unhex(F.sha2(F.concat(inner, F.col(email).cast("binary")), 256))
        return F.sha2(F.concat(outer, once), 256)

    return flat.select(pseudonym("customer_email").alias("customer_ref"), *CUSTOMER_COLUMNS, pseudonym("seller_email").alias("seller_ref"), *SALE_COLUMNS)
