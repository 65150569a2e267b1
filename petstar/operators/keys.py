"""Dense surrogate keys 1..n without funnelling the data through one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.session import ensure_checkpoint_dir


def with_dense_key(df: DataFrame, key: str, order_by: list[str], key_type: str = "int") -> DataFrame:
    """Add `key` = 1..n following `order_by` (ascending, nulls first), by one range-partitioned sort."""
    return with_row_number(df.orderBy(*[F.asc_nulls_first(c) for c in order_by]), key, key_type)


def with_row_number(df: DataFrame, key: str, key_type: str = "int") -> DataFrame:
    """Add `key` = 1..n in the order in which the rows stand, without a shuffle.

    Rows are tagged with `monotonically_increasing_id` (partition index in the upper bits, position in the lower),
    and reliably checkpointed so every later use sees the same tags even if an executor is lost.
    Per-partition row counts (one row per partition) are turned into start offsets by a prefix
    sum and broadcast back. Only the partition counts ever meet in one place.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_start"))
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_tag") - F.shiftleft(F.col("_part"), 33)
    return keyed.select(
        (F.col("_start") + position + 1).cast(key_type).alias(key),
        *[F.col(c) for c in df.columns],
    )
