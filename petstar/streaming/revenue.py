"""Monthly revenue kept up to date while flat sale rows stream in.

A streaming aggregation per (year, month) of the parsed sale date holds the running totals
in Spark's state store; there is no watermark, so a late row still lands in its own month.
The state holds one row per month, bounded by the calendar, not by the data. Every
micro-batch emits the months it changed (update mode) and appends them, tagged with the
batch id, to a Parquet table; a month's current totals are those of its latest batch.
Rewriting a replayed batch's partition makes a restart count nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petstar.functions.dates import parse_us_date


def monthly_totals(flat: DataFrame) -> DataFrame:
    """Revenue, row count and units per (year, month) of parsable sale dates; works on streams too."""
    day = parse_us_date("sale_date")
    dated = flat.select(day.alias("_day"), "sale_total_price", "sale_quantity").filter(F.col("_day").isNotNull())
    return dated.groupBy(F.year("_day").alias("year"), F.month("_day").alias("month")).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("sale_quantity").alias("units"),
    )


def start_monthly_revenue(
    flat_stream: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running monthly totals of `flat_stream`, written under `result_dir`."""

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(result_dir)
        )

    writer = (
        monthly_totals(flat_stream)
        .writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint_dir)
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current totals per month: each month's row from the latest batch that changed it."""
    updates = spark.read.parquet(result_dir)
    latest = Window.partitionBy("year", "month").orderBy(F.desc("batch_id"))
    return (
        updates.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.col("revenue").cast("decimal(20,2)"),
            F.col("sale_rows").cast("bigint"),
            F.col("units").cast("bigint"),
        )
    )
