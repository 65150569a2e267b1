"""Reading CSV export files straight from a folder, large files by many tasks.

Spark hands a text file out in byte ranges, each to a task of its own, and says where a line's range
starts. Counting the lines of each range gives every line its number in the file; the records
are then put together and checked by `petstar.sources.delivery`, which carries open quotes from one
stretch of lines to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.operators.joins import lookup_join
from petstar.session import ensure_checkpoint_dir
from petstar.sources.delivery import parse_delivery


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files under `path` (a folder or glob) as `file_name`, `line_no` (from 1) and `line`, without line breaks.

    Lines end at a line feed; a carriage return before it belongs to the break.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    # Reading twice might cut the files at other places: pin one reading.
    ensure_checkpoint_dir(spark)
    text = text.checkpoint()
    # A range's lines follow one another in one task, so their positions have no gaps.
    ranges = text.groupBy("file_name", "_start").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_name", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    found = lookup_join(text, ranges, [("file_name", "file_name"), ("_start", "_start")], ["_shift"])
    return found.select("file_name", (F.col("_pos") + F.col("_shift") + 1).alias("line_no"), "line")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of every CSV file under `path` (a folder or glob), parsed and flagged like those of a delivery of lines."""
    return parse_delivery(read_lines(spark, path))
