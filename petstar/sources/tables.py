"""Reading the Parquet tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from petstar.schemas import FLAT_COLUMNS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def read_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50-column flat sales table, columns in layout order."""
    return read_table(spark, source_dir, "pet_sales_flat").select(*FLAT_COLUMNS)
