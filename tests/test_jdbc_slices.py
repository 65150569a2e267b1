"""Slicing of a parallel JDBC read: every row, null slicing values included, falls in
exactly one slice. Checked by applying the slice predicates to the flat table in Spark."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from petstar.sources.jdbc import slice_predicates


@pytest.mark.parametrize("slices", [1, 3, 7, 64, 5000])
def test_slices_cover_each_row_once(spark, data_dir, slices):
    flat = spark.read.parquet(os.path.join(data_dir, "odd", "pet_sales_flat.parquet"))
    bounds = flat.agg(F.min("sale_quantity"), F.max("sale_quantity")).first()
    preds = slice_predicates("sale_quantity", int(bounds[0]), int(bounds[1]), slices)
    assert preds[-1] == "sale_quantity IS NULL"
    hits = sum(F.when(F.expr(p), 1).otherwise(0) for p in preds)
    counted = flat.select(hits.alias("hits"))
    assert counted.filter(F.col("hits") != 1).count() == 0
    assert flat.filter(F.col("sale_quantity").isNull()).count() > 0


def test_single_value_range():
    assert slice_predicates("id", 5, 5, 10) == ["id >= 5 AND id < 6", "id IS NULL"]
