"""Sketch-based aggregates against exact answers within their stated error, identity
clusters against a brute-force union-find, and the regression against reference SQL."""

from __future__ import annotations

import math
import os

import pytest

from petstar import jobs
from petstar.plans import models as MD
from petstar.plans import reference_sql as R
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    exact = dict(duck(source).execute(
        "SELECT customer_country, count(DISTINCT customer_email) FROM pet_sales_flat "
        "WHERE customer_email IS NOT NULL GROUP BY 1").fetchall())
    got = {r.country: r.approx_customers for r in jobs.approx_customers_by_country(spark, source).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    values: dict[str, list] = {}
    for country, price in duck(source).execute(
        "SELECT store_country, sale_total_price FROM pet_sales_flat WHERE sale_total_price IS NOT NULL").fetchall():
        values.setdefault(country, []).append(price)
    rows = {r.store_country: r for r in jobs.approx_sale_value_quantiles(spark, source).collect()}
    assert set(rows) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert rows[country].n == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(q * n)
            v = rows[country][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)
    assert_same(jobs.approx_sale_value_quantiles(spark, source), duck(source), R.APPROX_SALE_VALUE_QUANTILES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    counts = dict(duck(source).execute(
        "SELECT product_name, count(*) FROM pet_sales_flat WHERE product_name IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_name: r.approx_rows for r in jobs.heavy_hitter_products(spark, source).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for name, est in got.items():
        assert counts[name] >= 0.005 * n
        assert abs(est - counts[name]) <= 0.001 * n
    assert_same(jobs.heavy_hitter_products(spark, source), duck(source), R.HEAVY_HITTER_PRODUCTS_SQL)


def test_identity_clusters_match_union_find(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    records = duck(source).execute(
        "SELECT DISTINCT customer_first_name, customer_last_name, customer_email, customer_postal_code "
        "FROM pet_sales_flat WHERE customer_email IS NOT NULL").fetchall()
    parent = list(range(len(records)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def norm(v):
        return None if v is None else v.strip().lower()

    first_by_key: dict = {}
    for i, (f, l, e, p) in enumerate(records):
        keys = [("e", norm(e))]
        if f is not None and l is not None and p is not None:
            keys.append(("n", norm(f), norm(l), norm(p)))
        for k in keys:
            if k in first_by_key:
                parent[find(i)] = find(first_by_key[k])
            else:
                first_by_key[k] = i
    members: dict[int, list[int]] = {}
    for i in range(len(records)):
        members.setdefault(find(i), []).append(i)
    expected = {}
    for group in members.values():
        email = min(norm(records[i][2]) for i in group)
        for i in group:
            expected[records[i]] = (email, len(group))
    got = {(r.customer_first_name, r.customer_last_name, r.customer_email, r.customer_postal_code): (r.cluster_email, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regression_matches_reference(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    assert_same(jobs.rating_sales_regression(spark, source), duck(source), R.RATING_SALES_REGRESSION_SQL)


def test_forecast_and_segments_shape(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    forecast = jobs.monthly_revenue_forecast(spark, source)
    assert forecast.count() > 0
    segments = jobs.customer_segments_kmeans(spark, source)
    emails = duck(source).execute("SELECT count(DISTINCT customer_email) FROM pet_sales_flat WHERE customer_email IS NOT NULL").fetchone()[0]
    assert segments.count() == emails


def test_forecast_matches_least_squares(spark, data_dir):
    import numpy as np

    source = os.path.join(data_dir, "sf0.01")
    rows = duck(source).execute(
        f"SELECT store_country, year(d) * 12 + month(d) - 1 AS t, sum(sale_total_price) FROM "
        f"(SELECT store_country, {R.us_date('sale_date')} AS d, sale_total_price FROM pet_sales_flat) x "
        f"WHERE d IS NOT NULL GROUP BY 1, 2").fetchall()
    series: dict = {}
    for country, t, y in rows:
        series.setdefault(country, {})[t] = float(y or 0.0)
    got = {(r.store_country, r.step): r for r in jobs.monthly_revenue_forecast(spark, source).collect()}
    latest = max(t for points in series.values() for t in points)
    for country, points in series.items():
        ts = np.arange(min(points), latest + 1, dtype=float)
        ys = np.array([points.get(int(t), 0.0) for t in ts])
        if len(ts) > 1:
            slope, intercept = np.polyfit(ts, ys, 1)
        else:
            slope, intercept = 0.0, ys[0]
        for step in (1, 2, 3):
            expected = max(0.0, intercept + slope * (ts[-1] + step))
            row = got[(country, step)]
            assert row.forecast_revenue == pytest.approx(expected, rel=1e-6, abs=1e-3)
            assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)


def test_identity_clusters_match_reference(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    assert_same(jobs.customer_identity_clusters(spark, source), duck(source), R.CUSTOMER_IDENTITY_CLUSTERS_SQL)


def test_a_country_that_stopped_selling_is_forecast_for_the_coming_months(spark):
    sales = [("A", "1/5/2023", 10), ("A", "2/5/2023", 10), ("B", "6/1/2024", 5)]
    flat = spark.createDataFrame(sales, "store_country string, sale_date string, sale_total_price int")
    months = {(r.store_country, str(r.forecast_month)) for r in MD.monthly_revenue_forecast(flat, horizon=1).collect()}
    assert months == {("A", "2024-07-01"), ("B", "2024-07-01")}


def test_segments_take_negative_spend_and_tell_customers_apart(spark):
    sales = [(f"big{i}@x.example", "1/1/2024", 90000 + i, "dog") for i in range(5)]
    sales += [(f"back{i}@x.example", "1/1/2024", -500 - i, "dog") for i in range(5)]
    flat = spark.createDataFrame(sales, "customer_email string, sale_date string, sale_total_price int, customer_pet_type string")
    segment = {r.email: r.segment for r in MD.customer_segments_kmeans(flat, k=2).collect()}
    assert len(segment) == 10
    assert {segment[f"big{i}@x.example"] for i in range(5)} != {segment[f"back{i}@x.example"] for i in range(5)}
