"""Recommendations: only new products, ten of them, and closer to held-back purchases than plain popularity."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from petstar import jobs
from petstar.plans import recommend
from petstar.plans.recommend import PRODUCT, product_recommendations
from petstar.sources.tables import read_flat

SCHEMA = "customer_email string, product_name string, product_price decimal(10,2), product_size string, product_weight decimal(10,2)"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_customer_gets_new_products(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    flat = read_flat(spark, source)
    found = jobs.product_recommendations(spark, source).cache()
    bought = flat.select("customer_email", *PRODUCT).distinct()
    assert found.join(bought, ["customer_email", *PRODUCT]).isEmpty()
    assert found.select("customer_email", *PRODUCT).distinct().count() == found.count()
    n_products = flat.dropna(subset=PRODUCT).filter("customer_email is not null").select(*PRODUCT).distinct().count()
    places = {r.customer_email: r["count"] for r in found.groupBy("customer_email").count().collect()}
    known = {r.customer_email: r["count"] for r in bought.dropna(subset=PRODUCT).groupBy("customer_email").count().collect()}
    emails = {r.customer_email for r in bought.collect()} - {None}
    assert all(places.get(email, 0) == min(10, n_products - known.get(email, 0)) for email in emails)


def test_held_back_purchases_are_found_more_often_than_by_popularity(spark):
    """Made-up customers with one of six tastes, each taste with its own forty products."""
    rng = random.Random(2)
    baskets = {f"c{i}": {(i % 6) * 40 + min(int(rng.expovariate(0.08)), 39) for _ in range(14)} for i in range(600)}
    held = {email: rng.choice(sorted(items)) for email, items in baskets.items()}
    rows = [(email, f"p{item}", None, "M", None) for email, items in baskets.items() for item in items if item != held[email]]
    rows = [(email, name, 1, size, 2) for email, name, _, size, _ in rows] + [("new", None, 1, "M", 2), (None, "p1", 1, "M", 2)]
    flat = spark.createDataFrame(rows, SCHEMA.replace("decimal(10,2)", "int"))

    found = {}
    for r in product_recommendations(flat, catalogue_block=100).collect():
        found.setdefault(r.customer_email, set()).add(r.product_name)
    popular = [name for name, _ in Counter(name for _, name, *_ in rows).most_common()]
    plain = {email: [p for p in popular if p and int(p[1:]) not in items - {held[email]}][:10] for email, items in baskets.items()}
    hits, plain_hits = (sum(f"p{item}" in lists[email] for email, item in held.items()) for lists in (found, plain))
    assert hits > 2 * plain_hits and len(found["new"]) == 10


def test_no_sales_give_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_few_products_are_scored_and_none_of_the_best_is_missed(monkeypatch):
    """Made-up vectors of tastes; customer 0 has bought every second product."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, recommend.TASTES))
    near = lambda n: (centres[rng.integers(0, 60, n)] + rng.normal(scale=0.05, size=(n, recommend.TASTES))).astype(np.float32)
    items, vectors, tastes = rng.permutation(30_000).astype(np.int32), near(30_000), near(200)
    bought = [sorted(range(0, 30_000, 2)), *[[int(x)] for x in rng.integers(0, 40_000, 199)]]
    scored, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b: scored.append(a.shape[0] * a.shape[1]) or matmul(a, b))
    search = recommend._best_of_block(items, vectors, np.eye(recommend.TASTES, dtype=np.float32), np.ones(recommend.TASTES, np.float32), 10)
    batch = pa.RecordBatch.from_pydict({"customer": pa.array(range(200), pa.int32()), "tastes": pa.array(list(tastes)), "bought": pa.array(bought, pa.list_(pa.int32()))})
    found = {}
    for r in pa.Table.from_batches(search(iter([batch]))).to_pylist():
        found.setdefault(r["customer"], set()).add(r["product"])
    for customer, own in enumerate(bought):
        scores = np.where(np.isin(items, own), -np.inf, vectors @ tastes[customer])
        assert found[customer] == set(items[np.argsort(-scores)[:10]].tolist())
    assert sum(scored) < 0.2 * len(items) * len(tastes)
