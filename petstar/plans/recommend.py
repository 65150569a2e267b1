"""Product recommendations learned from what all customers bought together.

Customers and products get short vectors of tastes by matrix factorisation. A customer's best new
products are those whose vectors fit best. Close products are grouped, and a customer is compared only
with the groups that can still hold one of the best few, so the work grows little with the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.operators.joins import lookup_join
from petstar.operators.keys import with_dense_key
from petstar.plans.star import PRODUCT_JOIN
from petstar.session import ensure_checkpoint_dir

PRODUCT = [column for column, _ in PRODUCT_JOIN]
# Products whose vectors are sent to the workers at a time: 64 MB of vectors of 16 numbers.
CATALOGUE_BLOCK = 1_000_000
# Close products that are scored together.
GROUP = 512
# Numbers that a task holds at a time, and customers of a task.
HELD_NUMBERS = 8_000_000
TASK_CUSTOMERS = 20_000
TASTES = 16


def _alike_groups(vectors: np.ndarray) -> np.ndarray:
    """Order of `vectors` in which every stretch of `GROUP` is a group of close ones: halved by their widest axis until small."""
    order, open_parts = np.arange(len(vectors)), [(0, len(vectors))]
    while open_parts:
        first, last = open_parts.pop()
        if last - first > GROUP:
            part = order[first:last]
            near = vectors[part]
            # Whole groups on the left, so that only the last group can be smaller.
            middle = -(-(last - first) // (2 * GROUP)) * GROUP
            order[first:last] = part[np.argpartition(near[:, np.argmax(np.ptp(near, axis=0))], middle)]
            open_parts += [(first, first + middle), (first + middle, last)]
    return order


def _best_of_block(items: np.ndarray, vectors: np.ndarray, axes: np.ndarray, spread: np.ndarray, count: int):
    """A task's work: the `count` best products of a block for each customer, those already bought left out.

    Close products form groups. The smallest and largest values of a group, along the `axes` in which customers
    differ (by `spread`), bound what its products can score. Each customer looks at the most promising group first and stops
    when no other group can hold a better product, so the outcome is that of scoring every product.
    """
    turned = vectors @ axes
    order = _alike_groups(turned * spread)
    items, vectors, turned = items[order], vectors[order], turned[order]
    starts = np.arange(0, len(items), GROUP)
    # A little wider than the values, so that rounding hides no product.
    margin = 1e-5 * np.abs(turned).max(axis=0)
    low, high = np.minimum.reduceat(turned, starts) - margin, np.maximum.reduceat(turned, starts) + margin
    missing = len(starts) * GROUP - len(items)
    grouped = np.pad(vectors, ((0, missing), (0, 0))).reshape(len(starts), GROUP, -1)
    by_item = np.argsort(items)

    def search(tastes: np.ndarray, owner: np.ndarray, bought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `items` and scores of each customer's best; `owner` is the customer who has `bought` that place."""
        along = tastes @ axes
        bounds = np.maximum(along, 0) @ high.T + np.minimum(along, 0) @ low.T
        places, scores = np.zeros((len(tastes), count), np.int64), np.full((len(tastes), count), -np.inf, np.float32)
        looking = np.arange(len(tastes))
        while len(looking):
            group = bounds[looking].argmax(axis=1)
            found = np.matmul(grouped[group], tastes[looking, :, None])[:, :, 0]
            found[group == len(starts) - 1, GROUP - missing:] = -np.inf
            row = np.searchsorted(looking, owner)
            here = bought // GROUP == group[row]
            found[row[here], bought[here] % GROUP] = -np.inf
            both = np.concatenate([scores[looking], found], axis=1)
            top = np.argpartition(-both, count - 1, axis=1)[:, :count]
            at = np.concatenate([places[looking], group[:, None] * GROUP + np.arange(GROUP)], axis=1)
            places[looking], scores[looking] = np.take_along_axis(at, top, axis=1), np.take_along_axis(both, top, axis=1)
            bounds[looking, group] = -np.inf
            best_left = bounds[looking].max(axis=1)
            looking = looking[(best_left > -np.inf) & (best_left >= scores[looking].min(axis=1))]
            still = np.isin(owner, looking)
            owner, bought = owner[still], bought[still]
        return places, scores

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(HELD_NUMBERS // (GROUP * TASTES + len(starts)), 1)
        for part in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            lists = part.column("bought")
            owner, bought = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            at = by_item[np.minimum(np.searchsorted(items, bought, sorter=by_item), len(items) - 1)]
            here = items[at] == bought
            tastes = part.column("tastes").flatten().to_numpy().reshape(part.num_rows, -1)
            places, scores = search(tastes, owner[here], at[here])
            row, column = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_pydict({
                "customer": part.column("customer").take(pa.array(row)),
                "product": pa.array(items[places[row, column]]),
                "score": pa.array(scores[row, column]),
            })

    return best


def product_recommendations(flat: DataFrame, count: int = 10, catalogue_block: int = CATALOGUE_BLOCK, seed: int = 7) -> DataFrame:
    """Up to `count` products for every customer e-mail that the customer hasn't bought yet, best first.

    Products are told apart by name, price, size and weight; sales that lack one of them, or the
    e-mail, teach nothing. A customer without a usable sale gets what suits the average
    customer. Fewer than `count` come out only where the customer has bought nearly every product.
    """
    spark = flat.sparkSession
    ensure_checkpoint_dir(spark)
    named = flat.filter(F.col("customer_email").isNotNull())
    sales = named.dropna(subset=PRODUCT).groupBy("customer_email", *PRODUCT).agg(F.count(F.lit(1)).alias("times")).checkpoint()
    customers = with_dense_key(named.select("customer_email").distinct(), "customer", ["customer_email"]).checkpoint()
    products = with_dense_key(sales.select(*PRODUCT).distinct(), "product", PRODUCT).checkpoint()
    numbered = lookup_join(sales, customers, [("customer_email", "customer_email")], ["customer"])
    numbered = lookup_join(numbered, products, [(c, c) for c in PRODUCT], ["product"])
    # Buying the same again says less each time.
    liked = numbered.select("customer", "product", F.log2(F.col("times") + 1).cast("float").alias("liking")).checkpoint()
    if liked.isEmpty():
        return customers.select("customer_email", F.lit(0).alias("place"), *[F.lit(None).cast(flat.schema[c].dataType).alias(c) for c in PRODUCT], F.lit(0.0).alias("score")).limit(0)

    als = ALS(userCol="customer", itemCol="product", ratingCol="liking", implicitPrefs=True, rank=TASTES, alpha=10.0, regParam=0.1, maxIter=10, seed=seed)
    model = als.fit(liked)
    tastes = model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("tastes"))
    average = tastes.agg(*[F.avg(F.col("tastes")[i]) for i in range(TASTES)]).first()
    # The directions in which customers differ, and how much: the products are grouped along them.
    squares = tastes.agg(*[F.avg(F.col("tastes")[i] * F.col("tastes")[j]) for i in range(TASTES) for j in range(TASTES)]).first()
    weight, axes = np.linalg.eigh(np.array(squares, dtype=float).reshape(TASTES, TASTES))
    spread, axes = np.sqrt(np.maximum(weight, 0)).astype(np.float32), axes.astype(np.float32)
    bought = liked.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    known = customers.select("customer").join(tastes, "customer", "left").join(bought, "customer", "left")
    known = known.select("customer", F.coalesce("tastes", F.array(*[F.lit(x).cast("float") for x in average])).alias("tastes"), F.coalesce("bought", F.array().cast("array<int>")).alias("bought"))
    known = known.repartition(max(customers.count() // TASK_CUSTOMERS, spark.sparkContext.defaultParallelism), "customer").checkpoint()

    best = None
    for first in range(1, products.count() + 1, catalogue_block):
        block = model.itemFactors.filter(F.col("id").between(first, first + catalogue_block - 1)).toArrow()
        items = block.column("id").to_numpy()
        vectors = np.stack(block.column("features").to_numpy()).astype(np.float32)
        found = known.mapInArrow(_best_of_block(items, vectors, axes, spread, count), "customer int, product int, score float")
        best = found if best is None else best.union(found)
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    ranked = best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)
    # The joins below read these rows several times; the search must not run again for each.
    ranked = ranked.select("customer", "product", "score", "place").checkpoint()
    ranked = lookup_join(ranked, customers, [("customer", "customer")], ["customer_email"])
    return lookup_join(ranked, products, [("product", "product")], PRODUCT).select("customer_email", "place", *PRODUCT, F.col("score").cast("double").alias("score"))
