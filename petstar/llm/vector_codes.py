"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers first, so codebooks, codes and errors are exact and the same on every
machine. Distances come from matrix products in double precision. Numbers too large for an exact
product are cut into limbs whose products stay below 2**53, and the products of the limbs are put
together again as 64-bit integers.

The codebooks are learned from all vectors: in every round each task assigns its vectors and adds up
the members of each entry, and only these sums, a fixed number for any table, are shuffled and meet
on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors whose distances to all entries are held at a time.
ROWS_AT_ONCE = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """`values` as doubles that sum up, each shifted by `bits` more than the last; only the last is signed."""
    limbs = []
    while values.size and np.abs(values).max() >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`a @ b.T` of 64-bit integers, exact as long as the result fits."""
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of `book` for every row of `part` (the first of equally near ones), and its squared distance."""
    distances = (part * part).sum(1)[:, None] - 2 * exact_products(part, book) + (book * book).sum(1)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(part)), nearest]


def largest_component(width: int) -> int:
    """Up to this size, squared distances between vectors of `width` components fit into 64 bits."""
    return int((((1 << 63) - 1) // width) ** 0.5 / 2) - 1


def _whole_numbers(embeddings: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors of a column as rows of integers: `scale` times each component, rounded down."""
    values = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    most = largest_component(width)
    return np.clip(values, -most, most).astype(np.int64).reshape(-1, width)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without a missing or non-finite component; a null vector is left out too."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.filter(F.forall("embedding", finite))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> list[np.ndarray]:
    """One codebook, an integer array with a row for each entry, for each of `parts` consecutive parts of the vectors.

    `vectors` has `vec_id` and `embedding`. The codebooks start as the vectors with the smallest ids
    (missing ids last, equal ids by their components). In each round every part goes to its nearest entry, and each entry moves to the
    mean of its members, rounded down; an entry without members stays. Fewer vectors than `entries`
    give fewer entries, and no vectors give empty codebooks. The first vector that is not empty sets the width; a width
    that `parts` does not divide makes the first parts one component longer.
    """
    usable = _usable(vectors.select("vec_id", "embedding")).filter(F.size("embedding") > 0)
    order = [F.asc_nulls_last("vec_id"), "embedding"]
    first = usable.orderBy(*order).first()
    if first is None:
        return [np.zeros((0, 0), np.int64)] * parts
    width = len(first.embedding)
    usable = usable.filter(F.size("embedding") == width)
    start = pa.array([row.embedding for row in usable.orderBy(*order).limit(entries).collect()], pa.list_(pa.float64()))
    books = np.array_split(_whole_numbers(start, width, scale), parts, axis=1)

    def member_sums(books: list[np.ndarray]):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last column counts the members.
            sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
            for block in _blocks(batches):
                whole = _whole_numbers(block.column("embedding"), width, scale)
                for part, book, total in zip(np.array_split(whole, parts, axis=1), books, sums):
                    nearest, _ = nearest_entries(part, book)
                    order = np.argsort(nearest, kind="stable")
                    used, starts = np.unique(nearest[order], return_index=True)
                    total[used] += np.add.reduceat(np.column_stack([part, np.ones(len(part), np.int64)])[order], starts)
            flat = np.concatenate([total.ravel() for total in sums])
            place = np.flatnonzero(flat)
            yield pa.RecordBatch.from_pydict({"place": pa.array(place), "total": pa.array(flat[place])})

        return add_up

    for _ in range(rounds):
        totals = usable.select("embedding").mapInArrow(member_sums(books), "place bigint, total bigint")
        met = totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), object)
        for row in met:
            flat[row.place] = int(row.total)
        moved = []
        for book, sums in zip(books, np.split(flat, np.cumsum([len(b) * (b.shape[1] + 1) for b in books])[:-1])):
            sums = sums.reshape(len(book), -1)
            used = sums[:, -1] > 0
            new = book.copy()
            new[used] = (sums[used, :-1] // sums[used, -1:]).astype(np.int64)
            moved.append(new)
        books = moved
    return books


def codebooks_sha256(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], scale: int = 1024) -> DataFrame:
    """`vec_id`, `label`, `code` (two hex digits for each part) and `error` (squared distance to the coded vector).

    One row per row of `vectors` (`vec_id`, `embedding`, `label`) whose vector is complete and finite,
    repeated rows included. A vector of another width than the codebooks has a null code and error.
    Components beyond `largest_component` count as that size, so that errors fit into 64 bits.
    """
    if max(map(len, books)) > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 256 entries at most")
    width = sum(book.shape[1] for book in books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            whole = _whole_numbers(block.column("embedding"), width, scale)
            found = [nearest_entries(part, book) for part, book in zip(np.array_split(whole, len(books), axis=1), books)]
            digits = np.column_stack([nearest.astype(np.uint8) for nearest, _ in found]).tobytes().hex()
            step = 2 * len(books)
            yield pa.RecordBatch.from_pydict({
                "vec_id": block.column("vec_id"),
                "label": block.column("label"),
                "code": pa.array([digits[i : i + step] for i in range(0, len(digits), step)], pa.string()),
                "error": pa.array(sum(distance for _, distance in found)),
            })

    usable = _usable(vectors.select("vec_id", "label", "embedding"))
    id_type, label_type = (usable.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    fits = F.size("embedding") == width if width else F.lit(False)
    coded = usable.filter(fits).mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code string, error bigint")
    others = usable.filter(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    return coded.union(others)
