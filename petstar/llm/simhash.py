"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots.

A document's 64-bit fingerprint is the majority vote of the hashes of its word shingles, so
texts that share most shingles differ in few bits. Fingerprints within two bits of each other
are linked and the linked groups are found:

1. Equal fingerprints are folded into one, whatever their number.
2. Two fingerprints that differ in two bits at most agree on at least two of their four
   16-bit quarters, so only fingerprints that share two quarters are compared.
3. Every fingerprint carries its Hamming distances to a set of pivot fingerprints. By the
   triangle inequality two close fingerprints have close distances to every pivot; a pair whose
   distances to any pivot differ by more than the allowed bits is dropped, and only survivors
   are compared bit by bit.
4. Where very many fingerprints share two quarters, comparing pairs would grow with the square
   of their number. There each one is entered under itself and its 64 one-bit neighbours
   instead: two fingerprints within two bits meet under a common neighbour, and no more than 65
   fingerprints can ever meet under one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from petstar.operators.components import component_roots
from petstar.session import ensure_checkpoint_dir

HASH_SEED = 42
PIVOTS = 16
# Fingerprints sharing two quarters up to which pairs are compared; above it, neighbours meet.
PAIRED_BUCKET = 64
# Shingles whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of the word shingles; as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        octets = hashes[at : at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id` and `fp` (signed 64-bit fingerprint) of every row of `docs`.

    Words are split at ASCII white space and A-Z are lower-cased. A text of fewer words than a
    shingle has one shingle; a null, empty or blank text has fingerprint zero.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(vote, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _pivots() -> list[int]:
    """Reference fingerprints: unrelated bit patterns, about half of the bits set in each."""
    return np.random.default_rng(HASH_SEED).integers(-(1 << 63), (1 << 63) - 1, PIVOTS, np.int64).tolist()


def _bits_apart(a, b):
    return F.bit_count(a.bitwiseXOR(b))


def close_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (`a`, `b`) that join all distinct fingerprints `fp` within `max_bits` (0 to 2) of each other.

    Every link is true, and fingerprints that are close to each other are always connected,
    directly or through links by way of a third; copies of a link may occur.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    quarter = [F.col("fp").bitwiseAND(0xFFFF << (16 * i) if i < 3 else -(1 << 48)) for i in range(4)]
    keys = [F.struct(F.lit(n).alias("part"), quarter[i].bitwiseOR(quarter[j]).alias("bits")) for n, (i, j) in enumerate(combinations(range(4), 2))]
    entered = fps.select("fp", F.explode(F.array(*keys)).alias("_key")).select("fp", "_key.part", "_key.bits")
    shared = entered.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    entered = entered.join(shared, ["part", "bits"]).checkpoint()

    few = entered.filter(F.col("members") <= PAIRED_BUCKET)
    table = few.select("part", "bits", "fp", *[_bits_apart(F.col("fp"), F.lit(p)).alias(f"d{i}") for i, p in enumerate(_pivots())])
    left, right = table.alias("l"), table.alias("r")
    near_pivots = reduce(lambda x, y: x & y, [F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) <= max_bits for i in range(PIVOTS)])
    same_bucket = (F.col("l.part") == F.col("r.part")) & (F.col("l.bits") == F.col("r.bits")) & (F.col("l.fp") < F.col("r.fp"))
    survivors = left.join(right, same_bucket & near_pivots)
    paired = survivors.filter(_bits_apart(F.col("l.fp"), F.col("r.fp")) <= max_bits).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))

    crowd = entered.filter(F.col("members") > PAIRED_BUCKET).select("fp").distinct()
    flips = F.array(*[F.lit(f) for f in [0, *[1 << i for i in range(63)], -(1 << 63)]])
    meeting = crowd.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("place"))
    # Under one place all are within two bits of each other; within one bit only of the place itself.
    host = F.min("fp") if max_bits == 2 else F.max(F.when(F.col("fp") == F.col("place"), F.col("fp")))
    hosts = meeting.groupBy("place").agg(host.alias("host"), F.count(F.lit(1)).alias("guests")).filter("guests > 1 and host is not null")
    met = meeting.join(hosts, "place").filter("fp <> host").select(F.col("fp").alias("a"), F.col("host").alias("b"))
    return paired.union(met) if max_bits else paired.limit(0)


def duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) whose fingerprints are linked, directly or through others.

    One row per input row: `doc_id`, `fingerprint` (16 lower-case hex digits) and `component_id`,
    the smallest `doc_id` of the group. Texts without words all have fingerprint zero and are
    linked like any other. Rows with a null id are grouped but never name a group; a group of
    such rows alone has a null `component_id`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = component_roots(close_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select(F.col("fp").alias("_fp"), "component_id")
    return marked.join(groups, marked.fp == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` without near-duplicates: exactly one row of each group stays, that with the smallest id.

    All columns are kept. Ids may be missing or repeated: rows without one come last, and of
    different texts with the same id the one with the smaller hash comes first.
    """
    # Other columns may have any name, also one that is used here.
    plain = docs.toDF(*[name if name in ("doc_id", "text") else f"column {i}" for i, name in enumerate(docs.columns)])
    text = F.xxhash64(plain["text"])
    named = plain.select(F.struct(plain["doc_id"].isNull().alias("unnamed"), plain["doc_id"].alias("id"), text.alias("hash")).alias("doc_id"), "text")
    first = duplicate_groups(named, shingle_words, max_bits).select(F.col("component_id.id").alias("_kept_id"), F.col("component_id.hash").alias("_kept_hash")).distinct()
    kept = plain.join(first, plain["doc_id"].eqNullSafe(F.col("_kept_id")) & (text == F.col("_kept_hash")), "left_semi")
    return kept.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).drop("_hash").toDF(*docs.columns)
