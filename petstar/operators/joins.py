"""Left lookup of surrogate keys by natural key, safe for hot keys and large dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.session import broadcast_limit

# A natural key holding more than this share of the probe rows is treated as hot.
HOT_KEY_SHARE = 0.001
# Tasks over which the probe rows of a hot key, or without a complete key, are spread.
HOT_KEY_PARTS = 64
# Fixed per-row overhead added to the measured key bytes when sizing a broadcast, and what an element of an array counts.
ROW_OVERHEAD_BYTES = 48
ELEMENT_BYTES = 64


def size_bound(df: DataFrame) -> int:
    """Upper estimate of the in-memory bytes of `df`: exact text bytes plus fixed overhead per row."""
    parts = [F.lit(ROW_OVERHEAD_BYTES)]
    for field in df.schema.fields:
        if field.dataType.typeName() == "string":
            parts.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif field.dataType.typeName() == "array":
            parts.append(F.coalesce(F.size(field.name), F.lit(0)) * ELEMENT_BYTES)
        else:
            parts.append(F.lit(16))
    row = df.agg(F.sum(reduce(lambda a, b: a + b, parts)).alias("bytes")).first()
    return int(row["bytes"] or 0)


def _same_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Equality of the key `pairs`, for a join that broadcasts `right`.

    Spark keeps broadcast rows keyed by text or by several columns in blocks of 64 MB, however few
    they are, but those keyed by one number in as much as they need. So the rows are found by the hash
    of their key, and the key itself is compared by order, which Spark doesn't take for a key of the join.
    """
    alike = all(left.schema[a].dataType == right.schema[b].dataType for a, b in pairs)
    if not alike or len(pairs) == 1 and left.schema[pairs[0][0]].dataType.typeName() in ("integer", "long"):
        return reduce(lambda x, y: x & y, [F.col(a) == F.col(b) for a, b in pairs])
    same = [(F.col(a) <= F.col(b)) & (F.col(a) >= F.col(b)) for a, b in pairs]
    return reduce(lambda x, y: x & y, same, F.xxhash64(*[a for a, _ in pairs]) == F.xxhash64(*[b for _, b in pairs]))


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    pairs: list[tuple[str, str]],
    keep: list[str],
    limit: int | None = None,
    lookup_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """`probe LEFT JOIN lookup ON probe.a = lookup.b AND ...`, adding the `keep` columns of `lookup`.

    Plain equality: a null in any probe key never matches. A probe row matching k lookup rows
    appears k times. The lookup side is broadcast only when its measured size is under the
    budget. Otherwise both sides are shuffled by key and a salt: the probe rows of a hot key
    (more than 0.1% of the rows) are dealt over `HOT_KEY_PARTS` salts and meet a copy of their
    lookup rows in each, and rows with a null key are dealt out the same way.
    `lookup_bytes`, when the caller measured it already (`size_bound` of the lookup's key and
    kept columns), saves measuring again. Hot keys are counted in `keys_from`, by default the
    probe; where joins follow one another, the table that they all start from keeps the plan small.
    """
    spark = probe.sparkSession
    limit = broadcast_limit(spark) if limit is None else limit
    lookup_cols = [b for _, b in pairs] + [c for c in keep if c not in {b for _, b in pairs}]
    narrow = lookup.select(*lookup_cols)
    renamed = narrow.select(*[F.col(c).alias(f"_lk_{c}") for c in lookup_cols])
    cond = reduce(lambda x, y: x & y, [F.col(a) == F.col(f"_lk_{b}") for a, b in pairs])
    out_cols = probe.columns + [F.col(f"_lk_{c}").alias(c) for c in keep]

    measured = size_bound(narrow) if lookup_bytes is None else lookup_bytes
    if measured <= limit:
        found = _same_keys(probe, renamed, [(a, f"_lk_{b}") for a, b in pairs])
        return probe.join(F.broadcast(renamed), found, "left").select(*out_cols)

    probe_keys = [a for a, _ in pairs]
    keys = (probe if keys_from is None else keys_from).select(*probe_keys).dropna()
    threshold = max(int(keys.count() * HOT_KEY_SHARE), 1)
    # At most 1 / HOT_KEY_SHARE keys are hot, so `hot` can be broadcast whatever the data size.
    counted = keys.groupBy(*probe_keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > threshold)
    hot = F.broadcast(counted.select(*[F.col(a).alias(f"_hot_{a}") for a in probe_keys], F.lit(True).alias("_hot")))

    probe_hot = _same_keys(probe, hot, [(a, f"_hot_{a}") for a in probe_keys])
    incomplete = reduce(lambda x, y: x | y, [F.col(a).isNull() for a in probe_keys])
    # The salt comes from the row itself, so a task that runs again deals its rows out alike.
    dealt = F.pmod(F.xxhash64(*probe.columns), F.lit(HOT_KEY_PARTS)).cast("int")
    salted = probe.join(hot, probe_hot, "left").select(
        *probe.columns, F.when(F.col("_hot") | incomplete, dealt).otherwise(0).alias("_salt")
    )
    lookup_hot = _same_keys(renamed, hot, [(f"_lk_{b}", f"_hot_{a}") for a, b in pairs])
    last = F.when(F.col("_hot"), HOT_KEY_PARTS - 1).otherwise(0)
    copied = renamed.join(hot, lookup_hot, "left").select(
        *renamed.columns, F.explode(F.sequence(F.lit(0), last)).alias("_lk_salt")
    )
    return salted.join(copied, cond & (F.col("_salt") == F.col("_lk_salt")), "left").select(*out_cols)
