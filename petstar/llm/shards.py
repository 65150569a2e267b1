"""Even shards of a corpus that keep linked documents together, by balanced label propagation.

Every document carries a shard as its label, at first a random one. In each round the documents
of a group that is still spread out look at where their neighbours are and ask to move to the
shard that holds most of them. A shard admits as many as its quota has room for; who is admitted
stays, the rest ask again in the next round, for a shard that is not full. Documents without links
take the places that are left, so the shards hold the same number of documents to within one.

Documents of a group that have the same label and the same last digits of a hash move as one
cell. The rounds therefore work on a small table of cells, and a group that makes up a third of
the corpus is a few hundred rows there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.session import ensure_checkpoint_dir

# Cells that a group is divided into at most; a multiple of any usual number of shards.
CELLS = 256
# Parts into which the applicants for a shard are divided; each is admitted whole or not at all.
PARTS = 256
# A group that would fill more than this share of a shard applies cell by cell, others as a whole.
LARGE_SHARE = 1 / 16


def quotas(documents: int, shards: int) -> list[int]:
    """Documents that each shard is to hold."""
    return [documents // shards + (shard < documents % shards) for shard in range(shards)]


def _homes(cells: DataFrame, accepting: list[int]) -> DataFrame:
    """Per `link`: its documents that have not settled, and the `accepting` shards in the order in which they suit it.

    Shards where part of the group has already settled come first, then those that hold most of it.
    """
    held = cells.groupBy("link", "shard").agg(F.sum("n").alias("n"), F.max("settled").alias("settled"), F.sum(F.when(~F.col("settled"), F.col("n"))).alias("open"))
    every = F.array(*map(F.lit, accepting)).cast("array<int>")
    near = F.array_sort(F.collect_list(F.struct(~F.col("settled"), -F.col("n"), F.xxhash64("link", "shard"), "shard")))
    spread = F.array_sort(F.transform(every, lambda s: F.struct(F.xxhash64("link", s), s.alias("shard"))))
    groups = held.groupBy("link").agg(F.sum("open").alias("members"), near.getField("shard").alias("near"))
    return groups.select(F.col("link").alias("_link"), "members", F.array_intersect(F.concat("near", spread.getField("shard")), every).alias("homes"))


def _admit(asked: list[tuple[int, int, int]], room: list[int]) -> tuple[list[int], set[int]]:
    """Numbers of the parts that fit, and the shards that had to turn some away; `room` shrinks by what is admitted.

    Large parts go first: small groups find a place elsewhere more easily.
    """
    admitted, full = [], set()
    for shard, part, n in sorted(asked, key=lambda one: (-one[2], one)):
        if n <= room[shard]:
            room[shard] -= n
            admitted.append(shard * PARTS + part)
        else:
            full.add(shard)
    return admitted, full


def settle(cells: DataFrame, room: list[int]) -> DataFrame:
    """Move `cells` (`link`, `cell`, `shard`, `n`) together; returns `link`, `cell` and `shard` of those that found a place.

    `room` says how many documents each shard may take and is reduced by those that settle. The
    rounds end when every group has a place, or no shard has room for any part that still asks.
    """
    largest, accepting = max(room), [shard for shard, free in enumerate(room) if free]
    cells = cells.withColumn("settled", F.lit(False))
    moved = False
    while accepting:
        # Documents that would fill more than a shard are dealt to as many shards as they need.
        needed = F.least(F.size("homes"), F.ceil(F.col("members") / largest).cast("int"))
        home = F.get("homes", F.pmod("cell", needed))
        part = F.when(F.col("members") > LARGE_SHARE * largest, F.xxhash64("link", "cell")).otherwise(F.xxhash64("link"))
        joined = cells.join(_homes(cells, accepting), F.col("link") == F.col("_link"))
        asking = joined.select("link", "cell", "shard", "n", "settled", home.alias("home"), F.pmod(part, F.lit(PARTS)).cast("int").alias("part")).checkpoint()
        # At most one row for each shard and part.
        asked = [tuple(r) for r in asking.filter("not settled").groupBy("home", "part").agg(F.sum("n")).collect()]
        admitted, full = _admit(asked, room)
        moved = moved or bool(admitted)
        accepting = [shard for shard in accepting if shard not in full]
        if not accepting and moved:  # smaller parts may still fit where larger ones were turned away
            accepting, moved = [shard for shard, free in enumerate(room) if free], False
        moves = ~F.col("settled") & (F.col("home") * PARTS + F.col("part")).isin(admitted)
        cells = asking.select("link", "cell", F.when(moves, F.col("home")).otherwise(F.col("shard")).alias("shard"), "n", (F.col("settled") | moves).alias("settled"))
        if not full:
            break
    return cells.filter("settled").select("link", "cell", "shard")


def balanced_shards(docs: DataFrame, link: Column, shards: int = 16) -> DataFrame:
    """The rows of `docs` with `shard` (from 0) and `slot` (their place in it, from 0 without gaps).

    Rows with an equal value of `link` are linked; a null links nothing. The numbers of rows in
    any two shards differ by one at most. Which rows share a shard depends on their content
    alone; the slots also depend on how the table is stored. Repeated rows and null ids are
    rows like any other. `docs` is written out once, so select the columns that are needed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [F.col(name) for name in docs.columns]
    cell = F.pmod(F.xxhash64(F.struct(*columns)), F.lit(CELLS)).cast("int")
    rows = docs.select(F.struct(*columns).alias("_row"), link.alias("_link"), cell.alias("_cell")).checkpoint()
    counted = rows.groupBy("_link", "_cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = counted.filter("_link is not null").select(F.col("_link").alias("link"), F.col("_cell").alias("cell"), (F.col("_cell") % shards).alias("shard"), "n")
    linked = sizes.groupBy(F.col("link").alias("_l")).agg(F.sum("n").alias("_n")).filter("_n > 1").select("_l")
    room = quotas(rows.count(), shards)
    wanted = list(room)
    settled = settle(sizes.join(linked, F.col("link") == F.col("_l"), "left_semi").checkpoint(), room)

    # Rows are numbered per stored partition and shard; a row without a place has shard -1.
    placed = rows.join(settled, (F.col("_link") == F.col("link")) & (F.col("_cell") == F.col("cell")), "left")
    tagged = placed.select("_row", F.coalesce("shard", F.lit(-1)).alias("_at"), F.monotonically_increasing_id().alias("_tag")).checkpoint()
    store = F.shiftright("_tag", 33)
    counts = tagged.groupBy(store.alias("_s"), F.col("_at").alias("_a")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_a").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_s", "_a", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy("_store", "_at").orderBy("_tag")) - 1
    numbered = tagged.withColumn("_store", store).withColumn("_here", here).join(F.broadcast(before), (F.col("_store") == F.col("_s")) & (F.col("_at") == F.col("_a")))
    number = F.col("_before") + F.col("_here")
    # The places that are left, shard by shard, are filled in the order of the numbers.
    shard, slot, first = F.col("_at"), number, 0
    for at, free in enumerate(room):
        mine = (F.col("_at") < 0) & (number >= first) & (number < first + free)
        shard = F.when(mine, F.lit(at)).otherwise(shard)
        slot = F.when(mine, number - first + wanted[at] - free).otherwise(slot)
        first += free
    return numbered.select("_row.*", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
