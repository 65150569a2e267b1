"""Positional inverted index over a corpus, and the search for benchmark passages in it.

The corpus is indexed in segments of some hundred thousand words. A segment numbers its words through
all its documents and stores, for every term, the sorted list of its places. A passage is looked
up in every segment by its windows of some consecutive words: the places of a window's terms,
each shifted back by the term's offset, must agree. The intersection starts from the term that is
rarest in the segment, so few candidates are left when the long lists are reached. With some
slack the shifted places need only be close, which finds passages with a few words added,
dropped or moved.

No term's list is ever brought together for the whole corpus, so the commonest words weigh on no
single task, and the index can be searched again for other passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.license_scan import words as split_words
from petstar.operators.joins import size_bound
from petstar.session import broadcast_limit, ensure_checkpoint_dir

# Text bytes after which a segment is closed. A longer document is a segment of its own.
SEGMENT_BYTES = 4 * 1024 * 1024
# Segments in a row group of the index. A segment is a row of several megabytes and Spark reads a row group at a time, which
# would otherwise hold a hundred of them.
SEGMENTS_TOGETHER = 4
# Unused places before every document; more than twice the slack, so that no match spans two.
GAP = 64
# Text bytes of passages that are searched in one pass over the index; more take several passes.
BLOCK_BYTES = 16 * 1024 * 1024
# Windows and candidate places that are handled at a time.
WINDOWS_AT_ONCE = 1 << 16
CANDIDATES_AT_ONCE = 1 << 21

_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_PLACE = (1 << 32) - 1
_NONE, _ABSENT = -1, -2


def words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words of `texts` in order, and the number of words of each text.

    Words are runs of ASCII letters, digits and any characters beyond ASCII; A-Z are lower-cased.
    """
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    # Texts may be a slice of many more, of which only their own bytes are copied.
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    own = data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes() if data else b""
    spaced = own.lower().translate(_SEPARATORS)
    clean = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(spaced)])
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(clean))
    sizes = np.where(pc.equal(pc.binary_length(pc.ascii_trim_whitespace(clean)), 0), 0, pc.list_value_length(split)).astype(np.int64)
    found = split.flatten()
    return found.filter(pc.greater(pc.binary_length(found), 0)), sizes


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from `starts[i]` on, `sizes[i]` of them, for every i."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _begins(sizes: np.ndarray, gap: int) -> np.ndarray:
    """First place of every text when `gap` places are left free before each."""
    return np.cumsum(sizes + gap) - sizes


def _segment(found: pa.StringArray, sizes: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """One index row from the words of some documents."""
    coded = found.dictionary_encode()
    terms = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    places = np.sort(terms << 32 | _ragged(_begins(sizes, GAP), sizes)) & _PLACE
    # Steps between places are small numbers, which compress well.
    steps = np.diff(places.astype("<u4"), prepend=np.uint32(0)).astype("<u4")
    counts = np.bincount(terms, minlength=len(coded.dictionary)).astype(np.int32)
    documents = pa.StructArray.from_arrays([ids, pa.array(sizes)], ["doc_id", "n_words"])

    def one(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    columns = [pa.array([uuid.uuid4().hex]), one(documents), one(coded.dictionary), one(pa.array(counts)), pa.array([steps.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["segment", "documents", "terms", "counts", "steps"])


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index every whole text of `docs` (`doc_id` of any type, `text`) into the new `folder`; returns the index.

    One row per segment: `segment`, `documents` (id and word count, in order), `terms`, `counts`
    (places of each term) and `steps` (the terms' lists of places one after another, as packed
    differences). Repeated rows and null ids are documents like any other; a null text has no
    words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(size + GAP) // SEGMENT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    held = batch.slice(a, b - a)
                    yield _segment(*words(held.column("text")), held.column("doc_id"))

    kept = docs.select("doc_id", "text")
    documents = f"array<struct<doc_id:{kept.schema['doc_id'].dataType.simpleString()},n_words:bigint>>"
    schema = f"segment string, documents {documents}, terms array<string>, counts array<int>, steps binary"
    kept.mapInArrow(index, schema).write.options(**{"compression": "zstd", "parquet.block.row.count.limit": SEGMENTS_TOGETHER}).parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class _Windows:
    """Passages cut into windows of `width` consecutive words; a shorter passage is one window."""

    width: int
    terms: pa.StringArray
    places: np.ndarray  # the term at every place of the passages, _NONE between them
    starts: np.ndarray  # first place of every window
    passage: np.ndarray  # number of the passage of every window


def _windows(texts: pa.Array, width: int) -> _Windows:
    found, sizes = words(texts)
    coded = found.dictionary_encode()
    begins = _begins(sizes, width)
    places = np.full(int((sizes + width).sum()) + width, _NONE, np.int32)
    places[_ragged(begins, sizes)] = coded.indices.to_numpy(zero_copy_only=False)
    held = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    return _Windows(width, coded.dictionary, places, _ragged(begins, held), np.repeat(np.arange(len(sizes)), held))


def _intersect(keys: np.ndarray, first_key: np.ndarray, counts: np.ndarray, terms: np.ndarray, slack: int):
    """Occurrences of windows (rows of `terms`) as window number, first and last place.

    `keys` holds term and place of every word of the segment in order; a term's list begins at
    `first_key` and has `counts` entries.
    """
    order = np.argsort(np.where(terms < 0, _PLACE, counts[terms]), axis=1, kind="stable")
    rarest = terms[np.arange(len(terms)), order[:, 0]]
    window = np.repeat(np.arange(len(terms)), counts[rarest])
    first = last = keys[_ragged(first_key[rarest], counts[rarest])] & _PLACE
    begin = first - order[window, 0]
    for rank in range(1, terms.shape[1]):
        offset = order[window, rank]
        term = terms[window, offset].astype(np.int64)
        wanted = (term << 32) + begin + offset
        after = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        there, before = keys[after], keys[np.maximum(after - 1, 0)]
        there = np.where(np.abs(there - wanted) <= np.abs(before - wanted), there, before)
        place = np.where(term < 0, first, there & _PLACE)
        fits = (term < 0) | (np.abs(there - wanted) <= slack)
        window, begin, place = window[fits], begin[fits], place[fits]
        first, last = np.minimum(first[fits], place), np.maximum(last[fits], place)
    return window, first, last


def _search(row: dict[str, pa.Scalar], passages: _Windows, slack: int) -> tuple[np.ndarray, ...]:
    """Document number, passage number, start and stop of the runs of words covered by a passage's windows."""
    counts = row["counts"].values.to_numpy(zero_copy_only=False).astype(np.int64)
    places = np.cumsum(np.frombuffer(row["steps"].as_buffer(), "<u4"), dtype=np.uint32)
    keys = np.repeat(np.arange(len(counts)), counts) << 32 | places
    first_key = np.cumsum(counts) - counts
    known = pc.index_in(passages.terms, value_set=row["terms"].values).fill_null(_ABSENT)
    number = np.append(known.to_numpy(zero_copy_only=False), _NONE)
    found = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(passages.starts), WINDOWS_AT_ONCE):
        starts = passages.starts[at : at + WINDOWS_AT_ONCE]
        terms = number[passages.places[starts[:, None] + np.arange(passages.width)]]
        whole = np.flatnonzero((terms != _ABSENT).all(axis=1))
        terms = terms[whole]
        fewest = np.where(terms < 0, _PLACE, counts[terms]).min(axis=1, initial=_PLACE)
        cuts = np.flatnonzero(np.diff(np.cumsum(fewest) // CANDIDATES_AT_ONCE)) + 1
        for part in np.split(np.arange(len(whole)), cuts):
            if len(part):
                window, first, last = _intersect(keys, first_key, counts, terms[part], slack)
                found.append((passages.passage[at + whole[part[window]]], first, last))
    passage, first, last = map(np.concatenate, zip(*found))

    sizes = row["documents"].values.field("n_words").to_numpy(zero_copy_only=False)
    begins = _begins(sizes, GAP)
    document = np.searchsorted(begins, first, "right") - 1
    inside = last < begins[document] + sizes[document]
    passage, first, last, document = passage[inside], first[inside], last[inside], document[inside]
    # Overlapping occurrences of a passage make one run. Groups are set apart by their high bits.
    order = np.lexsort((first, document, passage))
    passage, first, last, document = passage[order], first[order], last[order], document[order]
    group = np.cumsum(np.diff(passage, prepend=-1).astype(bool) | np.diff(document, prepend=-1).astype(bool)) << 33
    reach = np.maximum.accumulate(group + last)
    opens = np.flatnonzero(group + first > np.append(-1, reach)[:-1])
    closes = np.append(opens[1:], len(first)) - 1 if len(opens) else opens
    document = document[opens]
    return document, passage[opens], first[opens] - begins[document], (reach[closes] & _PLACE) + 1 - begins[document]


def find_passages(index: DataFrame, passages: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Runs of words in the indexed corpus that are covered by occurrences of windows of `passages` (`item_id`, `text`).

    A window is `window` consecutive words of a passage; a passage of fewer words is one window,
    and one without words is never found. With `slack` 0 a window occurs where its words stand
    consecutively. Otherwise every word may be up to `slack` places away from where the window's
    rarest word expects it. Returns `segment`, `document` (number within the segment), `item_id`,
    `start` and `stop` (words of the document, the end exclusive). Repeated passages count once.
    """
    if not 0 <= 2 * slack < GAP:
        raise ValueError(f"slack is 0 to {(GAP - 1) // 2}")
    passages = passages.select("item_id", "text").distinct()
    id_type = passages.schema["item_id"].dataType.simpleString()
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        held = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = pa.concat_arrays(held["item_id"].chunks) if held.num_rows else pa.array([], held.schema.field("item_id").type)
        texts = pa.concat_arrays(held["text"].chunks) if held.num_rows else pa.array([], pa.string())
        runs = index.mapInArrow(_searcher(ids, _windows(texts, window), slack), f"segment string, document int, item_id {id_type}, start bigint, stop bigint")
        found = runs if found is None else found.union(runs)
    return found


def _searcher(ids: pa.Array, passages: _Windows, slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if not len(row["terms"].values) or not len(passages.terms):
                    continue
                document, passage, start, stop = _search(row, passages, slack)
                segment = pa.array([row["segment"].as_py()] * len(document), pa.string())
                columns = [segment, pa.array(document, pa.int32()), ids.take(pa.array(passage)), pa.array(start), pa.array(stop)]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "document", "item_id", "start", "stop"])

    return search


def contamination(docs: DataFrame, passages: DataFrame, folder: str, window: int = 10, slack: int = 0) -> DataFrame:
    """How much of every row of `docs` (`doc_id`, `text`) is taken from `passages` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words inside occurrences of passage windows) and `items`
    (sorted ids, as text, of the passages found), one row per input row. Passages without an id
    mark words but are not listed. The index is written to the new `folder` and stays there.
    """
    index = build_index(docs, folder)
    found = find_passages(index, passages, window, slack)
    earlier = Window.partitionBy("segment", "document").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    hits = found.withColumn("new", new).groupBy("segment", "document").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    documents = index.select("segment", F.posexplode("documents").alias("document", "held"))
    return documents.join(hits, ["segment", "document"], "left").select(
        "held.doc_id",
        "held.n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame, folder: str, window: int = 10, least_words: int = 5) -> DataFrame:
    """`docs` without the rows whose text holds a window of `passages`, all columns kept.

    Rows are judged by their text alone, so null and repeated ids do no harm. Passages of fewer than
    `least_words` words are left aside: a word or two would be found nearly everywhere.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_key = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    telling = passages.filter(F.size(split_words(F.col("text"))) >= least_words)
    found = contamination(docs.select(text_key.alias("doc_id"), "text"), telling, folder, window)
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("_hit_text")).distinct().checkpoint()
    if size_bound(hit) <= broadcast_limit(docs.sparkSession):  # no text has to be shuffled then
        hit = F.broadcast(hit)
    return docs.join(hit, text_key == F.col("_hit_text"), "left_anti")
