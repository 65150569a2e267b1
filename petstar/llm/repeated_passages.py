"""Removal of passages that stand more than once in a corpus.

A window of words is repeated if its word sequence starts anywhere else, in another document or the
same one, and every word inside a repeated window goes. Suffix automata find the windows:

1. Every window is filed under its anchor, the word group in it with the smallest hash. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a text falls into few
   segments. Anchors that stand only once in the corpus are dropped; most do.
2. The segments of an anchor form a reference shard. Equal segments count once, with their number.
   A suffix automaton of the shard holds how often each word sequence occurs in it, and its segments
   are streamed through for the longest match at each word. Where the match is as long as a window
   and occurs more than once, the window is repeated.
3. An anchor with very many different segments, such as the last words of a passage that
   thousands of texts go on from differently, would make a shard without a bound. Its windows are
   counted one by one instead.

The windows of the whole corpus are judged before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from petstar.llm.byte_bpe import text_parts
from petstar.operators.joins import lookup_join
from petstar.session import ensure_checkpoint_dir

# An anchor has a third of a window's words.
ANCHOR_SHARE = 3
# Different segments up to which an anchor gets an automaton.
SHARD_SEGMENTS = 256
# Odd multipliers of the rolling hashes of anchors and of segments.
ANCHOR_BASE, SEGMENT_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


class RollingHash:
    """Hashes of any stretch of a word sequence, from running sums; whole numbers wrap at 64 bits."""

    def __init__(self, words: np.ndarray, base: int):
        power = np.cumprod(np.full(len(words), base, np.uint64))
        self.back = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(words * power))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stops] - self.sums[starts]) * self.back[starts]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(ANCHOR_BASE)


def segments(words: np.ndarray, doc_ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first word and number of words of every segment of texts that stand one behind the other.

    `words` are the hashes of all words, `doc_ends` says for each word where its text ends.
    """
    gram = max(window // ANCHOR_SHARE, 1)
    starts = np.arange(max(len(words) - window + 1, 0))
    whole = doc_ends[: len(starts)] - starts >= window
    if not whole.any():
        return (np.zeros(0, np.int64),) * 4
    grams = np.arange(len(words) - gram + 1)
    least = RollingHash(words, ANCHOR_BASE).of(grams, grams + gram)
    place = grams
    width, left = 1, window - gram + 1
    while width < left:  # the smallest of `width` neighbours and where it stands first, then of up to twice as many
        step = min(width, left - width)
        later = least[step:] < least[:-step]
        least, place = (np.where(later, x[step:], x[:-step]) for x in (least, place))
        width += step

    # Windows that cross into the next text are no windows, and end a segment.
    fresh = np.append(True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(starts))) + window - 1
    first, size = first[whole[first]], size[whole[first]]
    content = RollingHash(words, SEGMENT_BASE).of(first, first + size)
    return least[first].view(np.int64), content.view(np.int64), first, size


class SuffixAutomaton:
    """All word sequences of the texts added, and how often each occurs."""

    def __init__(self):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, follow: dict[str, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: str, to: int) -> int:
        """The state for the sequences that end in `word` after those of `at`, parted from longer ones if need be."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[str], times: int) -> None:
        """Add a text that occurs `times` times."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new = self._state({}, 0, self.length[last] + 1)
                at = last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word, self.next[at][word])
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Pass the counts on to the shorter sequences; no text may be added after."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[str], window: int) -> list[tuple[int, int]]:
        """Spans of `words`, a text added before, that windows occurring more than once cover."""
        spans: list[tuple[int, int]] = []
        state = 0
        for end, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if end >= window and self.count[state] > 1:
                if spans and spans[-1][1] >= end - window:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - window, end))
        return spans


def _search_shards(window: int):
    """A task's work on segments sorted by anchor: one automaton after the other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "copies", "words"))) for batch in batches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for anchor, shard in groupby(rows(batches), key=lambda row: row[0]):
            texts = {segment: (words.split(" "), copies) for _, segment, copies, words in shard}
            automaton = SuffixAutomaton()
            for words, copies in texts.values():
                automaton.add(words, copies)
            automaton.finish()
            found += [(anchor, segment, *span) for segment, (words, _) in texts.items() for span in automaton.repeated(words, window)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["anchor", "segment", "first", "stop"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["anchor", "segment", "first", "stop"])

    return search


def _list_segments(window: int):
    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_parts(batch)):
            split = [text.split() if text else [] for text in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([*map(len, split)])
            ends = np.cumsum(sizes)
            words = np.fromiter(map(xxh64_intdigest, chain.from_iterable(split)), np.uint64, int(ends[-1]))
            anchor, segment, first, size = segments(words, np.repeat(ends, sizes), window)
            doc = np.searchsorted(ends, first, "right")
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor, "segment": segment, "key": part.column("key").take(pa.array(doc)), "start": (first - (ends - sizes)[doc]).astype(np.int32), "size": size.astype(np.int32),
            })

    return list_segments


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the segments listed for each text; of equal texts in a task, the first is enough."""
    seen: set[bytes] = set()
    for part in (part for batch in batches for part in text_parts(batch)):
        rows = []
        for key, text, wanted in zip(*(part.column(c).to_pylist() for c in ("key", "text", "wanted"))):
            if key not in seen:
                seen.add(key)
                words = text.encode().split()
                rows += [(w["anchor"], w["segment"], w["copies"], w["crowded"], b" ".join(words[w["start"] : w["start"] + w["size"]]).decode()) for w in wanted]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["anchor", "segment", "copies", "crowded", "words"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in text_parts(batch)):
        rows = []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            words = (text or "").encode().split()
            kept, at = [], 0
            for first, stop in sorted(tuple(map(int, span.split("-"))) for span in spans.split(",")) if spans else []:
                kept += words[at : max(first, at)]
                at = max(at, stop)
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        counts = [*map(pa.array, zip(*rows))]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept` (the words that stay, joined by single spaces) of every row of `docs`.

    `docs` has `doc_id` and `text`; other columns are ignored. Words are split at ASCII white space
    and compared as written. All copies of a repeated window go, the first one too, so a repeated
    row of at least `window` words loses its whole text. A null text has no words; ids may be
    missing or repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("key"))
    pair = [("anchor", "anchor"), ("segment", "segment")]

    listed = keyed.select("key", "text").mapInArrow(_list_segments(window), "anchor bigint, segment bigint, key binary, start int, size int").checkpoint()
    shared = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").checkpoint()
    listed = lookup_join(listed, shared, pair[:1], ["uses"], lookup_bytes=32 * shared.count()).filter("uses is not null").drop("uses").checkpoint()

    distinct = listed.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "size")).alias("at")).checkpoint()
    crowds = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowded")).filter(F.col("crowded") > SHARD_SEGMENTS)
    marked = lookup_join(distinct, crowds, pair[:1], ["crowded"])
    wanted = F.struct("anchor", "segment", "copies", F.col("crowded").isNotNull().alias("crowded"), "at.start", "at.size")
    by_text = marked.groupBy("at.key").agg(F.collect_list(wanted).alias("wanted")).checkpoint()
    # Nothing is broadcast here: the list of segments grows with the corpus.
    texts = lookup_join(keyed.select("key", "text"), by_text, [("key", "key")], ["wanted"], limit=-1).filter("wanted is not null")
    cut = texts.mapInArrow(_cut_segments, "anchor bigint, segment bigint, copies bigint, crowded boolean, words string").checkpoint()

    shards = cut.filter("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    found = shards.mapInArrow(_search_shards(window), "anchor bigint, segment bigint, first bigint, stop bigint")

    crowded = cut.filter("crowded").dropDuplicates(["anchor", "segment"]).withColumn("words", F.split("words", " "))
    windows = crowded.select("anchor", "segment", "copies", "words", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("first"))
    windows = windows.select("anchor", "segment", "copies", "first", F.md5(F.array_join(F.slice("words", F.col("first") + 1, window), " ")).alias("content")).checkpoint()
    again = windows.groupBy("content").agg(F.sum("copies").alias("uses")).filter("uses > 1")
    single = lookup_join(windows, again, [("content", "content")], ["uses"]).filter("uses is not null")
    found = found.union(single.select("anchor", "segment", F.col("first").cast("bigint"), (F.col("first") + window).cast("bigint"))).checkpoint()

    spans = lookup_join(listed, found, pair, ["first", "stop"]).filter("first is not null")
    spans = spans.select("key", F.concat_ws("-", F.col("start") + F.col("first"), F.col("start") + F.col("stop")).alias("span")).distinct()
    spans = spans.groupBy("key").agg(F.concat_ws(",", F.collect_list("span")).alias("spans")).checkpoint()
    judged = lookup_join(keyed, spans, [("key", "key")], ["spans"])
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return judged.select("doc_id", "text", "spans").mapInArrow(_remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string")
