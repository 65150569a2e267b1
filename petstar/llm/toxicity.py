"""Toxic documents, told by which of two zstandard dictionaries compresses their words better.

One dictionary holds wording that is particular to documents labelled toxic, the other the usual
wording of the rest. Every word of a text is a window that is compressed with both; a word that
becomes much shorter with the toxic dictionary counts as a hit. How much shorter it has to be,
and how many hits in a text of some length make it toxic, is calibrated on labelled documents
that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents of each class that are learned from. Of a text longer than TRAINING_CHARS, as
# many passages as stated are taken, spread evenly over the text, with as many characters in all.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARS = 20_000
TRAINING_PASSAGES = 40
# One labelled document in so many is kept back for calibration.
CALIBRATION_PART = 3

# Zeros before every word, in the dictionaries and in front of what is compressed: a match then
# begins before the word, and its length is how far the word agrees with some dictionary entry.
LEAD = b"\0" * 8
LEVEL = 19
ORDINARY_WORDS = 1000
TOXIC_PIECES = 2000
# A telling piece is the beginning of a word. It stands in several toxic documents (this many and
# this share of them at least), and many times as often as in ordinary ones.
PIECE_CHARS = range(4, 16)
PIECE_DOCUMENTS = 3
PIECE_SHARE = 0.02
PIECE_RATIO = 12
THRESHOLDS = range(3, 10)
# In a longer word, such as a text without spaces, a telling piece can begin anywhere: a window of
# WINDOW_CHARS is compared at every character, and each PLACE_CHARS characters count as one word.
WORD_CHARS = 128
WINDOW_CHARS = 16
PLACE_CHARS = 8
MEMO_WORDS = 1_000_000

_words = re.compile(r"\w+").findall


def words(text: str | None) -> Counter[str]:
    """Lower-cased words of `text` with their number."""
    return Counter(_words((text or "").lower()))


@dataclass
class Scorer:
    """The two dictionaries and the calibration: hits expected per word in toxic and in ordinary texts."""

    ordinary: bytes
    toxic: bytes
    threshold: int = THRESHOLDS[0]
    toxic_rate: float = 0.5
    ordinary_rate: float = 0.5
    prior: float = 0.0
    _gain: dict[str, int] = field(default_factory=dict)
    _compress: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_gain": {}, "_compress": None}

    def gain(self, word: str) -> int:
        """Bytes by which the toxic dictionary makes `word` shorter than the ordinary one does."""
        known = self._gain.get(word)
        if known is None:
            if self._compress is None:
                self._compress = _compressor(self.ordinary), _compressor(self.toxic)
            if len(self._gain) >= MEMO_WORDS:
                self._gain.clear()
            window = LEAD + f" {word} ".encode()
            ordinary, toxic = self._compress
            known = self._gain[word] = len(ordinary(window)) - len(toxic(window))
        return known

    def hits(self, counted: Counter[str], threshold: int) -> tuple[int, int]:
        """How many words gain `threshold` or more, and how many there are."""
        hits = total = 0
        for word, n in counted.items():
            if len(word) <= WORD_CHARS:
                hits += n * (self.gain(word) >= threshold)
                total += n
            else:
                places = {at // PLACE_CHARS for at in range(len(word)) if self.gain(word[at : at + WINDOW_CHARS]) >= threshold}
                hits += n * len(places)
                total += n * math.ceil(len(word) / PLACE_CHARS)
        return hits, total

    def score(self, counted: Counter[str]) -> float:
        """0 to 1; higher: likelier toxic."""
        return self.judge(*self.hits(counted, self.threshold))

    def judge(self, hits: int, total: int) -> float:
        """Chance that a text of `total` words with `hits` of them is toxic, hits taken to fall independently."""
        odds = self.prior + hits * math.log(self.toxic_rate / self.ordinary_rate) - total * (self.toxic_rate - self.ordinary_rate)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _compressor(content: bytes):
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = {"format": zstandard.FORMAT_ZSTD1_MAGICLESS, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}
    how = zstandard.ZstdCompressionParameters.from_level(LEVEL, **plain)
    held.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=how).compress


def _dictionary(entries: list[str]) -> bytes:
    """Dictionary content, the most important of `entries` last, where it is cheapest to refer to."""
    return b"".join(LEAD + entry.encode() for entry in reversed(entries)) or LEAD


def _telling(toxic: list[Counter[str]], ordinary: list[Counter[str]]) -> list[str]:
    """Beginnings of words that are particular to the toxic documents, those of most documents first."""

    def beginnings(counted: Counter[str]) -> set[str]:
        return {f" {word} "[: n + 1] for word in counted for n in PIECE_CHARS if n < len(word) + 2}

    inside, outside = (Counter(piece for counted in part for piece in beginnings(counted)) for part in (toxic, ordinary))
    least = PIECE_RATIO * (len(toxic) + 1) / (len(ordinary) + 1)
    documents = max(PIECE_DOCUMENTS, PIECE_SHARE * len(toxic))
    telling = {piece: n for piece, n in inside.items() if n >= documents and n + 0.5 > least * (outside[piece] + 0.5)}
    best: Counter[str] = Counter()
    for counted in toxic:
        pieces = set()
        for word in counted:
            found = [f" {word} "[: n + 1] for n in PIECE_CHARS if n < len(word) + 2 and f" {word} "[: n + 1] in telling]
            if found:
                pieces.add(max(found, key=lambda piece: (telling[piece] * (len(piece) - 3), len(piece))))
        best.update(pieces)
    return sorted(best, key=lambda piece: (-best[piece], piece))[:TOXIC_PIECES]


def train(texts: list[tuple[str | None, int]], share: float) -> Scorer:
    """A scorer from texts with their label (1: toxic), given the share of toxic texts to expect.

    Without texts of both kinds, or if nothing tells them apart, every text scores that share.
    """
    seen = list(dict.fromkeys((text or "", int(label)) for text, label in texts))
    rows = {label: [words(text) for text, known in seen if known == label] for label in (0, 1)}
    prior = math.log(share / (1 - share))
    if not rows[0] or not rows[1]:
        return Scorer(LEAD, LEAD, prior=prior)
    kept = {label: part[::CALIBRATION_PART] for label, part in rows.items()}
    learned = {label: [c for i, c in enumerate(part) if i % CALIBRATION_PART] or part for label, part in rows.items()}
    usual = Counter(word for counted in learned[0] for word in counted)
    ordinary = _dictionary([f" {word} " for word in sorted(usual, key=lambda word: (-usual[word], word))[:ORDINARY_WORDS]])
    found = Scorer(ordinary, _dictionary(_telling(learned[1], learned[0])), prior=prior)

    best = math.inf
    for threshold in THRESHOLDS:
        hits = {label: [found.hits(c, threshold) for c in part] for label, part in kept.items()}
        # Each text counts once for the rate, so that no long one decides it.
        toxic_rate, ordinary_rate = ((sum(h / max(n, 1) for h, n in hits[label]) + 0.001) / (len(hits[label]) + 1) for label in (1, 0))
        if toxic_rate <= ordinary_rate:
            continue
        tried = Scorer(ordinary, found.toxic, threshold, toxic_rate, ordinary_rate, prior)
        # Both kinds weigh the same, however few toxic texts there are.
        loss = -sum(sum(math.log(1e-3 + abs(1 - label - tried.judge(*x))) for x in part) / len(part) for label, part in hits.items())
        if loss < best:
            best, chosen = loss, tried
    return chosen if best < math.inf else Scorer(LEAD, LEAD, prior=prior)


def training_texts(docs: DataFrame, labels: DataFrame, label: str) -> list[tuple[str | None, int]]:
    """Texts of a bounded sample of labelled documents of each class, the same in every run."""
    length = F.length("text")
    passage = TRAINING_CHARS // TRAINING_PASSAGES
    spread = F.transform(F.sequence(F.lit(0), F.lit(TRAINING_PASSAGES - 1)), lambda i: F.col("text").substr((i * (length - passage) / (TRAINING_PASSAGES - 1)).cast("int") + 1, F.lit(passage)))
    shown = F.when(length > TRAINING_CHARS, F.array_join(spread, " ")).otherwise(F.col("text")).alias("text")
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    order = F.xxhash64("_id")
    rows = []
    for value in (0, 1):
        drawn = known.filter(F.col("_label") == value).dropDuplicates(["_id"]).orderBy(order, "_id").limit(TRAINING_DOCUMENTS)
        # At most TRAINING_DOCUMENTS ids.
        held = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).dropDuplicates(["_id"])
        rows += [(r["text"], value) for r in held.select("_id", shown).orderBy(order, "_id").collect()]
    return rows


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: likelier toxic) of every row of `docs` (`doc_id`, `text`).

    The scorer learns from the rows of `labels` (`doc_id` and the column `label`, 1 for toxic;
    nulls and labels without a document are ignored) that it is given: at most `TRAINING_DOCUMENTS` of each class, and of a
    long text passages from all over it. Only texts are looked at. One row comes out per
    input row; null and empty texts score low, as texts without hits do.
    """
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic, ordinary = labels.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    scorer = train(training_texts(docs, labels, label), (toxic + 0.5) / (toxic + ordinary + 1))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            found = [scorer.score(words(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(score, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")
