"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Written as a sparse matrix with a row for each token
and a column for each byte, the cuts of one tokenizer times the transposed cuts of the other link
every two tokens that share bytes. The places where both tokenizers end a token cut the text into
groups, and the product of the two token-by-group matrices links all tokens of a group.

How usual a link is shows in the number of documents that hold the same two token ids linked. These
counts are added up over the whole corpus first. The number of linked id pairs is bounded by the
vocabularies, not by the corpus, and usually small enough to send the counts to every worker; a
larger table is joined instead. Texts are encoded once and their ids kept as a table, so both passes
over them are plain array work.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from petstar.llm.byte_bpe import SPLIT_PATTERN, read_ranks, text_parts
from petstar.operators.joins import lookup_join

BYTE_TOKENIZER, BYTE_RANKS, PIECE_TOKENIZER = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

# Up to this many linked id pairs, their counts are sent to the workers: 17 bytes each.
SENT_PAIRS = 8_000_000
# Pairs that a task holds before it adds equal ones up.
HELD_PAIRS = 2_000_000
# Bytes of packed token ids whose matrices are held at a time.
PART_BYTES = 512 * 1024


@dataclass
class Csr:
    """A sparse matrix of ones by rows: `columns[starts[i]:starts[i + 1]]` are the places set in row i."""

    starts: np.ndarray
    columns: np.ndarray

    def row_products(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product with `other`, row by row: row, column and value of every entry that is not zero.

        Each row of the result adds up the rows of `other` that the row's own columns name.
        """
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        ahead = other.starts[self.columns] - (np.cumsum(sizes) - sizes)
        columns = other.columns[np.repeat(ahead, sizes) + np.arange(len(rows))]
        if ((rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])).any():  # equal entries don't follow one another yet
            order = np.lexsort((columns, rows))
            rows, columns = rows[order], columns[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))[: len(rows)])
        return rows[first], columns[first], np.diff(np.append(first, len(rows)))

    def product_row_sizes(self, other: Csr) -> np.ndarray:
        """Entries in each row of the product, where no two rows of `other` share a column."""
        return np.diff(_starts(np.diff(other.starts)[self.columns])[self.starts])


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of the stretches of these sizes starts, and where the last one ends."""
    return np.append(0, np.cumsum(sizes)).astype(np.int64)


def _common(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of `places` are among `others`; both end at the same place."""
    there = np.zeros(others[-1] + 1 if len(others) else 0, bool)
    there[others] = True
    return there[places]


class Encoders:
    """A byte-level BPE and a sentencepiece model that puts a space in front, from the files of a folder."""

    def __init__(self, json: str, ranks: dict[bytes, int], model: bytes):
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.patient = Tokenizer.from_str(json)
        self.patient.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.a_tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        ids = range(self.pieces.vocab_size())
        names = [self.pieces.id_to_piece(i) for i in ids]
        self.b_tokens = [bytes([int(names[i][3:5], 16)]) if self.pieces.is_byte(i) else names[i].replace("▁", " ").encode() for i in ids]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids of both tokenizers as 16-bit numbers; none if the piece tokenizer doesn't give the text back. The other always does."""
        if not text:
            return b"", b""
        spaced = " " + text
        pieces = self.pieces.encode(text)
        if b"".join(map(self.b_tokens.__getitem__, pieces)) != spaced.encode():
            return b"", b""
        try:
            ids = self.fast.encode_to_numpy(spaced, disallowed_special=())
        except ValueError:  # its split pattern gives up on a million blanks in a row; the other library has the same vocabulary
            ids = np.array(self.patient.encode(spaced, add_special_tokens=False).ids)
        return ids.astype("<u2").tobytes(), np.array(pieces, "<u2").tobytes()


_ENCODERS: dict[str, Encoders] = {}


def _encoders(key: str, files: tuple) -> Encoders:
    """One pair of encoders per Python worker, kept from task to task."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoders(*files)
    return _ENCODERS[key]


class AlignedPart:
    """Some documents, aligned: their tokens stand one behind the other, so one product serves all of them.

    A pair of linked ids is one number: the first id times the size of the second vocabulary, plus the second id.
    """

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.doc_id = batch.column("doc_id")
        (self.a, self.a_at), (self.b, self.b_at) = (self._ids(batch.column(name)) for name in ("a", "b"))
        self.a_ends, self.b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        size = int(self.a_ends[-1]) if len(self.a) else 0
        by_byte = Csr(_starts(a_sizes[self.a]), np.arange(size))
        byte_by_token = Csr(np.arange(size + 1), np.repeat(np.arange(len(self.b)), b_sizes[self.b]))
        self.link_a, link_b, _ = by_byte.row_products(byte_by_token)
        self.pairs = self.a[self.link_a] * len(b_sizes) + self.b[link_b]
        self.link_at = np.searchsorted(self.link_a, self.a_at)
        self.n_pairs = len(a_sizes) * len(b_sizes)

    @staticmethod
    def _ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values = packed.to_pylist()
        return np.frombuffer(b"".join(values), "<u2").astype(np.int64), _starts(np.array([len(v) // 2 for v in values], np.int64))

    def per_document(self, link_values: np.ndarray) -> pa.Array:
        """Values of all links, summed for each document."""
        return pa.array(np.diff(_starts(link_values)[self.link_at]))

    def document_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and how often it is linked there, for every distinct pair of a document."""
        docs = np.repeat(np.arange(len(self.doc_id)), np.diff(self.link_at))
        found, often = np.unique(docs * self.n_pairs + self.pairs, return_counts=True)
        return *np.divmod(found, self.n_pairs), often

    def figures(self, written: np.ndarray) -> dict[str, pa.Array]:
        """Counts of every document and the digest of its groups; `written` has the text of each id of either tokenizer."""
        a_last, b_last = _common(self.a_ends, self.b_ends), _common(self.b_ends, self.a_ends)
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        by_group = Csr(np.arange(len(self.a) + 1), a_group)
        group_by_token = Csr(_starts(np.bincount(b_group, minlength=a_last.sum())), np.arange(len(self.b)))
        # Only counted: a long group without a common end would have very many links.
        group_links = _starts(by_group.product_row_sizes(group_by_token))[self.a_at]

        # Ids in the order of groups, each followed by the mark that stands behind it.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marks = np.concatenate([np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))]).astype(np.uint8)
        ids = np.concatenate([self.a, self.b])[order]
        letters = np.column_stack([written[ids], marks[order]])
        text = memoryview(letters[letters > 0].tobytes())
        at = _starts(np.count_nonzero(written, axis=1)[ids] + 1)[self.a_at + self.b_at].tolist()
        digests = [hashlib.sha256(text[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(at, at[1:])]
        group_at = np.append(0, a_group + 1)[self.a_at]
        sums = {"n_a": self.a_at, "n_b": self.b_at, "n_groups": group_at, "n_links": self.link_at, "n_group_links": group_links}
        return {"doc_id": self.doc_id} | {name: pa.array(np.diff(at)) for name, at in sums.items()} | {"groups_sha256": pa.array(digests, pa.string())}


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(counts[order], starts) if len(keys) else counts


SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def align_documents(docs: DataFrame, tokenizer_dir: str, ids_dir: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Align the two tokenizers in `tokenizer_dir` over every whole text of `docs` (`doc_id`, `text`).

    One row per input row, repeated rows and null ids included: `doc_id`; tokens of the byte-level
    tokenizer and of the piece tokenizer (`n_a`, `n_b`), groups between common token ends
    (`n_groups`), pairs of tokens that share bytes (`n_links`) and that share a group
    (`n_group_links`); `n_best`, the links whose pair of ids stands linked in more documents than any
    other pair with the same first id, or as many; `count_sum`, these document counts summed over the links;
    `groups_sha256`, the digest of the ids by group. A text that is null or empty, or that one of
    the tokenizers doesn't give back byte for byte, has no tokens: zeros and an empty digest.
    The token ids are written to the new folder `ids_dir`, which all machines share.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    with open(os.path.join(tokenizer_dir, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(tokenizer_dir, PIECE_TOKENIZER), "rb") as b:
        files = a.read(), read_ranks(os.path.join(tokenizer_dir, BYTE_RANKS)), b.read()
    key = hashlib.sha256(repr(files).encode()).hexdigest()
    tokens = _encoders(key, files)
    a_sizes, b_sizes = (np.array([*map(len, t)], np.int64) for t in (tokens.a_tokens, tokens.b_tokens))
    most_ids = max(len(a_sizes), len(b_sizes))
    if most_ids > 1 << 16:
        raise ValueError("token ids are kept in 16 bits")
    written = np.array([str(i) for i in range(most_ids)], "S5").view(np.uint8).reshape(most_ids, 5)
    shared = context.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(key, shared.value)
        for part in (part for batch in batches for part in text_parts(batch)):
            a, b = zip(*map(encoders.encode, part.column("text").to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, a binary, b binary")
    encoded.write.option("compression", "zstd").parquet(ids_dir)
    encoded = spark.read.schema(encoded.schema).parquet(ids_dir)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[AlignedPart]:
        for part in (part for batch in batches for part in text_parts(batch, "a", PART_BYTES)):
            yield AlignedPart(part, a_sizes, b_sizes)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for part in aligned(batches):
            _, pairs, _ = part.document_pairs()
            keys, counts = np.append(keys, pairs), np.append(counts, np.ones(len(pairs), np.int64))
            if len(keys) > HELD_PAIRS:
                keys, counts = _add_up(keys, counts)
                if len(keys) > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_pydict({"pair": keys, "docs": counts})
                    keys = counts = np.zeros(0, np.int64)
        keys, counts = _add_up(keys, counts)
        yield pa.RecordBatch.from_pydict({"pair": keys, "docs": counts})

    counted = encoded.mapInArrow(count_pairs, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs")).checkpoint()
    result = f"doc_id {id_type}, {', '.join(f'{name} bigint' for name in SUMS)}, groups_sha256 string"

    if counted.count() <= sent_pairs:
        table = counted.orderBy("pair").toArrow()
        pairs, counts = (table.column(name).to_numpy() for name in ("pair", "docs"))
        _, starts = np.unique(pairs // len(b_sizes), return_index=True)
        most = np.maximum.reduceat(counts, starts) if len(counts) else counts
        best = counts == np.repeat(most, np.diff(np.append(starts, len(pairs))))
        usual = context.broadcast((pairs, counts, best))

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, counts, best = usual.value
            for part in aligned(batches):
                at = np.searchsorted(pairs, part.pairs)
                yield pa.RecordBatch.from_pydict(part.figures(written) | {"n_best": part.per_document(best[at]), "count_sum": part.per_document(counts[at])})

        return encoded.mapInArrow(weigh, f"{result}, n_best bigint, count_sum bigint")

    def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in aligned(batches):
            doc, pairs, often = part.document_pairs()
            size = len(part.doc_id)
            starts = pa.array(np.searchsorted(doc, np.arange(size + 1)), pa.int32())
            lists = {name: pa.ListArray.from_arrays(starts, pa.array(values)) for name, values in (("pair", pairs), ("often", often))}
            yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(row, row + size))} | part.figures(written) | lists)
            row += size

    first_id = F.floor(F.col("pair") / len(b_sizes))
    most = counted.groupBy(first_id.alias("first_id")).agg(F.max("docs").alias("most"))
    ranked = counted.join(most, first_id == F.col("first_id")).select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))
    figures = ["row", "doc_id", *SUMS, "groups_sha256"]
    listed = encoded.mapInArrow(list_links, f"row bigint, {result}, pair array<bigint>, often array<bigint>")
    single = listed.select(*figures, F.explode_outer(F.arrays_zip("pair", "often")).alias("link")).select(*figures, "link.pair", "link.often")
    joined = lookup_join(single, ranked, [("pair", "pair")], ["docs", "best"])
    summed = joined.groupBy(*figures).agg(*[F.coalesce(F.sum(F.col(c) * F.col("often")), F.lit(0)).alias(n) for c, n in (("best", "n_best"), ("docs", "count_sum"))])
    return summed.drop("row")
