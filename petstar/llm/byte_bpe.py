"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the tokenizer's split pattern and every piece is encoded on its
own. Instead of replaying merges, the encoder takes the longest vocabulary token at each
position and backtracks when two neighbouring tokens could not stand side by side in a merged
result. Whether they can depends on the two tokens alone, so the answers are remembered; a
position found to be a dead end is never entered again, which keeps the work linear in the
length of the piece even for a piece of a million letters.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# Splits contractions, words, numbers, punctuation runs and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Remembered pieces and token pairs per Python worker; beyond it the memory starts afresh.
MEMO_ENTRIES = 250_000
# Pieces longer than this many characters are unlikely to recur and are not remembered.
MEMO_PIECE_CHARS = 40
# Text bytes whose token ids are held at a time.
PART_BYTES = 4 * 1024 * 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge rank from a `.tiktoken` file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte tokens whose ranks are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.token = {rank: token for token, rank in ranks.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._memo: dict[str, bytes] = {}
        # A token that merging its own bytes does not yield can only stand for a whole piece.
        merged = {token: rank for token, rank in ranks.items() if len(token) == 1 or self._merge(token) == [rank]}
        # Longest token that is a proper prefix of each token, or -1.
        self._shorter = {
            rank: next((merged[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in merged), -1)
            for token, rank in merged.items()
        }
        # Keys and text are reversed, so a match that ends at a place starts there in the text.
        self._matcher = ahocorasick.Automaton()
        for token, rank in merged.items():
            self._matcher.add_word(token[::-1].decode("latin-1"), rank)
        self._matcher.make_automaton()

    def _merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours, leftmost first, until none is left. For short byte strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= MEMO_ENTRIES:
                self._pairs.clear()
            known = self._merge(self.token[left] + self.token[right]) == [left, right]
            self._pairs[left, right] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece, equal to what merging by rank gives."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        size = len(data)
        longest = [-1] * size
        for end, token in self._matcher.iter(data[::-1].decode("latin-1")):
            start = size - 1 - end
            if longest[start] < 0:  # the matcher gives the longest match at a place first
                longest[start] = token
        lengths, shorter = self.token, self._shorter
        open_end = bytearray(b"\x01") * (size + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            end = at + len(lengths[token])
            if open_end[end] and (not out or self._compatible(out[-1], token)):
                out.append(token)
                at = end
                if at < size:
                    token = longest[at]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                open_end[at] = 0
                token = out.pop()
                at -= len(lengths[token])
        return out

    def encode_packed(self, text: str) -> bytes:
        """Token ids of `text` as little-endian unsigned 32-bit integers."""
        memo = self._memo
        if len(memo) >= MEMO_ENTRIES:
            memo.clear()
        out = []
        for piece in self.pieces(text):
            ids = memo.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= MEMO_PIECE_CHARS:
                    memo[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode_packed(self, packed: bytes) -> bytes:
        """The bytes that the packed token ids stand for."""
        return b"".join(map(self.token.__getitem__, memoryview(packed).cast("I")))


_CODECS: dict[str, ByteBpe] = {}


def _codec(key: str, ranks: dict[bytes, int], pattern: str) -> ByteBpe:
    """One codec per Python worker, kept from task to task."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = ByteBpe(ranks, pattern)
    return _CODECS[key]


def text_parts(batch: pa.RecordBatch, column: str = "text", part_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """`batch` in parts of about `part_bytes` (by default `PART_BYTES`) of `column`; a longer text is a part of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (part_bytes or PART_BYTES))) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(sizes)]):
        if start < stop:
            yield batch.slice(start, stop - start)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, digests: bool = False) -> DataFrame:
    """Encode every whole text of `docs` and check that decoding gives the text back.

    `docs` has `doc_id` and `text`; other columns are ignored. One row comes out per input row,
    repeated rows and null ids included: `doc_id`, `n_tokens`, then `ids` (array of int), or with
    `digests` the SHA-256 of the packed ids and of the decoded bytes. A null or empty text has no
    tokens. A text that does not survive the round trip stops the job. The rank file is read
    where the job is started and sent to the workers, which need no copy of it.
    """
    ranks = read_ranks(ranks_path)
    key = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, shared.value, pattern)
        for part in (part for batch in batches for part in text_parts(batch)):
            packed, decoded_sha256 = [], []
            for text in part.column("text"):
                data = (text.as_py() or "").encode()
                packed.append(codec.encode_packed(data.decode()))
                decoded = codec.decode_packed(packed[-1])
                if decoded != data:
                    raise ValueError("decoded bytes differ from the text")
                if digests:
                    decoded_sha256.append(hashlib.sha256(decoded).hexdigest())
            counts = np.array([len(ids) // 4 for ids in packed], np.int64)
            columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(counts)}
            if digests:
                columns["ids_sha256"] = pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
                columns["decoded_sha256"] = pa.array(decoded_sha256, pa.string())
            else:
                ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), ids)
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    result = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return kept.mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, {result}")
