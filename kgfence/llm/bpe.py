"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut into pieces by the tokenizer's split pattern, and every piece is merged
on its own.  A short piece keeps two arrays side by side: the ids of its parts and the
merge ranks of neighbouring parts.  The smallest rank is found by scanning, its
boundary is deleted, and the two ranks next to it are read again, until no neighbours
can merge.  Scanning beats a heap while the arrays fit in a few cache lines; pieces
over ``LONG_PIECE`` bytes, such as a long run of one letter, use a heap so that their
cost stays near linear.  Both give the same ids.

The vocabulary is a fixed file, read where the job is planned and broadcast.  Results of
recent pieces are kept per task in a dictionary of at most ``CACHE_PIECES`` entries.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

LONG_PIECE = 256
CACHE_PIECES = 700_000
#: White space as the split pattern reads it: the Unicode property, not Python's str.isspace.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: No piece goes on across the end of a run of visible characters, so texts are cut there first.
RUNS = regex.compile(r"\p{White_Space}*+\P{White_Space}++|\p{White_Space}++")
NO_MERGE = 1 << 60


@dataclass(frozen=True)
class Vocabulary:
    """Merge table and token bytes of one tokenizer file."""

    byte_ids: list[int]
    ranks: dict[int, int]  # left id << 32 | right id -> rank
    merged: list[int]  # rank -> id of the merged token
    token_bytes: list[bytes]
    added: dict[str, int]  # strings that stand for one token wherever they occur

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        letters = _byte_letters()
        as_byte = {c: b for b, c in enumerate(letters)}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        token_bytes = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            token_bytes[i] = bytes(as_byte[c] for c in token)
        for token, i in added.items():
            token_bytes[i] = token.encode()
        ranks, merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks.setdefault(vocab[left] << 32 | vocab[right], rank)
            merged.append(vocab[left + right])
        return cls([vocab[c] for c in letters], ranks, merged, token_bytes, added)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def merge_short(parts: list[int], vocab: Vocabulary) -> list[int]:
    """Merge by scanning a contiguous array of neighbouring ranks."""
    rank_of, merged = vocab.ranks.get, vocab.merged
    ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) < NO_MERGE:
        i = ranks.index(least)
        parts[i] = merged[least]
        del parts[i + 1], ranks[i]
        if i:
            ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], NO_MERGE)
        if i < len(ranks):
            ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], NO_MERGE)
    return parts


def merge_long(parts: list[int], vocab: Vocabulary) -> list[int]:
    """The same merges, smallest rank and then leftmost first, from a heap over linked parts."""
    rank_of, n = vocab.ranks.get, len(parts)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    heap = [(r, i) for i in range(n - 1) if (r := rank_of(parts[i] << 32 | parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if parts[i] < 0 or j < 0 or rank_of(parts[i] << 32 | parts[j]) != rank:
            continue  # a neighbour has merged since this entry was made
        parts[i], parts[j], after[i] = vocab.merged[rank], -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (r := rank_of(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(heap, (r, a))
    return [p for p in parts if p >= 0]


class Encoder:
    """Encodes texts to ids, remembering recent pieces as packed 32-bit ids."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.pieces: dict[str, bytes] = {}  # by piece, and by run for runs of several pieces
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(vocab.added, key=len, reverse=True))) + ")") \
            if vocab.added else None

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            parts = [self.vocab.byte_ids[b] for b in piece.encode()]
            merge = merge_short if len(parts) <= LONG_PIECE else merge_long
            ids = array("i", merge(parts, self.vocab)).tobytes()
            if len(self.pieces) >= CACHE_PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def plain(self, text: str) -> bytes:
        known, out = self.pieces, []
        for run in RUNS.findall(text):
            ids = known.get(run)
            if ids is None:
                if run[1:].isalpha() and (run[0] == " " or run[0].isalpha()):
                    ids = self.piece(run)  # one word: isalpha() is the property \p{L}
                else:
                    ids = b"".join(map(self.piece, PIECES.findall(run)))
                    if len(run) <= LONG_PIECE:
                        known[run] = ids
                        if len(known) > CACHE_PIECES:
                            known.clear()
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; strings of added tokens become their own id."""
        if self.added is None or not any(token in text for token in self.vocab.added):
            return self.plain(text)
        return b"".join(
            np.int32(self.vocab.added[part]).tobytes() if k % 2 else self.plain(part)
            for k, part in enumerate(self.added.split(text)))


def _packed_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64)
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32))).cast(
        pa.list_(pa.int32()))


def encode(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: (``key``, ``ids`` array<int>).

    A null or empty text has no ids.  Other columns are left out, so their names cannot
    clash; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    vocab = spark.sparkContext.broadcast(Vocabulary.from_file(vocabulary_file))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _packed_lists(ids)], ["key", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary_file: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``encoded`` with the column ``out``: the text its ids stand for.

    Bytes that are not valid UTF-8 become U+FFFD, as when a text was cut inside a
    character.  Null ids give an empty text.  An existing column ``out`` is replaced.
    """
    vocab = encoded.sparkSession.sparkContext.broadcast(Vocabulary.from_file(vocabulary_file))
    kept = encoded.drop(out) if out != ids else encoded
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = vocab.value.token_bytes.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, row.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace")
                     if row.is_valid else "" for row in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, `{out}` string")
