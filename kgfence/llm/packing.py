"""Pack tokenised examples into training sequences under several limits at once.

A sequence may hold only so many tokens, so many segments (examples or parts of them, each
with its own attention mask) and so many trained tokens (those that bear loss).  This is
vector bin packing.  A sequence is filled piece by piece: of the pieces that still fit all
limits, it takes the one whose needs have the largest dot product with the room left, both
as shares of the limits.  Large pieces so come first, and pieces rich in what is left over
next.

Where examples may be cut, the last gap is filled with the beginning of a longer piece.  A
sequence that another limit ends early is cut back to a power of two, a length that trains
without padding.  All work stays within the partitions of the input: nothing is shuffled,
and a task holds only a pool of waiting pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .bpe import Vocabulary

#: Split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WAITING = 1024  # pieces a task keeps to choose from
TASK_SHIFT = 33  # sequence numbers of a task start at its partition's number, shifted


@dataclass(frozen=True)
class Example:
    """One tokenised example; ``trained[i]`` counts the trained tokens among its first ``i``."""

    key: Any
    ids: np.ndarray
    trained: np.ndarray

    def reach(self, start: int, tokens: int, trained: int) -> int:
        """The furthest end of a piece from ``start`` within both numbers of tokens."""
        end = min(start + tokens, len(self.ids))
        if self.trained[end] - self.trained[start] <= trained:
            return end
        return int(np.searchsorted(self.trained, self.trained[start] + trained, side="right")) - 1


class Packer:
    """A pool of waiting pieces and the sequences made from it."""

    def __init__(self, max_tokens: int, max_segments: int, max_trained: int, cut: bool):
        self.limits = np.array([max_tokens, max_segments, max_trained], np.int64)
        self.cut = cut
        self.pieces: list[tuple[Example, int, int]] = []
        self.needs = np.empty((2 * WAITING, 3), np.int64)

    def add(self, example: Example, start: int = 0, end: int | None = None) -> None:
        """Let an example, or part of one, wait; it is cut where no sequence could hold it whole."""
        end = len(example.ids) if end is None else end
        while start < end:
            stop = min(example.reach(start, int(self.limits[0]), int(self.limits[2])), end)
            if len(self.pieces) == len(self.needs):
                self.needs = np.concatenate([self.needs, np.empty_like(self.needs)])
            self.needs[len(self.pieces)] = stop - start, 1, example.trained[stop] - example.trained[start]
            self.pieces.append((example, start, stop))
            start = stop

    def _take(self, i: int) -> tuple[Example, int, int]:
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i], self.needs[i] = last, self.needs[len(self.pieces)]
        return piece

    def sequence(self) -> list[tuple[Example, int, int]]:
        """The pieces of the next sequence, in order."""
        room, placed = self.limits.copy(), []
        while self.pieces:
            needs = self.needs[: len(self.pieces)]
            fits = (needs <= room).all(axis=1)
            match = np.where(fits, needs @ (room / self.limits**2), -1.0)
            best = int(match.argmax())
            if fits[best]:
                example, start, end = self._take(best)
            elif self.cut and room[:2].all():
                best = int(needs[:, 0].argmax())
                example, start, end = self.pieces[best]
                stop = example.reach(start, int(room[0]), int(room[2]))
                if stop == start:
                    break
                self._take(best)
                if stop < end:
                    self.add(example, stop, end)
                end = min(stop, end)
            else:
                break
            placed.append((example, start, end))
            room -= end - start, 1, example.trained[end] - example.trained[start]
        if self.cut and room[0]:
            self._cut_back(placed, int(self.limits[0] - room[0]))
        return placed

    def _cut_back(self, placed: list[tuple[Example, int, int]], length: int) -> None:
        """Return what exceeds the largest power of two within ``length`` to the pool."""
        excess = length - (1 << (length.bit_length() - 1))
        while excess:
            example, start, end = placed.pop()
            back = min(excess, end - start)
            self.add(example, end - back, end)
            if back < end - start:
                placed.append((example, start, end - back))
            excess -= back


def tokenize(docs: DataFrame, vocabulary_file: str, end_id: int | None = None, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Token ids of every text as (``key``, ``ids``), each id four bytes, least first.

    ``end_id`` closes every text.  A null text counts as empty; other columns are left out.
    The vocabulary's ids must follow the order of its merges.
    """
    vocab = Vocabulary.from_file(vocabulary_file)
    special = vocab.added
    ranks = {token: i for i, token in enumerate(vocab.token_bytes) if token and i not in special.values()}
    shared = docs.sparkSession.sparkContext.broadcast((ranks, special))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    tail = b"" if end_id is None else np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = shared.value
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            ids = [encoding.encode_to_numpy(t.as_py() or "", allowed_special="all").astype("<u4").tobytes() + tail
                   for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def pack(examples: DataFrame, max_tokens: int, max_segments: int, max_trained: int, trained: str | None = None,
         cut: bool = True, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The place of every piece: (``key``, ``start``, ``ids``, ``n_tokens``, ``sequence_id``, ``offset``).

    ``examples`` has ``key`` and ``ids`` as :func:`tokenize` gives them.  ``trained`` names a
    binary column with one byte for each token, 1 where it bears loss; without it, or where it
    is null, all tokens do.  ``start`` is the piece's place in its example, ``offset`` that in
    its sequence, and ``n_tokens`` the length of the example.  Without ``cut`` only examples
    over a limit are cut.  An example without tokens has no piece; repeated rows are packed
    each on their own.  Sequence ids are unique and repeat when a task is run again.
    """
    mask = examples[trained] if trained else examples[ids].substr(1, 0)
    rows = examples.select(examples[key].alias("key"), examples[ids].alias("ids"), mask.alias("trained"))
    kind = rows.schema["key"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(max_tokens, max_segments, max_trained, cut)
        number = TaskContext.get().partitionId() << TASK_SHIFT
        key_type = None

        def sequences(waiting: int) -> pa.RecordBatch:
            nonlocal number
            out = []
            while len(packer.pieces) > waiting:
                offset = 0
                for example, start, end in packer.sequence():
                    out.append((example.key, start, example.ids[start:end].tobytes(), len(example.ids), number, offset))
                    offset += end - start
                number += 1
            columns = zip(*out) if out else [[]] * 6
            types = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["key", "start", "ids", "n_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, packed, marks in zip(batch.column(0), batch.column(1), batch.column(2)):
                tokens = np.frombuffer(packed.as_py() or b"", "<u4")
                marked = np.frombuffer(marks.as_py() or b"\1" * len(tokens), np.uint8)
                packer.add(Example(name.as_py(), tokens, np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])))
                if len(packer.pieces) > 2 * WAITING:
                    yield sequences(WAITING)
        if key_type is not None:
            yield sequences(0)

    out = rows.mapInArrow(run, f"key {kind.simpleString()}, start bigint, ids binary, n_tokens bigint, sequence_id bigint, offset bigint")
    return out.withColumnRenamed("key", key)
