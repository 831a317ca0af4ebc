"""Ranked lexical search: the best-scoring documents for every query, found exactly.

:func:`build_index` cuts the documents into shards.  Each shard keeps, for every term, the
documents that hold it, in blocks of packed gaps and counts, with the highest score part in
each block.  :func:`search` runs Block-Max MaxScore in every shard.  Given the k-th best score
so far, the query's lists with the smallest bounds can't lift a document above it together.
Only the other, essential lists propose documents.  A proposed document is then looked up in
the remaining lists, but its block is unpacked only if the block's own bound still lets the
document through.  The best of all shards are merged by rank.

The score of a document is a sum over the query's terms in whole numbers.  With N documents
that hold a term at all, L terms in them, n terms in the document, the term in df documents
and tf times in this one::

    weight = floor(1000 ln((2N + 2) / (2df + 1)))
    length = 50 + 50 n N div L
    score  = sum of weight * (10^9 tf div (1000 tf + 20 length))
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ..operators.ranking import materialize
from .text import body

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same rule on UTF-8 bytes: capitals become small, all other ASCII signs a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

BLOCK = 128  # documents in a block of a list
SHARD_TOKENS = 4_000_000  # a shard is closed once it holds this many terms
FIRST_RANGE = 512  # documents looked at first, to learn a k-th score; each later range is four times as large
QUERY_TERMS = 1_000_000  # terms of all queries that are searched in one pass
SLICE = 1 << 20  # bytes of a text read at a time
SHARD_SHIFT = 33


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time."""
    flat, start = (text or "").encode().translate(TERM_BYTES), 0
    while start < len(flat):
        end = flat.find(b" ", start + SLICE)
        end = len(flat) if end < 0 else end
        yield flat[start:end].split()
        start = end


def _score_parts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (10**9 * counts) // (1000 * counts + 20 * lengths)


def _narrow(numbers: np.ndarray, most: int) -> bytes:
    return numbers.astype("u1" if most < 1 << 8 else "<u2" if most < 1 << 16 else "<u4").tobytes()


def _wide(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // size}")


class ShardWriter:
    """Collects the terms of some documents and turns them into index rows."""

    def __init__(self, documents: int, tokens: int):
        self.documents, self.tokens = documents, tokens  # of the whole corpus
        self.ids: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.keys: list = []
        self.read: list[np.ndarray] = []
        self.held = 0

    def add(self, key, text: str | None) -> None:
        number = self.ids.__getitem__
        found = [np.fromiter(map(number, part), np.int64, len(part)) for part in _terms(text)]
        terms = np.concatenate(found) if found else np.empty(0, np.int64)
        if len(terms):
            self.keys.append(key)
            self.read.append(terms)
            self.held += len(terms)

    def rows(self) -> Iterator[tuple]:
        """(term, documents, lasts, bounds, gaps, counts, keys); the first row, without a term, lists the documents."""
        order = sorted(range(len(self.keys)), key=lambda i: (self.keys[i] is not None, self.keys[i]))
        sizes = np.array([len(self.read[i]) for i in order], np.int64)
        lengths = 50 + np.array([50 * int(n) * self.documents // self.tokens for n in sizes], np.int64)
        yield "", len(order), None, None, None, lengths.tobytes(), [self.keys[i] for i in order]
        places = np.concatenate([self.read[i] for i in order]) * len(order) + np.repeat(np.arange(len(order)), sizes)
        places, counts = np.unique(places, return_counts=True)
        terms, docs = np.divmod(places, len(order))
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        ends = np.append(starts[1:], len(terms))
        gaps = np.diff(docs, prepend=-1)
        gaps[starts] = docs[starts] + 1
        blocks = -(-(ends - starts) // BLOCK)
        first_block = np.cumsum(blocks) - blocks
        cuts = np.repeat(starts, blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
        lasts = docs[np.append(cuts[1:], len(docs)) - 1].astype("<i4")
        bounds = np.maximum.reduceat(_score_parts(counts, lengths[docs]), cuts).astype("<i4")
        most_gap, most_count = np.maximum.reduceat(gaps, starts), np.maximum.reduceat(counts, starts)
        for term, i in self.ids.items():  # numbered in this order, and each occurs
            a, b, c, n = starts[i], ends[i], first_block[i], blocks[i]
            padding = (0, n * BLOCK - (b - a) if n > 1 else 0)
            own_gaps, own_counts = (np.pad(x[a:b], padding) if n > 1 else x[a:b] for x in (gaps, counts))
            yield (term.decode(), int(b - a), lasts[c : c + n].tobytes(), bounds[c : c + n].tobytes(),
                   _narrow(own_gaps, most_gap[i]), _narrow(own_counts, most_count[i]), None)


class Postings:
    """One term's documents in a shard, in packed blocks."""

    def __init__(self, size: int, lasts: bytes, bounds: bytes, gaps: bytes, counts: bytes):
        self.lasts, self.bounds = np.frombuffer(lasts, "<i4"), np.frombuffer(bounds, "<i4").astype(np.int64)
        blocks = len(self.lasts)
        width = BLOCK if blocks > 1 else size
        self.before = np.concatenate([[-1], self.lasts[:-1]]).astype(np.int64)
        self.gaps, self.counts = (_wide(x, blocks * width).reshape(blocks, width) for x in (gaps, counts))
        self.bound = int(self.bounds.max())

    def unpack(self, blocks: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and counts of some blocks, in order; a count of 0 fills the last block."""
        docs = self.before[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)
        return docs.ravel(), self.counts[blocks].ravel().astype(np.int64)

    def between(self, start: int, stop: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``start`` up to ``stop`` and their score parts."""
        docs, counts = self.unpack(slice(np.searchsorted(self.lasts, start), np.searchsorted(self.lasts, stop) + 1))
        inside = (docs >= start) & (docs < stop) & (counts > 0)
        docs = docs[inside]
        return docs, _score_parts(counts[inside], lengths[docs])

    def parts(self, docs: np.ndarray, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score parts of given documents, which lie in the given blocks if anywhere; 0 where absent."""
        held, counts = self.unpack(np.unique(blocks))
        at = np.searchsorted(held, docs)
        return np.where(held[at] == docs, _score_parts(counts[at], lengths[docs]), 0)


def best_documents(lists: list[tuple[Postings, int]], lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard for (postings, weight) lists, with their scores, best first."""
    lists = sorted(lists, key=lambda x: x[0].bound * x[1])
    reach = np.cumsum([p.bound * w for p, w in lists])  # the most that lists 0 to i add together
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    needed, start, width = 1, 0, FIRST_RANGE
    while start < len(lengths):
        stop = min(start + width, len(lengths))
        essential = int(np.searchsorted(reach, needed))
        totals = np.zeros(stop - start, np.int64)
        for postings, weight in lists[essential:]:
            held, parts = postings.between(start, stop, lengths)
            totals[held - start] += weight * parts
        found = np.flatnonzero(totals)
        sums, found = totals[found], found + start
        for i in range(essential - 1, -1, -1):
            postings, weight = lists[i]
            block = np.searchsorted(postings.lasts, found)
            there = block < len(postings.lasts)
            bound = np.where(there, postings.bounds[np.where(there, block, 0)], 0)
            open_ = sums + weight * bound + (reach[i - 1] if i else 0) >= needed
            found, sums, block, there = found[open_], sums[open_], block[open_], there[open_]
            if not len(found):
                break
            if there.any():
                sums[there] += weight * postings.parts(found[there], block[there], lengths)
        docs, scores = np.concatenate([docs, found[sums >= needed]]), np.concatenate([scores, sums[sums >= needed]])
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]
        if len(scores) == k:
            needed = int(scores[-1]) + 1  # later documents lose a tie
        start, width = stop, 4 * width
    return docs, scores


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of a corpus, to be searched any number of times.

    A null text has no terms, and a document without terms is never found.  Repeated rows are
    documents of their own.  Other columns are left out.  One row for each shard and term.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sum(map(len, _terms(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"documents": [sum(n > 0 for n in found)], "tokens": [sum(found)]})

    totals = rows.mapInArrow(sizes, "documents bigint, tokens bigint").agg(F.sum("documents"), F.sum("tokens")).first()
    documents, tokens = (n or 0 for n in totals)
    names = ["term", "documents", "lasts", "bounds", "gaps", "counts", "keys"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << SHARD_SHIFT
        writer, key_type = ShardWriter(documents, tokens), None

        def written() -> Iterator[pa.RecordBatch]:
            rows = writer.rows() if writer.keys else iter(())
            while part := [row for _, row in zip(range(20_000), rows)]:  # the range ends first, so no row is read and dropped
                types = [pa.string(), pa.int32(), *[pa.binary()] * 4, pa.list_(key_type)]
                columns = [pa.array(c, t) for c, t in zip(zip(*part), types)]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(part), pa.int64()), *columns], ["shard", *names])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for k, t in zip(batch.column(0), batch.column(1)):
                writer.add(k.as_py(), t.as_py())
                if writer.held >= SHARD_TOKENS:
                    yield from written()
                    writer, number = ShardWriter(documents, tokens), number + 1
        yield from written()

    kind = rows.schema["key"].dataType.simpleString()
    return materialize(rows.mapInArrow(
        shards, f"shard bigint, term string, documents int, lasts binary, bounds binary, gaps binary, counts binary, keys array<{kind}>"), "index")


def search(index: DataFrame, queries: DataFrame, k: int, item: str = "item_id", text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``item``, ``rank`` from 1, ``key``, ``score``): the ``k`` best documents of every query.

    Fewer where fewer score above 0; equal scores rank by ``key``.  A term counts once in a
    query.  A query without terms finds nothing, and rows that share an ``item`` are one query.
    """
    total = index.where("term = ''").agg(F.sum("documents")).first()[0] or 0
    small = F.translate(body(queries[text]), ascii_uppercase, ascii_lowercase)
    asked = queries.select(queries[item].alias("item"), F.explode(F.regexp_extract_all(small, F.lit(TERM), 0)).alias("term")).distinct()
    asked = materialize(asked, "query_terms")
    held = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("held"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * total + 2) / (2.0 * F.col("held") + 1))).cast("bigint")
    weighed = materialize(asked.join(held, "term").select("item", "term", weight.alias("weight")).where("weight > 0"), "query_weights")
    passes = max(1, math.ceil(weighed.count() / QUERY_TERMS))
    kinds = [queries.schema[item].dataType, index.schema["keys"].dataType.elementType]
    found = []
    for number in range(passes):
        part = weighed.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        found.append(_search_shards(index, part, k, kinds))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _search_shards(index: DataFrame, weighed: DataFrame, k: int, kinds: list[DataType]) -> DataFrame:
    """The ``k`` best documents of every shard for the queries of one pass; ``kinds`` are those of item and key."""
    rows = weighed.groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms")).collect()  # about QUERY_TERMS terms
    types = [*map(to_arrow_type, kinds), pa.int64()]
    asked = index.sparkSession.sparkContext.broadcast([(r.item, [tuple(t) for t in r.terms]) for r in rows])
    wanted = weighed.select("term").distinct().unionByName(index.sparkSession.range(1).select(F.lit("").alias("term")))

    def run(shard: pa.Table) -> pa.Table:
        postings, keys, lengths = {}, [], np.empty(0, np.int64)
        for row in shard.to_pylist():
            if row["term"]:
                postings[row["term"]] = Postings(row["documents"], row["lasts"], row["bounds"], row["gaps"], row["counts"])
            else:
                keys, lengths = row["keys"], np.frombuffer(row["counts"], np.int64)
        out = []
        for item, terms in asked.value:
            lists = [(postings[t], w) for t, w in terms if t in postings]
            if lists:
                docs, scores = best_documents(lists, lengths, k)
                out += [(item, keys[d], s) for d, s in zip(docs.tolist(), scores.tolist())]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, types)], ["item", "key", "score"])

    return index.join(wanted, "term", "left_semi").groupBy("shard").applyInArrow(
        run, f"item {kinds[0].simpleString()}, key {kinds[1].simpleString()}, score bigint")
