"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the XXH64 hashes of its
word shingles.  Documents whose fingerprints differ in few bits are linked, and each
connected group is a class of near-duplicates.

The links come from an index over the distinct fingerprints.  Sorted by Gray rank,
neighbours differ in few bits, so runs of them share most of theirs.  An upper node holds
the bits its run shares, and each node below only those that its parent doesn't hold.  A
search adds up differences from the top and drops a whole run as soon as the sum is too
large (Tang, Yu, Aref et al., EDBT 2015).

To spread the index over tasks, the bits are cut into one block more than may differ: two
linked fingerprints agree in at least one block, and meet in the shard of that block.  A
block value that too many distinct fingerprints share is cut again over its remaining bits.
Each shard reports one link per fingerprint, to the first of its local group, so the output
stays linear for any size of group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.ranking import materialize

FANOUT = 16  # nodes under one upper node
BLOCK_LIMIT = 1_000_000  # distinct fingerprints that may share one block value
FREE_BITS = 20  # no more than 2**20 distinct fingerprints can agree in all other bits


def text_fingerprint(text: str, shingle_words: int) -> int:
    """Bitwise majority of the shingles' hashes; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - n]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[n - 1 :])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``code`` bigint) for every row; null and blank texts get the code 0."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [text_fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["key", "code"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, code bigint").withColumnRenamed("key", key)


class GrayIndex:
    """Hierarchical index over distinct 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        codes = np.unique(codes.astype(np.uint64))
        rank = codes.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.codes = codes[np.argsort(rank)]
        full = np.full(len(codes), ~np.uint64(0))
        levels = [(self.codes, full)]  # bits shared in a node, and which they are
        while len(levels[-1][0]) > FANOUT:
            value, mask = levels[-1]
            starts = np.arange(0, len(value), FANOUT)
            all_ones, any_one = np.bitwise_and.reduceat(value, starts), np.bitwise_or.reduceat(value, starts)
            shared = ~(all_ones ^ any_one) & np.bitwise_and.reduceat(mask, starts)
            levels.append((all_ones & shared, shared))
        self.levels = []
        for (value, mask), above in zip(levels, [*levels[1:], None]):
            upper = np.zeros_like(mask) if above is None else np.repeat(above[1], FANOUT)[: len(mask)]
            self.levels.append((value, mask & ~upper))  # what the node above holds isn't kept twice

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, position in ``codes``) that differ in at most ``max_bits`` bits."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            value, mask = self.levels[depth]
            apart = apart + np.bitwise_count((queries[query] ^ value[node]) & mask[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(self.levels[depth - 1][0])
                query, node, apart = query[there], node[there], apart[there]
        return query, node

    def groups(self, max_bits: int, block: int = 4096) -> np.ndarray:
        """For each code, the position of the first code of its group of linked codes."""
        first = np.arange(len(self.codes))
        for at in range(0, len(self.codes), block):
            query, node = self.search(self.codes[at : at + block], max_bits)
            a, b = query + at, node
            while True:
                low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
                if not (open_ := low < high).any():
                    break
                np.minimum.at(first, high[open_], low[open_])
                while (first[first] != first).any():
                    first = first[first]
        return first


def _cut(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` equal shares of the bits outside it."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in share.tolist()) for share in np.array_split(free, parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _shards(codes: DataFrame, max_bits: int, block_limit: int) -> DataFrame:
    """Every code once for each block, with the block's mask and value."""
    masks, done = _cut(0, max_bits + 1), []
    rows = codes.select("code", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    while True:
        rows = rows.withColumn("value", F.col("code").bitwiseAND(F.col("mask")))
        crowded = rows.groupBy("mask", "value").count().where(F.col("count") > block_limit).drop("count")
        finer = {m: _cut(m, max_bits + 1) for m in masks}
        if 64 - masks[0].bit_count() <= FREE_BITS or crowded.isEmpty():
            break
        crowded = materialize(crowded, "crowded_blocks")
        done.append(rows.join(crowded, ["mask", "value"], "left_anti").select("code", "mask", "value"))
        table = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(n)) for n in finer[m])))))
        rows = rows.join(crowded, ["mask", "value"], "left_semi").select("code", F.explode(table[F.col("mask")]).alias("mask"))
        masks = sorted({n for m in masks for n in finer[m]})
    for part in done:
        rows = rows.unionByName(part)
    return rows


def links(codes: DataFrame, max_bits: int, block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct codes within ``max_bits`` bits of each other.

    Not every close pair is listed: each is connected by a chain of close codes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(0).to_numpy() for b in batches]
        if held:
            index = GrayIndex(np.concatenate(held).view(np.uint64))
            first = index.groups(max_bits)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(index.codes[x].view(np.int64)) for x in (linked, first[linked])], ["a", "b"])

    shards = _shards(codes, max_bits, block_limit).repartition("mask", "value").select("code")
    return shards.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text", block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """The class of near-duplicates of every document.

    Returns (``key``, ``fingerprint`` as 16 hex digits, ``component_id``), where the
    component is the smallest key reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Texts without words, null ones included, all have fingerprint zero
    and are linked like any other.  Repeated rows give repeated results, an empty table an
    empty one.
    """
    coded = materialize(fingerprints(docs, shingle_words, key, text), "fingerprints")
    codes = materialize(coded.groupBy("code").agg(F.min(key).alias("first")), "codes")
    groups = connected_components(links(codes, max_bits, block_limit)).withColumnRenamed("node", "code")
    known = codes.join(groups, "code", "left").select("code", "first", F.coalesce("component", "code").alias("component"))
    component = known.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = known.join(component, "component").select("code", "component_id")
    return coded.join(classes, "code").select(
        key, F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
