"""Exact search for the vectors with the highest inner products, by KD-trees over shards.

Each shard's vectors are split at the median of their widest dimension, again and again, and
every node keeps a tight box around its vectors.  The box bounds the inner product of a query
with anything inside, so the best node is opened first and the search ends when no box left
can reach the query's k-th score.  A query first searches one shard; the k-th score found
there goes with it to the others, which then skip most of what can't matter.

The vectors are first cut into regions by median splits of a sample, and large regions into
shards.  After its first shard, a query visits only the regions whose box can reach its k-th
score.  A shard is copied only as often as the queries that visit it fill blocks, and each
pair of a shard and a block is one task of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import materialize

LEAF = 128  # vectors in a leaf
SHARD_ROWS = 20_000
BLOCK_ROWS = 2_000
REGIONS = 1024  # at most; their boxes travel with the queries
SAMPLE_ROWS = 20_000  # vectors that the splits between regions are read from
SHARD = ["dims", "region", "part"]
FOUND = "query_id bigint, vec_id bigint, score bigint"


class Tree:
    """KD-tree over integer vectors, with inner-product bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes, low, high = np.arange(len(ids)), [], [], []
        pending = [(0, len(ids), -1)]
        while pending:
            start, end, above = pending.pop()
            part = vectors[order[start:end]]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            at = len(self.nodes)
            self.nodes.append([start, end, []])
            if above >= 0:
                self.nodes[above][2].append(at)
            widest = np.argmax(high[at] - low[at]) if part.shape[1] else 0
            if end - start > LEAF and part.shape[1] and high[at][widest] > low[at][widest]:
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, widest], half)]
                pending += [(start, start + half, at), (start + half, end, at)]
        self.ids, self.vectors, self.low, self.high = ids[order], vectors[order], np.array(low), np.array(high)

    def search(self, query: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The best (score, -id), highest first; scores below ``floor`` may be left out."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        heap, best = [(-bounds[0], 0)], []
        while heap and -heap[0][0] >= floor:
            start, end, below = self.nodes[heapq.heappop(heap)[1]]
            if below:
                for node in below:
                    heapq.heappush(heap, (-bounds[node], node))
                continue
            scores = self.vectors[start:end] @ query
            near = np.flatnonzero(scores >= floor)
            best = heapq.nlargest(k, [*best, *zip(scores[near].tolist(), (-self.ids[start:end][near]).tolist())])
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1)


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The integer arrays as doubles, which are faster, where all inner products stay exact."""
    largest = max(float(np.abs(a).max(initial=0)) for a in arrays)
    exact = largest * largest * arrays[0].shape[1] < 2**53
    return [a.astype(np.float64) for a in arrays] if exact else list(arrays)


def _splits(sample: np.ndarray, regions: int) -> list[tuple[int, int]]:
    """Median splits (dimension, value) that cut the sample into ``regions``, level by level."""
    parts, splits = [sample], []
    while len(parts) < regions:
        halves = []
        for part in parts:
            widest = int(np.argmax(part.max(axis=0) - part.min(axis=0))) if part.size else 0
            middle = int(np.median(part[:, widest])) if part.size else 0
            above = part[:, widest] > middle if part.size else np.zeros(len(part), bool)
            splits.append((widest, middle))
            halves += [part[~above], part[above]]
        parts = halves
    return splits


def _region(splits: list[tuple[int, int]]) -> Column:
    """The region that a vector falls into when it follows the splits from the first one down."""
    if not splits:
        return F.lit(0)
    widest, middle = (F.array(*map(F.lit, column)) for column in zip(*splits))

    def step(node, _):
        above = F.get(F.col("vector"), F.get(widest, node)) > F.get(middle, node).cast("bigint")
        return 2 * node + F.when(above, 2).otherwise(1)
    levels = F.sequence(F.lit(1), F.lit((len(splits) + 1).bit_length() - 1))
    return F.aggregate(levels, F.lit(0), step) - len(splits)


def _reachable(regions: list[int], low: np.ndarray, high: np.ndarray, best_only: bool):
    """Add to each query the regions whose box can reach its floor, or only the most promising one."""
    def run(batches):
        for batch in batches:
            queries = pa.Table.from_batches([batch])
            if not len(queries):
                continue
            q, below, above = _exact(_matrix(queries["vector"], len(queries)), low, high)
            bounds = np.maximum(q, 0) @ above.T + np.minimum(q, 0) @ below.T
            floors = [-np.inf if floor is None else floor for floor in queries["floor"].to_pylist()]
            chosen = bounds.argmax(axis=1)[:, None] if best_only else [np.flatnonzero(b >= floor) for b, floor in zip(bounds, floors)]
            found = pa.array([[regions[i] for i in row] for row in chosen], pa.list_(pa.int32()))
            yield from queries.append_column("regions", found).to_batches()
    return run


def _search_task(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            a, q = _exact(_matrix(vectors["vector"], len(vectors)), _matrix(queries["vector"], len(queries)))
            tree = Tree(vectors["vec_id"].to_numpy(), a)
            floors = queries["floor"].to_pylist()
            for row, (query_id, floor) in enumerate(zip(queries["query_id"].to_pylist(), floors)):
                found += [(query_id, -i, int(s)) for s, i in tree.search(q[row], k, -np.inf if floor is None else floor)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def _search(vectors: DataFrame, visits: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Search each shard for the queries that visit it, at most about ``block_rows`` at a time."""
    blocks = visits.groupBy(*SHARD).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.col("blocks")).cast("int")
    asked = visits.join(blocks, SHARD).withColumn("block", block)
    held = vectors.join(blocks, SHARD).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = [*SHARD, "block"]
    return (held.select("vec_id", "vector", *keys).groupBy(*keys)
            .cogroup(asked.select("query_id", "vector", "floor", *keys).groupBy(*keys)).applyInArrow(_search_task(k), FOUND))


def _usual_length(rows: DataFrame) -> int:
    """The most frequent number of components; -1 if no vector has any."""
    usual = rows.where("dims > 0").groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    return usual.dims if usual else -1


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
          vector: str = "embedding", shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Components become ``floor(scale * x)``.  Returns (``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``); ties go to the smaller id, and a query with fewer than ``k``
    others gets them all.  Vectors that are null or hold a null or non-finite component take
    no part, and only vectors of one length are compared.  Of equal vectors, only the
    ``k + 1`` with the smallest ids can be among the results, so the search holds no more.
    Scores must fit a 64-bit integer.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = materialize(vectors.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("vec_id"), whole.alias("vector"), F.size(vector).alias("dims"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    asked = rows.where("is_query")
    count, usual = rows.count(), _usual_length(rows)
    regions = min(REGIONS, 1 << (max(count - 1, 0) // shard_rows).bit_length()) if usual > 0 else 1
    sample = rows.where(F.col("dims") == usual).select("vector").sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=1).limit(2 * SAMPLE_ROWS)
    splits = _splits(np.array([r.vector for r in sample.collect()]).reshape(-1, usual), regions) if regions > 1 else []
    first_copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    region = F.when(F.col("dims") == usual, _region(splits)).otherwise(-1).alias("region")  # other lengths have no boxes
    kept = materialize(rows.withColumn("_copy", first_copies).where(F.col("_copy") <= k + 1).select("vec_id", "vector", "dims", region), "regions")
    shards = materialize(kept.groupBy("dims", "region").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")), "region_shards")
    part = F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int").alias("part")
    held = kept.join(shards, ["dims", "region"]).select("vec_id", "vector", *SHARD[:2], part)
    sides = (kept.where("region >= 0").select("region", F.posexplode("vector").alias("at", "x"))
             .groupBy("region", "at").agg(F.min("x").alias("low"), F.max("x").alias("high")))
    boxes = sides.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("at", "low", "high"))).alias("sides")).collect()
    names = [b.region for b in boxes]
    low, high = (np.array([[side[end] for side in b.sides] for b in boxes], np.int64).reshape(len(boxes), max(usual, 0)) for end in ("low", "high"))

    def visits(queries: DataFrame, best_only: bool) -> DataFrame:
        """(query, region) rows with the number of the region's shards."""
        schema = "query_id bigint, vector array<bigint>, dims int, floor double, regions array<int>"
        queries = queries.select("query_id", "vector", "dims", "floor")
        boxed = queries.where(F.col("dims") == usual).mapInArrow(_reachable(names, low, high, best_only), schema)
        others = queries.where(F.col("dims") != usual).withColumn("regions", F.array(F.lit(-1)))
        return boxed.unionByName(others).withColumn("region", F.explode("regions")).drop("regions").join(shards, ["dims", "region"])

    queries = materialize(asked.groupBy("vector", "dims").agg(F.min("vec_id").alias("query_id")), "queries")
    home = F.pmod(F.xxhash64("query_id"), F.col("shards")).cast("int")
    at_home = materialize(visits(queries.withColumn("floor", F.lit(None).cast("double")), True).withColumn("part", home), "first_visits")
    found = materialize(_search(held, at_home, k + 1, block_rows), "found_at_home")
    floors = found.groupBy("query_id").agg(F.when(F.count("*") > k, F.min("score").cast("double")).alias("floor"))
    further = (visits(queries.join(floors, "query_id", "left"), False)
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .join(at_home.select("query_id", "region", "part"), ["query_id", "region", "part"], "left_anti"))
    further = materialize(further, "further_visits")
    if not further.isEmpty():
        found = materialize(found.unionByName(_search(held, further, k + 1, block_rows)), "found")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k + 1)
    same = asked.join(queries.select("vector", F.col("query_id").alias("like")), "vector").select(F.col("vec_id").alias("query_id"), "like")
    own = (same.join(best.select(F.col("query_id").alias("like"), "vec_id", "score"), "like").where("vec_id != query_id")
           .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))))
    return own.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
