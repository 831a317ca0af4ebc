"""Deal documents into shards of near-equal size by sampled splitters.

The rows are ordered by a sort key.  A sample in which a row's chance is in proportion to
its size estimates how the bytes lie along that order, and its quantiles cut it into
ranges.  The bytes of every range are then counted; a range that holds too much is sampled
again on its own and subdivided.  What remains is small enough for one task to sort, which
gives each row its exact position in bytes, and the position gives the shard.

Equal texts share the first part of the sort key and the document's key tells them apart, so
a group of copies of any size can be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import materialize
from .text import body

SAMPLES_PER_RANGE = 40


def _range_of(splitters: list[tuple], first: int = 0) -> Column:
    """The number of splitters at or below (``crc``, ``key``), by bisection."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    crc, key = splitters[mid]
    below = (F.col("crc") < crc) | ((F.col("crc") == crc) & (F.col("key") < F.lit(key)))
    return F.when(below, _range_of(splitters[:mid], first)).otherwise(_range_of(splitters[mid + 1 :], first + mid + 1))


def _splitters(rows: DataFrame, bytes_in: dict[int, int], per_range: float, salt: int) -> list[tuple]:
    """New splitters for the given ranges, about one for each ``per_range`` bytes.

    The sample has at most about ``SAMPLES_PER_RANGE`` rows for each splitter.
    """
    step = per_range / SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "crc", F.lit(salt)), F.lit(1 << 52)) / float(1 << 52)
    sample = (rows.where(F.col("range").isin(list(bytes_in)) & (chance < F.col("size") / step))
              .withColumn("weight", F.greatest(F.col("size").cast("double"), F.lit(step))))
    along = Window.partitionBy("range").orderBy("crc", "key")
    place = F.floor(F.sum("weight").over(along) / per_range)
    picked = (sample.withColumn("place", place).withColumn("before", F.coalesce(F.lag("place").over(along), F.lit(0)))
              .where("place > before").select("crc", "key").distinct())
    return [tuple(r) for r in picked.collect()]  # at most one for each per_range bytes


def assign(docs: DataFrame, shards: int, ranges: int = 128, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every document and its place there.

    Returns (``key``, ``size``: UTF-8 bytes plus one, ``text_crc32``, ``shard`` from 0,
    ``slot`` from 0 without gaps).  A null text counts as empty.  Rows are cut into about
    ``ranges`` ranges, each sorted by one task, so ask for more on more data.  The shards'
    sizes differ by little more than the largest document.
    """
    utf8 = body(docs[text]).cast("binary")
    rows = materialize(docs.select(docs[key].alias("key"), (F.octet_length(utf8) + 1).cast("bigint").alias("size"),
                                   F.crc32(utf8).alias("crc")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    per_range, splitters, salt = total / ranges, [], 0
    overfull = {0: total}
    while overfull:
        found = _splitters(rows.withColumn("range", _range_of(splitters)), overfull, per_range, salt)
        salt += 1
        if not set(found) - set(splitters):
            break  # one key alone fills what is left
        splitters = sorted({*splitters, *found})
        ranged = rows.withColumn("range", _range_of(splitters))
        overfull = {r[0]: r[1] for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key") != F.max("key"))
                    .where(F.col("bytes") > 2 * per_range).collect() if r[2]}
    ranged = rows.withColumn("range", _range_of(splitters))
    along = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")).select(
        "range", F.coalesce(F.sum("_bytes").over(along), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range").orderBy("crc", "key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = materialize(
        ranged.join(F.broadcast(offsets), "range")  # a row for each range
        .select("key", "size", "crc", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
                (F.col("rows_before") + F.count("*").over(within) - 1).alias("place")), "placed")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # a row for each shard
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") - F.col("start")).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder per shard, ordered by slot in each file."""
    placed = docs.join(assigned.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
