"""Distributed ranking that stays balanced when one group holds a large share of rows.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts a whole group in
one task.  Here the rows are range-partitioned on ``(g..., v...)`` instead: Spark
samples the sort keys and cuts even ranges, so a hot group is spread over many
partitions.  After a sort within each partition, ``monotonically_increasing_id``
numbers the rows in order; per (partition, group) slice the first id and the row
count are a small table, and a running sum over the slices of a group (at most one
slice per partition) gives each slice's offset.  The rank of a row is then
``offset + (id - first id of its slice) + 1``.

The numbered rows are written once to the session's checkpoint folder, so both
uses of the ids read the same numbering and a lost executor cannot renumber them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediates.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kgfence-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    root = _stage_folder.get() or checkpoint_dir(spark).rstrip("/")
    return f"{root}/kgfence-{uuid.uuid4().hex}/{name}"


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove whatever :func:`materialize` stores inside the block when the block ends.

    Results that are still needed afterwards must be written elsewhere within it.
    """
    folder = scratch_path(spark, "stages")
    outer = _stage_folder.set(folder)
    try:
        yield
    finally:
        _stage_folder.reset(outer)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _sort_order(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_row_ids(df: DataFrame, order, name: str = "ranked") -> DataFrame:
    """Range-partition and sort by ``order``, then number the rows (``_rid``) in that order."""
    order = [_sort_order(c) for c in order]
    s = df.repartitionByRange(*order).sortWithinPartitions(*order)
    s = s.withColumn("_rid", F.monotonically_increasing_id())
    s = materialize(s, name)
    return s.withColumn("_part", F.shiftright("_rid", _PART_SHIFT))


def row_rank_global(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """Rank 1..n over a total order without moving all rows into one task.

    ``order`` must be a total order over the rows (ties give arbitrary ranks).
    """
    s = sorted_row_ids(df, order, "global_rank")
    parts = s.groupBy("_part").agg(F.min("_rid").alias("_first"), F.count("*").alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per partition: bounded by the partition count, so it is broadcast.
    return (
        s.join(F.broadcast(parts), "_part")
        .withColumn(out, (F.col("_off") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_rid", "_first", "_cnt", "_off")
    )



def group_slices(df: DataFrame, keys, order, name: str = "group_rank"):
    """Numbered rows and their per-(partition, group) slices with offsets and group sizes.

    Returns ``(rows, slices)``.  ``rows`` has ``_rid`` and ``_part``; ``slices`` has
    one row per (partition, group) with ``_first``, ``_cnt``, ``_off`` (rows of the
    group in earlier partitions) and ``_n`` (rows of the group).
    """
    keys = list(keys)
    rows = sorted_row_ids(df, [*keys, *order], name)
    slices = rows.groupBy("_part", *keys).agg(F.min("_rid").alias("_first"), F.count("*").alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_part")
    slices = (
        slices
        .withColumn("_off", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys)))
    )
    return rows, slices


def rank_within_groups(df: DataFrame, keys, order, out: str = "rank", size: str = "n") -> DataFrame:
    """Every row with its 1-based rank in its group and the group size.

    ``keys`` plus ``order`` must be a total order over the rows.
    """
    keys = list(keys)
    rows, slices = group_slices(df, keys, order)
    return (
        rows.join(slices, ["_part", *keys])
        .withColumn(out, (F.col("_off") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .withColumn(size, F.col("_n").cast("bigint"))
        .drop("_part", "_rid", "_first", "_cnt", "_off", "_n")
    )
