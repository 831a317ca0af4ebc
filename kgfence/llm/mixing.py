"""Mix the documents of several sources so that each source gives a target number of words.

Targets come from weights: the sources share all words by weight, a source gives at most
``max_copies`` times its own words, and what it can't give is shared among the others.

Entropy balancing then finds how often each document is taken.  Of all rates between 0 and
``max_copies`` whose words add up to the source's target, it picks those nearest to 1 in
relative entropy.  They are ``min(max_copies, exp(lambda * size))`` with one multiplier for
each source, the root of a monotone function: the gradient of the convex dual.  Newton
steps find all multipliers at once, each step one aggregation over the table of distinct
sizes.  A step that leaves the bracket around the root is replaced by the bracket's middle.

Rates become whole copies by rounding their running sum in order of size, so errors cancel
between documents of like size; a few corrections bring the words to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import materialize, rank_within_groups, row_rank_global
from .text import word_count

TOLERANCE = 1e-6  # of a source's target, where Newton's iteration ends


def source_targets(sizes: DataFrame, weights: list[float], max_copies: int) -> DataFrame:
    """(``source``, ``source_no``, ``source_size``, ``target``) from rows with ``source`` and ``size``.

    Sources take the weights in turn, ordered by code point with null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    ranked = row_rank_global(totals.drop("_rows"), [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = materialize(ranked.withColumn("weight", weight), "sources")
    limit, share, full = F.col("source_size") * max_copies, 0.0, -1
    while True:  # the share of one unit of weight rises until no further source reaches its limit
        at_limit = limit <= F.col("weight") * share
        words, given, open_weight, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight"))),
            F.count(F.when(at_limit, 1))).first()
        if now_full == full or not open_weight:
            break
        share, full = ((words or 0) - (given or 0)) / open_weight, now_full
    return sources.select("source", "source_no", "source_size",
                          F.least(limit.cast("double"), F.col("weight") * share).alias("target"))


def tilt(cells: DataFrame, max_copies: int) -> DataFrame:
    """``cells`` with ``rate``, the expected copies of a document of that size.

    ``cells`` has one row per source and size: ``source_no``, ``size`` above zero, ``docs``
    and the source's ``source_size`` and ``target``.
    """
    mean = F.sum(F.col("docs") * F.col("size")) / F.sum("docs")
    slowest = F.col("scale") / F.col("least")
    state = (cells.groupBy("source_no", "source_size", "target").agg(mean.alias("scale"), F.min("size").alias("least"))
             .select("source_no", "scale", "target", F.lit(0.0).alias("tilt"),
                     F.least(F.lit(0.0), slowest * F.ln(F.greatest("target", F.lit(1e-9)) / F.col("source_size"))).alias("low"),
                     (slowest * F.lit(float(max_copies))).alias("high")))
    rate = F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(50.0))))
    mass = F.col("docs") * F.col("size") * rate
    while True:
        slope = F.when(rate < max_copies, mass * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = (cells.select("source_no", "size", "docs").join(state, "source_no")
                .groupBy("source_no", "scale", "target", "tilt", "low", "high")
                .agg((F.sum(mass) - F.col("target")).alias("over"), F.sum(slope).alias("slope")))
        sums = materialize(sums, "tilt_sums")
        open_ = (F.abs("over") > F.col("target") * TOLERANCE) & (F.col("high") - F.col("low") > 1e-12 * F.abs("high"))
        if sums.where(open_).isEmpty():
            break
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide("over", "slope")
        inside = step.isNotNull() & (step > low) & (step < high)
        state = sums.select("source_no", "scale", "target",
                            F.when(~open_, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"),
                            low.alias("low"), high.alias("high"))
    return cells.join(sums.select("source_no", "scale", "tilt"), "source_no").withColumn("rate", rate).drop("scale", "tilt")


def whole_copies(cells: DataFrame, max_copies: int) -> DataFrame:
    """``cells`` with ``copies``, the whole number of copies that the documents of a cell get together."""
    up_to = F.floor(F.sum(F.col("docs") * F.col("rate")).over(
        Window.partitionBy("source_no").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)) + 0.5)
    before = F.coalesce(F.lag("_up_to").over(Window.partitionBy("source_no").orderBy(F.desc("size"))), F.lit(0))
    cells = cells.withColumn("_up_to", up_to).withColumn("copies", F.greatest(F.lit(0), F.least(F.col("_up_to") - before, F.col("docs") * max_copies)))
    cells = materialize(cells.drop("_up_to"), "copies")
    while True:  # add or take away copies of the largest size that fits into what is missing
        missing = cells.groupBy("source_no").agg(
            (F.round(F.first("target")) - F.sum(F.col("copies") * F.col("size"))).cast("bigint").alias("missing"))
        room = F.when(F.col("missing") > 0, F.col("docs") * max_copies - F.col("copies")).otherwise(F.col("copies"))
        move = F.least(room, F.floor(F.abs("missing") / F.col("size")))
        best = (cells.join(missing, "source_no").withColumn("move", move).where("move > 0")
                .groupBy("source_no").agg(F.max(F.struct("size", (F.col("move") * F.signum("missing")).cast("bigint").alias("move"))).alias("best"))
                .select("source_no", "best.size", "best.move"))
        best = materialize(best, "corrections")
        if best.isEmpty():
            return cells
        cells = materialize(cells.join(best, ["source_no", "size"], "left")
                            .withColumn("copies", F.col("copies") + F.coalesce("move", F.lit(0))).drop("move"), "copies")


def mix(docs: DataFrame, weights: list[float], max_copies: int = 3, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """How often to take each document.

    Returns (``key``, ``size`` in words, ``source_size``, ``target`` words of its source,
    ``copies``) for every row.  A null source is a source of its own, ordered last.  Texts
    without words, null ones included, have size 0 and are taken once: they cost nothing.
    The choice among documents of one size follows a hash of the key, so reruns agree.
    """
    sizes = materialize(docs.select(docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, max_copies), "targets")
    sized = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "key", "size", "source_no", "source_size", "target")
    cells = materialize(sized.where("size > 0").groupBy("source_no", "source_size", "target", "size")
                        .agg(F.count("*").alias("docs")), "cells")
    copies = whole_copies(tilt(cells, max_copies), max_copies).select("source_no", "size", "copies")
    ranked = rank_within_groups(sized.withColumn("_order", F.xxhash64("key")), ["source_no", "size"], ["_order", "key"], "_rank", "_docs")
    each = F.floor(F.col("copies") / F.col("_docs")) + (F.col("_rank") <= F.pmod("copies", "_docs")).cast("bigint")
    return ranked.join(copies, ["source_no", "size"], "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce(each, F.lit(1)).cast("bigint").alias("copies"))
