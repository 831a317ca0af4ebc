"""Group sizes, type-6 quartiles, Tukey fences and the outlying facts.

Quartiles follow the p(n+1) position rule (Hyndman and Fan type 6): for sorted
values x[1..n], pos = clamp(p(n+1), 1, n) and
Q(p) = x[floor(pos)] + (pos - floor(pos)) (x[ceil(pos)] - x[floor(pos)]).
Spark's ``percentile`` is type 7 and flags different facts, so the four order
statistics are picked by rank instead.  Ranks come from the range-partitioned
ranking in :mod:`.ranking`, so one group holding a large share of the facts is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .ranking import group_slices

GROUP_KEYS = ("cohort_id", "predicate")
FENCE_COLUMNS = ("n", "q1", "q3", "lower", "upper")
QUANTILE_STEPS = 400  # steps between a group's least and greatest value that the sketch is read at


def _position(n: Column, p: float) -> Column:
    return F.least(F.greatest(F.lit(p) * (n + 1), F.lit(1.0)), n.cast("double"))


def property_groups(cohort_facts: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """One row per group with n (facts with a value) and the distinct contributing subjects."""
    return (
        cohort_facts.where(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.countDistinct("subject").alias("subjects"))
    )


def large_groups(groups: DataFrame, limit: int = config.GROUP_SIZE_LIMIT) -> DataFrame:
    """Groups with strictly more than ``limit`` facts; only these are scored."""
    return groups.where(F.col("n") > limit)


def _ranked(facts: DataFrame, keys):
    valued = facts.where(F.col("value").isNotNull())
    order = [c for c in ("value", "subject", "lexical") if c in facts.columns and c not in keys]
    return group_slices(valued, list(keys), order, "quantiles")


def _quantiles_from(rows: DataFrame, slices: DataFrame, keys, ps, names, min_size: int) -> DataFrame:
    """Type-6 quantiles from numbered rows: each slice contributes the ranks it holds."""
    keys = list(keys)
    slices = slices.where(F.col("_n") > min_size)
    n = F.col("_n")
    wanted = []
    for p, name in zip(ps, names):
        pos = _position(n, p)
        wanted.append(F.struct(F.lit(name + "_lo").alias("which"), F.floor(pos).alias("r")))
        wanted.append(F.struct(F.lit(name + "_hi").alias("which"), F.ceil(pos).alias("r")))
    targets = (slices.select(*keys, "_n", "_first", "_off", "_cnt", F.explode(F.array(*wanted)).alias("t"))
               .where((F.col("t.r") > F.col("_off")) & (F.col("t.r") <= F.col("_off") + F.col("_cnt")))
               .select(*keys, "_n", F.col("t.which").alias("which"),
                       (F.col("_first") + F.col("t.r") - F.col("_off") - 1).alias("_rid")))
    picked = targets.join(rows.select("_rid", "value"), "_rid")
    aggs = [F.max(F.when(F.col("which") == f"{name}_{end}", F.col("value"))).alias(f"{name}_{end}")
            for name in names for end in ("lo", "hi")]
    stats = picked.groupBy(*keys, "_n").agg(*aggs)
    cols = []
    for p, name in zip(ps, names):
        pos = _position(F.col("_n"), p)
        lo, hi = F.col(name + "_lo"), F.col(name + "_hi")
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return stats.select(*keys, F.col("_n").cast("bigint").alias("n"), *cols)


def group_quantiles(facts: DataFrame, keys, ps=(0.25, 0.75), names=("q1", "q3"), min_size: int = 0) -> DataFrame:
    """Type-6 quantiles ``ps`` of the valued facts of each group with more than ``min_size`` of them.

    Returns (keys..., n, <names>...).  Uses the balanced ranking, so a hot group is
    spread over many tasks.
    """
    rows, slices = _ranked(facts, keys)
    return _quantiles_from(rows, slices, keys, ps, names, min_size)


def _fenced_slices(facts: DataFrame, keys, limit: int, k: float):
    """Numbered rows of the valued facts, the slices of scored groups, and their fences."""
    rows, slices = _ranked(facts, keys)
    quart = _quantiles_from(rows, slices, keys, (0.25, 0.75), ("q1", "q3"), limit)
    return rows, slices.where(F.col("_n") > limit), with_fences(quart, k)


def with_fences(quartiles: DataFrame, k: float = config.FENCE_K) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("lower", F.col("q1") - F.lit(k) * iqr).withColumn("upper", F.col("q3") + F.lit(k) * iqr)


def group_quartiles(facts: DataFrame, keys=GROUP_KEYS, limit: int = config.GROUP_SIZE_LIMIT) -> DataFrame:
    """Exact type-6 q1 and q3 of every group with more than ``limit`` valued facts."""
    _, _, fences = _fenced_slices(facts, keys, limit, config.FENCE_K)
    return fences.select(*keys, "n", "q1", "q3")


def iqr_fences(facts: DataFrame, keys=GROUP_KEYS, limit: int = config.GROUP_SIZE_LIMIT,
               k: float = config.FENCE_K) -> DataFrame:
    _, _, fences = _fenced_slices(facts, keys, limit, k)
    return fences.select(*keys, "n", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), "lower", "upper")


def iqr_outliers(facts: DataFrame, keys=GROUP_KEYS, limit: int = config.GROUP_SIZE_LIMIT,
                 k: float = config.FENCE_K, columns=("subject", "predicate", "lexical", "value")) -> DataFrame:
    """Facts strictly outside their group's fences: ``columns``, the other keys and the group statistics.

    The fences are joined on (partition, group) slices rather than on the group
    alone, so the join key of a hot group is spread like the rows themselves.
    """
    keys = list(keys)
    rows, slices, fences = _fenced_slices(facts, keys, limit, k)
    slice_fences = slices.select("_part", *keys).join(fences, keys)
    out = rows.join(slice_fences, ["_part", *keys]).where(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    return out.select(*columns, *[c for c in keys if c not in columns], *FENCE_COLUMNS)


def approx_iqr_outliers(facts: DataFrame, keys=GROUP_KEYS, limit: int = config.GROUP_SIZE_LIMIT,
                        k: float = config.FENCE_K, accuracy: int = 100_000) -> DataFrame:
    """Outliers with quartiles from a mergeable sketch, so no group is ever sorted in one task.

    ``percentile_approx`` reads each group's values at ``QUANTILE_STEPS`` even steps.  The
    order statistics on both sides of a quartile's position are taken from the nearest step
    and interpolated.  They are exact in groups of up to ``QUANTILE_STEPS`` / 4 facts and
    stay within 1% of the positions in larger ones.
    """
    keys = list(keys)
    valued = facts.where(F.col("value").isNotNull())
    steps = [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)]
    sketched = (valued.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("value", steps, accuracy).alias("_q"))
                .where(F.col("n") > limit))

    def quartile(share: float):
        place = _position(F.col("n"), share)

        def at(rank):
            return F.get("_q", F.round(QUANTILE_STEPS * (rank - 0.5) / F.col("n")).cast("int"))

        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (place - F.floor(place)) * (high - low)

    fences = with_fences(sketched.select(*keys, "n", quartile(0.25).alias("q1"), quartile(0.75).alias("q3")), k)
    cols = ["subject", "predicate", "lexical", "value", *[c for c in keys if c != "predicate"], *FENCE_COLUMNS]
    return valued.join(fences, keys).where(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(*cols)
