"""Choose a strategy and its cut-off: count the planted errors that each finds, and list what each cut-off flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.terms import decimal_value
from ..operators.outliers import iqr_outliers
from ..operators.ranking import materialize
from ..operators.triples import numeric_facts
from .pipeline import OutlierJob

ERRORS = {"times_1000": lambda v: v * 1000, "over_1000": lambda v: v / 1000, "sign": lambda v: -v}
ONE_IN = 300  # facts for each planted error of one kind
CUTOFFS = {"exact": (0.4, 0.6, 0.8), "hashing": (0.3, 0.45, 0.6), "vocabulary": (0.3, 0.45, 0.6)}


def planted_error(one_in: int = ONE_IN) -> Column:
    """The error planted in a fact, chosen by a checksum of its key; null for facts left as they are."""
    value = F.abs(decimal_value("lexical"))
    draw = F.crc32(F.concat("subject", F.lit("\t"), "predicate", F.lit("\t"), "lexical")) % one_in
    kind = reduce(lambda found, i: found.when(draw == i, list(ERRORS)[i]), range(1, len(ERRORS)), F.when(draw == 0, list(ERRORS)[0]))
    return F.when((value > 0) & (value < 1e300), kind)


def plant_errors(facts: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """The facts with some values a thousand times too large or small, or with the wrong sign."""
    error = planted_error(one_in)
    changed = [F.when(error == name, change(F.col("value"))) for name, change in ERRORS.items()]
    return facts.withColumn("value", F.coalesce(*changed, "value"))


def _count_errors(facts: DataFrame, one_in: int, out: str) -> DataFrame:
    """(``error``, ``out``, ``facts``): one row per kind of error, also when there is none."""
    marked = facts.select(planted_error(one_in).alias("error"))
    totals = marked.agg(F.count("*").alias("facts"), *(F.count_if(F.col("error") == name).alias(name) for name in ERRORS))
    each = F.array(*(F.struct(F.lit(name).alias("error"), F.col(name).alias(out)) for name in ERRORS))
    return totals.select("facts", F.inline(each))


def planted_error_recall(triples: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """How many planted errors of each kind every strategy flags, and how many facts it flags in all.

    ``global`` compares a value with all values of its property, without cohorts.
    """
    facts = materialize(plant_errors(numeric_facts(triples), one_in), "facts_with_errors")
    exact = OutlierJob(triples, "exact")
    exact.facts = facts
    flagged = {name: (exact if name == "exact" else exact.with_strategy(name)).outliers for name in config.STRATEGIES}
    flagged["global"] = iqr_outliers(facts, ("predicate",))
    found = reduce(DataFrame.unionByName, (_count_errors(rows, one_in, "found").withColumn("strategy", F.lit(name)) for name, rows in flagged.items()))
    planted = _count_errors(facts, one_in, "planted").drop("facts")
    return found.join(planted, "error").select(
        "strategy", "error", "planted", "found", F.try_divide("found", "planted").alias("recall"), F.col("facts").alias("flagged"))


def outliers_by_threshold(triples: DataFrame, cutoffs: dict[str, tuple[float, ...]] = CUTOFFS) -> DataFrame:
    """The facts that each strategy flags at each of its similarity cut-offs, with the fences they break.

    Facts and profiles are read once.  Pairs are searched once for each strategy that works by
    distance, since those below the largest cut-off include all others.  The strategy and cut-off
    are part of a group's key, so one ranking of the facts scores every run.
    """
    job, runs = OutlierJob(triples, "exact"), []
    for strategy, values in cutoffs.items():
        widest = job.with_strategy(strategy, max(values))
        for cutoff in values:
            run = job.with_strategy(strategy, cutoff)
            if strategy != "exact":
                run.profile_pairs = widest.profile_pairs.where(F.col("distance") < F.lit(float(cutoff)))
            runs.append(run.cohorts.select("subject", "cohort_id", F.lit(strategy).alias("strategy"),
                                           F.lit(float(cutoff)).alias("threshold")))
    facts = job.facts.join(reduce(DataFrame.unionByName, runs), "subject")
    return iqr_outliers(facts, ("strategy", "threshold", "cohort_id", "predicate")).select(
        "strategy", "threshold", "subject", "predicate", "lexical", "value", "cohort_id", "n", "lower", "upper")
