"""Put the outliers to use: clean a graph, screen what is about to join it, and check flags against later edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import local_name
from ..operators import outliers as O
from ..operators.ranking import materialize
from ..operators.triples import FACT_COLUMNS, carries_number, numeric_facts
from .pipeline import OutlierJob

FACT_KEY = ("subject", "predicate", "lexical")


def trace_outliers(triples: DataFrame, outliers: DataFrame) -> DataFrame:
    """Every triple with ``lower`` and ``upper``, the fences that its fact breaks; null for all others.

    One flagged fact may stand for several rows: repeats, other datatypes, or other IRIs with
    the same local names.  Rows that the fact extraction leaves out are behind no fact, even
    if their text is the same.
    """
    flagged = outliers.select(*(F.col(c).alias(f"_{c}") for c in FACT_KEY), "lower", "upper")
    behind = (carries_number() & (local_name("subject") == F.col("_subject")) & (local_name("predicate") == F.col("_predicate"))
              & (F.col("object") == F.col("_lexical")))
    return triples.join(flagged, behind, "left").drop(*(f"_{c}" for c in FACT_KEY))


def split_outliers(triples: DataFrame, outliers: DataFrame, clean_path: str, review_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the triples behind no flagged fact to one table and the others, with their fences, to another.

    Both come from one stored trace, so each input row is in exactly one of them.
    """
    traced = materialize(trace_outliers(triples, outliers), "traced_triples")
    traced.where("lower is null").drop("lower", "upper").write.mode("overwrite").parquet(clean_path)
    traced.where("lower is not null").write.mode("overwrite").parquet(review_path)
    spark = triples.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(review_path)


def judge_facts(placed: DataFrame, fences: DataFrame) -> DataFrame:
    """Facts with a ``cohort_id`` and their ``status``: outlier, plausible, or unscored without value or fences."""
    judged = placed.join(fences.select(*O.GROUP_KEYS, "lower", "upper"), list(O.GROUP_KEYS), "left")
    scored = F.col("value").isNotNull() & F.col("lower").isNotNull()
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    status = F.when(~scored, "unscored").when(outside, "outlier").otherwise("plausible")
    return judged.withColumns({"status": status, **{c: F.when(scored, F.col(c)) for c in ("lower", "upper")}})


def screen_triples(graph: DataFrame, incoming: DataFrame) -> DataFrame:
    """Judge the numeric facts of ``incoming`` triples within the graph they are about to join.

    Types, cohorts and groups are those of both tables together.  Returns the incoming facts
    with ``status`` (outlier, plausible or unscored) and the fences of their group.  Quartiles
    are computed only for the groups that incoming facts fall into, from all facts there.
    """
    arriving = materialize(numeric_facts(incoming), "incoming_facts")
    job = OutlierJob(graph.select(*incoming.columns).unionByName(incoming), "exact")
    placed = materialize(arriving.join(job.cohorts.select("subject", "cohort_id"), "subject", "left"), "incoming_cohorts")
    touched = placed.where("cohort_id is not null and value is not null").select(*O.GROUP_KEYS).distinct()
    fences = O.iqr_fences(job.cohort_facts.join(touched, list(O.GROUP_KEYS), "left_semi"), limit=job.limit, k=job.k)
    return judge_facts(placed, fences).select(*FACT_COLUMNS, "status", "lower", "upper")


def flag_corrections(triples: DataFrame, edited: DataFrame) -> DataFrame:
    """Per property, how many scored and flagged facts of ``triples`` are gone from the ``edited`` graph.

    ``precision`` is the share of flagged facts that were removed, ``recall`` the share of
    removed facts that had been flagged.  The three tables of facts meet in one aggregation.
    """
    job = OutlierJob(triples, "exact")
    job.cohort_facts = materialize(job.cohort_facts, "cohort_facts")
    scored = job.cohort_facts.where("value is not null").join(job.large_groups, list(O.GROUP_KEYS), "left_semi")
    kinds = {"scored": scored, "flagged": job.outliers, "left": numeric_facts(edited)}
    seen = None
    for kind, facts in kinds.items():
        rows = facts.select(*FACT_KEY, *(F.lit(k == kind).alias(k) for k in kinds))
        seen = rows if seen is None else seen.unionByName(rows)
    facts = seen.groupBy(*FACT_KEY).agg(*(F.max(k).alias(k) for k in kinds)).where("scored")
    gone = ~F.col("left")
    counts = facts.groupBy("predicate").agg(
        F.count("*").alias("scored"), F.count_if("flagged").alias("flagged"), F.count_if(gone).alias("removed"),
        F.count_if(gone & F.col("flagged")).alias("flagged_removed"))
    return counts.withColumn("precision", F.try_divide("flagged_removed", "flagged")).withColumn(
        "recall", F.try_divide("flagged_removed", "removed"))
