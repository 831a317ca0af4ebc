"""Types for subjects without any, read from the properties they have (after Paulheim and Bizer, 2013).

Each property votes for the types of the typed subjects that have it, and weighs more the
further their types are from those of all typed subjects.  Subjects with the same properties
get the same types, so votes are counted once for each distinct set of properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.terms import local_name
from .features import subject_type_sets
from .ranking import materialize

NO_WEIGHT = 1e-20


def _counts(types: DataFrame, *keys: str) -> DataFrame:
    """How many rows have each type; the null type stands for all rows."""
    each = types.select(*keys, F.explode(F.concat("types", F.array(F.lit(None).cast("string")))).alias("type"))
    return each.groupBy(*keys, "type").agg(F.count("*").alias("n"))


def property_votes(used: DataFrame, typed: DataFrame) -> DataFrame:
    """(``property``, ``type``, ``weight``, ``share``): the share of a property's typed subjects that have the type.

    ``used`` has distinct (``subject``, ``property``) rows, ``typed`` (``subject``, ``types``).
    The null type has share 1.  Types that no subject with the property has add their squared
    share to the weight.  That part is summed in whole numbers, so a property that says nothing
    weighs exactly nothing.
    """
    totals = materialize(_counts(typed).withColumn("square", F.col("n").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)")), "type_counts")
    subjects = totals.where("type is null").select(F.col("n").alias("subjects"), F.lit(True).alias("_all"))
    squares = totals.where("type is not null").agg(F.sum("square").alias("squares"), F.lit(True).alias("_all"))
    overall = subjects.join(squares, "_all").first()
    if overall is None:
        return used.select("property", F.lit("").alias("type"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("share")).where("false")
    counts = materialize(_counts(used.join(typed, "subject"), "property"), "property_types")
    having = counts.where("type is null").select("property", F.col("n").alias("having"))
    shares = counts.where("type is not null").join(having, "property").withColumn("share", F.col("n") / F.col("having"))
    compared = shares.join(totals.select("type", F.col("n").alias("total"), "square"), "type")
    difference = F.col("total") / F.lit(overall.subjects) - F.col("share")
    unseen = (F.lit(overall.squares) - F.sum("square")).cast("double") / F.lit(float(overall.subjects) ** 2)
    weight = F.sum(difference * difference) + unseen
    weights = compared.groupBy("property").agg(F.when(weight >= NO_WEIGHT, weight).otherwise(0.0).alias("weight"))
    votes = shares.select("property", "type", "share").unionByName(
        having.select("property", F.lit(None).cast("string").alias("type"), F.lit(1.0).alias("share")))
    return votes.join(weights.where("weight > 0"), "property").select("property", "type", "weight", "share")


def missing_types(triples: DataFrame, least: float = 0.5) -> DataFrame:
    """(``subject``, ``type``, ``confidence``) for subjects without a type, where confidence is above ``least``."""
    used = materialize(
        triples.where(F.col("predicate") != config.RDF_TYPE)
        .select(local_name("subject").alias("subject"), local_name("predicate").alias("property"))
        .where("subject is not null").distinct(), "subject_properties")
    typed = materialize(subject_type_sets(triples).where("subject is not null"), "typed_subjects")
    votes = materialize(property_votes(used, typed), "property_votes")
    untyped = materialize(used.join(typed, "subject", "left_anti").groupBy("subject").agg(
        F.array_sort(F.collect_set("property")).alias("properties")), "untyped_subjects")
    kinds = untyped.groupBy("properties").agg(F.min("subject").alias("kind"))
    scores = materialize(kinds.select("kind", F.explode("properties").alias("property")).join(votes, "property")
                         .groupBy("kind", "type").agg(F.sum(F.col("weight") * F.col("share")).alias("score")), "type_scores")
    whole = scores.where("type is null").select("kind", F.col("score").alias("whole"))
    likely = (scores.where("type is not null").join(whole, "kind")
              .select("kind", "type", (F.col("score") / F.col("whole")).alias("confidence")).where(F.col("confidence") > least))
    return untyped.join(kinds, "properties").join(likely, "kind").select("subject", "type", "confidence")
