"""Merge resources that the graph declares to be the same, so that their facts are judged as one subject's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators.components import connected_components
from ..operators.ranking import materialize
from .changes import distinct_triples


def _is_link(same_as: str):
    return F.col("predicate").eqNullSafe(same_as)


def same_resources(triples: DataFrame, same_as: str = config.SAME_AS) -> DataFrame:
    """(``resource``, ``representative``) of every resource that a link joins to another.

    Links hold in both directions and through any number of steps.  The representative is the
    member that is the subject of the most distinct triples other than links, the first in code
    point order among equals.  Links without a subject or object join nothing.

    Triples are counted only where several members of a set are subjects at all; elsewhere the
    one that is, or the first in order, is the representative.
    """
    links = triples.where(_is_link(same_as)).select(F.col("subject").alias("a"), F.col("object").alias("b"))
    members = materialize(connected_components(links).withColumnRenamed("node", "subject"), "linked_resources")
    facts = triples.where(~_is_link(same_as))
    described = materialize(members.join(facts.select("subject").distinct(), "subject", "left_semi"), "described_resources")
    contested = described.groupBy("component").count().where("count > 1")
    rivals = materialize(described.join(contested, "component", "left_semi").select("subject"), "rival_resources")
    sizes = distinct_triples(facts.join(rivals, "subject", "left_semi")).groupBy("subject").count()
    sized = described.join(sizes, "subject", "left").select("component", "subject", F.coalesce("count", F.lit(1)).alias("count"))
    order = F.struct((-F.col("count")).alias("fewer"), "subject")
    first = (sized.unionByName(members.select("component", "subject", F.lit(0).alias("count")))
             .groupBy("component").agg(F.min(order)["subject"].alias("representative")))
    return members.join(first, "component").select(F.col("subject").alias("resource"), "representative")


def merge_resources(triples: DataFrame, same: DataFrame, same_as: str = config.SAME_AS) -> DataFrame:
    """Distinct triples with each resource replaced by its representative, and without the links.

    Subjects are always replaced, objects unless they are literals.  Many linked resources occur
    in links only.  Those are left out first, so the triples need not be moved to meet them.
    """
    facts = triples.where(~_is_link(same_as))
    moved = same.where("resource != representative")
    names_resource = ~F.lower(F.trim("object_kind")).eqNullSafe("literal")

    def occurring(column: str, rows: DataFrame) -> DataFrame:
        used = rows.select(F.col(column).alias("resource")).distinct()
        return materialize(moved.join(used, "resource", "left_semi"), f"moved_{column}s").select(
            F.col("resource").alias(f"_{column[0]}"), F.col("representative").alias(f"_{column}"))

    merged = (facts.join(occurring("subject", facts), F.col("subject") == F.col("_s"), "left")
              .join(occurring("object", facts.where(names_resource)), (F.col("object") == F.col("_o")) & names_resource, "left")
              .withColumns({"subject": F.coalesce("_subject", "subject"), "object": F.coalesce("_object", "object")}))
    return distinct_triples(merged)
