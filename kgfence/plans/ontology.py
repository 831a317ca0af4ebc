"""The class hierarchy: every class with its ancestors, and the types that follow for the graph's subjects."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators.ranking import materialize
from ..sources.ntriples import TRIPLE_COLUMNS


def class_ancestors(classes: DataFrame) -> DataFrame:
    """Transitive closure of ``parent_iri`` by breadth-first rounds of joins.

    Round d joins the pairs first reached at distance d with the parent edges and
    keeps the pairs not reached before, so each pair gets its fewest steps and a
    cycle ends the walk instead of looping.  Rounds equal the hierarchy's depth.
    """
    edges = (classes.where(F.col("parent_iri").isNotNull())
             .select(F.col("class_iri").alias("via"), F.col("parent_iri").alias("next")).distinct())
    frontier = edges.select(F.col("via").alias("class_iri"), F.col("next").alias("ancestor_iri"),
                            F.lit(1).alias("distance"))
    found = materialize(frontier, "ancestors_1")
    frontier = found
    for depth in count(2):
        step = (frontier.join(edges, frontier.ancestor_iri == edges.via)
                .select("class_iri", F.col("next").alias("ancestor_iri")).distinct())
        new = step.join(found.select("class_iri", "ancestor_iri"), ["class_iri", "ancestor_iri"], "left_anti")
        new = materialize(new.withColumn("distance", F.lit(depth)), f"ancestors_{depth}")
        if new.limit(1).count() == 0:
            return found.select("class_iri", "ancestor_iri", F.col("distance").cast("int"))
        found = materialize(found.unionByName(new), f"ancestors_upto_{depth}")
        frontier = new


def implied_types(triples: DataFrame, classes: DataFrame) -> DataFrame:
    """(``subject``, ``class_iri``): the ancestors of each subject's stated classes that are not stated themselves.

    Terms are compared as full IRIs.  The closure has a few rows for each class, so Spark
    joins it without moving the types; a class that most subjects have adds no hot key.
    """
    stated = triples.where(F.col("predicate") == config.RDF_TYPE).select("subject", F.col("object").alias("class_iri")).distinct()
    ancestors = class_ancestors(classes).select("class_iri", "ancestor_iri")
    implied = stated.join(ancestors, "class_iri").select("subject", F.col("ancestor_iri").alias("class_iri")).distinct()
    return implied.join(stated, ["subject", "class_iri"], "left_anti")


def with_types(triples: DataFrame, types: DataFrame) -> DataFrame:
    """The triples and one type triple for each row of ``types`` (``subject``, ``class_iri``)."""
    nothing = F.lit(None).cast("string")
    added = types.select("subject", F.lit(config.RDF_TYPE).alias("predicate"), F.col("class_iri").alias("object"),
                         F.lit("iri").alias("object_kind"), nothing.alias("datatype"), nothing.alias("lang"))
    return triples.select(*TRIPLE_COLUMNS).unionByName(added)
