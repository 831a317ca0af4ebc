"""Connected components of an undirected graph, in rounds of large-star and small-star steps.

A large-star step links every node's larger neighbours to the smallest node it knows; a
small-star step does the same for the smaller neighbours.  Paths shorten by a factor each
round, so a chain of a thousand nodes settles in a few rounds (Kiveris et al., 2014).  A
component that has become a star around its smallest node is finished and takes no part in
later rounds, so these cost as much as what is still open.  The edges of each round are
written to the checkpoint folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _open_stars(edges: DataFrame) -> DataFrame:
    """The ``v`` whose star is not a whole component: some node of it also has edges elsewhere.

    In a finished star every ``u`` has one edge and is no one's ``v``, and ``v`` is no one's ``u``.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    joints = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 or up = 1 and down > 0")
    joints = materialize(joints.select("node"), "component_joints")
    touched = [edges.join(joints, F.col(end) == F.col("node"), "left_semi").select("v") for end in ("u", "v")]
    return materialize(touched[0].union(touched[1]).distinct(), "open_components")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge: (``node``, ``component``).

    ``component`` is the smallest node that can be reached.  Self-loops, repeated edges
    and nulls add nothing; a node without edges is not returned.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = materialize(edges, "component_edges")
    stars = edges.limit(0)
    while not edges.isEmpty():
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        nearest = _smallest_neighbour(large)
        small = (large.join(nearest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small, "component_edges")
        unfinished = _open_stars(edges)
        stars = stars.unionByName(edges.join(unfinished, "v", "left_anti"))
        edges = materialize(edges.join(unfinished, "v", "left_semi").select("u", "v"), "component_edges")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
