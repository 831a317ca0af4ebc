"""Closed neighbourhoods, cohorts of equal neighbourhoods, and facts keyed by cohort.

N[s] is s plus every subject similar to it.  Subjects s and t share a cohort
exactly when N[s] = N[t]; cohorts never overlap, and a chain A-B-C with A and C
dissimilar gives three cohorts (this is not connected components).

Everything is computed on profiles.  With PN(P) the set of profiles similar to P
(P included), a subject of P has N[s] = the members of PN(P), so two subjects share
a cohort exactly when their profiles have equal PN sets.  A cohort is named by its
member that sorts first, which is the smallest profile name in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def profile_neighbourhoods(profile_pairs: DataFrame, profiles: DataFrame, with_self_pairs: bool) -> DataFrame:
    """(profile, neighbours) with the sorted profile names of PN(P).

    ``with_self_pairs`` is true for the exact strategy, where a subject is always
    similar to itself and so every profile is kept.  Without self-pairs (distance
    and LSH strategies) a profile is kept when it has two or more subjects (they
    are partners of each other) or a partner profile; it is then part of its own
    neighbourhood.
    """
    p = profile_pairs.select("p1", "p2")
    if with_self_pairs:
        return p.groupBy(F.col("p1").alias("profile")).agg(F.array_sort(F.collect_set("p2")).alias("neighbours"))
    others = p.where(F.col("p1") != F.col("p2"))
    crowded = profiles.where(F.col("subjects") >= 2).select(F.col("profile").alias("p1"), F.col("profile").alias("p2"))
    kept = others.unionByName(crowded)
    own = kept.select("p1", F.col("p1").alias("p2"))
    return (kept.unionByName(own).groupBy(F.col("p1").alias("profile"))
            .agg(F.array_sort(F.collect_set("p2")).alias("neighbours")))


def profile_cohorts(neighbourhoods: DataFrame, profiles: DataFrame) -> DataFrame:
    """(profile, cohort_id, cohort_size): profiles with equal neighbourhoods form one cohort.

    ``neighbourhoods`` holds (profile, neighbours), where ``neighbours`` is any sorted
    array that is equal for two profiles exactly when their neighbourhoods are: the
    neighbour profiles themselves, or the keys of
    :func:`~kgfence.operators.similarity.exact_neighbourhood_keys`.  Grouping on the
    array is exact (no hash of the set stands in for it), and its entries are
    profiles or groups of them, whose number does not grow with subjects.
    """
    sized = neighbourhoods.join(profiles.select("profile", "subjects"), "profile")
    groups = sized.groupBy("neighbours").agg(
        F.min("profile").alias("cohort_id"), F.sum("subjects").alias("cohort_size"))
    return sized.join(groups, "neighbours").select("profile", "cohort_id", F.col("cohort_size").cast("bigint"))


def subject_cohorts(members: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(subject, cohort_id, cohort_size) from (subject, profile) members and profile cohorts."""
    return members.join(cohorts, "profile").select("subject", "cohort_id", "cohort_size")


def subject_neighbourhoods(members: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """N[s] for every subject, as a sorted array of subject names.

    The arrays are as large as the neighbourhoods themselves; the pipelines never
    build them and work on profile neighbourhoods instead.
    """
    per_profile = (
        neighbourhoods.select("profile", F.explode("neighbours").alias("q"))
        .join(members.select(F.col("profile").alias("q"), F.col("subject").alias("t")), "q")
        .groupBy("profile").agg(F.array_sort(F.collect_list("t")).alias("neighbours"))
    )
    return (members.join(per_profile, "profile")
            .select("subject", "neighbours", F.size("neighbours").cast("int").alias("size")))


def cohort_facts(facts: DataFrame, subject_cohort: DataFrame) -> DataFrame:
    """Each subject's own facts keyed by its cohort (a subject brings only its own facts)."""
    return facts.join(subject_cohort.select("subject", "cohort_id"), "subject").select(
        "subject", "predicate", "lexical", "value", "cohort_id")



def cohort_predicates(cohort_facts_df: DataFrame) -> DataFrame:
    return cohort_facts_df.groupBy("cohort_id", "predicate").agg(F.count("*").alias("facts"))


def profile_components(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """(``profile``, ``component``): the smallest profile reachable over the edges (``p1``, ``p2``)."""
    linked = connected_components(edges, "p1", "p2").withColumnRenamed("node", "profile")
    return profiles.select("profile").join(linked, "profile", "left").select(
        "profile", F.coalesce("component", "profile").alias("component"))


def cohort_stability(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many subjects and cohorts keep their membership between two cohort tables.

    ``before`` and ``after`` hold (subject, cohort_id) for two versions of a graph.
    A subject keeps its cohort when its cohort has the same members in both.  That
    holds exactly when |B ∩ A| = |B| = |A| for its cohorts B and A, and |B ∩ A| is
    the number of subjects in both versions with the same (B, A) pair, so no member
    list is built.  Cohort names may differ between the versions.

    Returns one row: subjects_before, subjects_after, kept_subjects, cohorts_before,
    cohorts_after, kept_cohorts.
    """
    b = before.select("subject", F.col("cohort_id").alias("_cb"))
    a = after.select("subject", F.col("cohort_id").alias("_ca"))
    nb = b.groupBy("_cb").agg(F.count("*").alias("_nb"))
    na = a.groupBy("_ca").agg(F.count("*").alias("_na"))
    kept = (b.join(a, "subject").groupBy("_cb", "_ca").agg(F.count("*").alias("_n"))
            .join(nb, "_cb").join(na, "_ca")
            .where((F.col("_n") == F.col("_nb")) & (F.col("_n") == F.col("_na"))))
    tagged = (nb.select(F.lit("before").alias("_k"), F.col("_nb").alias("_n"))
              .unionByName(na.select(F.lit("after").alias("_k"), F.col("_na").alias("_n")))
              .unionByName(kept.select(F.lit("kept").alias("_k"), "_n")))
    out = []
    for kind in ("before", "after", "kept"):
        out.append(F.coalesce(F.sum(F.when(F.col("_k") == kind, F.col("_n"))), F.lit(0)).cast("bigint")
                   .alias("subjects_" + kind if kind != "kept" else "kept_subjects"))
    for kind in ("before", "after", "kept"):
        out.append(F.count(F.when(F.col("_k") == kind, 1)).cast("bigint")
                   .alias("cohorts_" + kind if kind != "kept" else "kept_cohorts"))
    return tagged.agg(*out)
