"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``triples``, ``nt_lines``, ``triple_changes``, ``ontology_classes``) and returns a
DataFrame; nothing is collected.  They are thin compositions of the operators and
of :class:`~kgfence.plans.pipeline.OutlierJob`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.terms import local_name
from ..operators import features as FT
from ..operators import outliers as O
from ..operators import similarity as S
from ..operators import triples as T
from ..operators.cohorts import cohort_predicates as _cohort_predicates
from ..operators.cohorts import cohort_stability as _cohort_stability
from ..operators.cohorts import profile_components
from ..operators.ranking import materialize
from ..operators.ranking import scratch_path
from ..operators.type_prediction import missing_types
from ..sources import ntriples as NT
from . import history as H
from . import ingest as I
from . import screening as SC
from .evaluation import outliers_by_threshold
from .evaluation import planted_error_recall as _planted_error_recall
from .identity import merge_resources, same_resources
from .ontology import class_ancestors as _class_ancestors
from .ontology import implied_types, with_types
from .pipeline import OutlierJob
from .tables import NT_LINES, ONTOLOGY_CLASSES, TRIPLE_CHANGES, read_table, read_triples, table_path

def _job(spark: SparkSession, folder: str, strategy: str = "exact", **kw) -> OutlierJob:
    return OutlierJob(read_triples(spark, folder), strategy=strategy, **kw)


# --- row filters -----------------------------------------------------------------------

def literal_triples(spark, folder):
    return T.literal_triples(read_triples(spark, folder))


def numeric_datatype_triples(spark, folder):
    return T.numeric_datatype_triples(read_triples(spark, folder))


def exclude_predicates(spark, folder):
    return T.exclude_predicates(read_triples(spark, folder))


def numeric_lexical_triples(spark, folder):
    return T.numeric_lexical_triples(read_triples(spark, folder))


def hypernym_triples(spark, folder):
    return T.hypernym_triples(read_triples(spark, folder))


def type_triples(spark, folder):
    return T.type_triples(read_triples(spark, folder))


def local_names(spark, folder):
    return T.local_names(read_triples(spark, folder))


def numeric_facts(spark, folder):
    return T.numeric_facts(read_triples(spark, folder))


def subject_predicates(spark, folder):
    return T.subject_predicates(read_triples(spark, folder))


def subject_fact_sets(spark, folder):
    return T.subject_fact_sets(T.numeric_facts(read_triples(spark, folder)))


def malformed_numeric_literals(spark, folder):
    return T.malformed_numeric_literals(read_triples(spark, folder))


def local_name_collisions(spark, folder):
    return T.local_name_collisions(read_triples(spark, folder))


def validate_triples(spark, folder):
    """Store the well-formed triples and, apart from them, those that break a rule; return the latter."""
    _, quarantined = I.store_valid_triples(read_triples(spark, folder), scratch_path(spark, "clean_triples"),
                                           scratch_path(spark, "invalid_triples"))
    return quarantined


# --- features --------------------------------------------------------------------------

def subject_type_sets(spark, folder):
    return FT.subject_type_sets(read_triples(spark, folder))


def subject_hypernym_sets(spark, folder):
    return FT.subject_hypernym_sets(read_triples(spark, folder))


def subject_features(spark, folder):
    return FT.subject_features(read_triples(spark, folder))


def eligible_subjects(spark, folder):
    job = _job(spark, folder)
    return job.members.select("subject")


def feature_profiles(spark, folder):
    return _job(spark, folder).profiles.select("features", F.col("subjects").cast("bigint"))


def feature_vocabulary(spark, folder):
    return _job(spark, folder, "vocabulary").vocabulary


def vocabulary_features(spark, folder):
    job = _job(spark, folder, "vocabulary")
    return job.members.join(job.profile_sets, "profile").select("subject", F.col("indices").cast("array<int>"))


def hashed_features(spark, folder):
    job = _job(spark, folder, "hashing")
    return job.members.join(job.profile_sets, "profile").select(
        "subject", F.col("indices").cast("array<int>").alias("buckets"))


def minhash_signatures(spark, folder):
    job = _job(spark, folder, "vocabulary")
    return job.members.join(job.signatures, "profile").select("subject", "h0", "h1", "h2")


def strip_supertypes(spark, folder):
    job = _job(spark, folder)
    return FT.strip_supertypes(job.eligible_features)


# --- similarity ------------------------------------------------------------------------

def exact_similarity_join(spark, folder):
    return _job(spark, folder, "exact").subject_pairs()


def distance_similarity_join(spark, folder):
    return _job(spark, folder, "lossless").subject_pairs()


def lsh_similarity_join_vocabulary(spark, folder):
    return _job(spark, folder, "vocabulary").subject_pairs()


def lsh_similarity_join_hashing(spark, folder):
    return _job(spark, folder, "hashing").subject_pairs()


def _table_recall(spark: SparkSession, folder: str, tables: tuple[int, ...]) -> DataFrame:
    """Share of lossless similar pairs that each MinHash join finds with each number of hash tables.

    Counted on profile pairs weighted by the subject pairs each stands for, so no subject
    pairs are built.  One join with the most tables serves all numbers: a pair is found
    with n tables if the first table in which it agrees is among the first n.
    """
    job = OutlierJob(read_triples(spark, folder), "lossless", hash_tables=max(tables))
    truth = _weighted_pairs(job, F.lit(True).alias("similar"), F.lit(None).cast("int").alias("table"))
    parts = [spark.createDataFrame([(m, 0) for m in ("vocabulary", "hashing")], "method string, w bigint")]
    for method in ("vocabulary", "hashing"):
        found = _weighted_pairs(job.with_strategy(method), F.lit(False).alias("similar"), "table")
        parts.append(truth.unionByName(found).withColumn("method", F.lit(method)))
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    per_pair = tagged.groupBy("method", "p1", "p2").agg(
        F.max("w").alias("w"), F.coalesce(F.max("similar"), F.lit(False)).alias("similar"), F.min("table").alias("table"))
    found = F.coalesce(F.col("table") < F.col("tables"), F.lit(False))
    counted = per_pair.withColumn("tables", F.explode(F.array(*map(F.lit, tables)))).groupBy("method", "tables").agg(
        *(F.coalesce(F.sum(F.when(seen, F.col("w"))), F.lit(0)).cast("bigint").alias(name) for name, seen in (
            ("lossless_pairs", F.col("similar")), ("found_pairs", found), ("true_pairs", found & F.col("similar")))))
    return counted.withColumn("recall", F.when(F.col("lossless_pairs") == 0, F.lit(1.0))
                              .otherwise(F.col("true_pairs") / F.col("lossless_pairs")))


def lsh_pair_recall(spark, folder):
    """Share of lossless similar pairs that each MinHash join finds."""
    return _table_recall(spark, folder, (config.MINHASH_TABLES,)).drop("tables")


def minhash_table_recall(spark, folder, tables: tuple[int, ...] = (1, 3, 10, 30, 100)):
    """The same share with more or fewer hash tables, to choose their number by."""
    return _table_recall(spark, folder, tables)


def _weighted_pairs(job: OutlierJob, *columns) -> DataFrame:
    """Profile pairs with ``columns``, weighted by the number of distinct-subject pairs they stand for."""
    sizes = job.profiles.select("profile", "subjects")
    p = (job.profile_pairs.select("p1", "p2", *columns)
         .join(sizes.select(F.col("profile").alias("p1"), F.col("subjects").alias("s1")), "p1")
         .join(sizes.select(F.col("profile").alias("p2"), F.col("subjects").alias("s2")), "p2"))
    w = F.when(F.col("p1") == F.col("p2"), F.col("s1") * (F.col("s1") - 1)).otherwise(F.col("s1") * F.col("s2"))
    return p.withColumn("w", w).where(F.col("w") > 0).drop("s1", "s2")


def profile_pairs(spark, folder):
    """Similar pairs of feature sets under every strategy, with the subject pairs that each stands for.

    This is the compact form of the subject-pair joins: its size does not depend on how
    many subjects share a feature set.
    """
    job = _job(spark, folder, "exact")
    parts = []
    for name in config.STRATEGIES:
        score = F.col("similarity") if name == "exact" else 1 - F.col("distance")
        parts.append(job.with_strategy(name).profile_pairs.select(
            F.lit(name).alias("strategy"), "p1", "p2", score.alias("similarity")))
    pairs = reduce(DataFrame.unionByName, parts)
    for i in ("1", "2"):
        pairs = pairs.join(job.profiles.select(
            F.col("profile").alias(f"p{i}"), F.col("features").alias(f"features{i}"),
            F.col("subjects").cast("bigint").alias(f"subjects{i}")), f"p{i}")
    with_itself = (F.col("p1") == F.col("p2")) & (F.col("strategy") != "exact")
    stands_for = F.col("subjects1") * (F.col("subjects2") - F.when(with_itself, 1).otherwise(0))
    return pairs.withColumn("pairs", stands_for).where("pairs > 0").select(
        "strategy", "features1", "features2", "subjects1", "subjects2", "pairs", "similarity",
        S.containment_relation(F.col("features1"), F.col("features2")).alias("relation"))


def containment_pairs(spark, folder):
    job = _job(spark, folder, "exact")
    rel = S.containment_pairs(job.profile_pairs, job.profiles)
    return S.subject_pairs(rel, job.members, "relation", keep_self=True)


def similarity_components(spark, folder):
    job = _job(spark, folder, "exact")
    edges = S.exact_component_edges(job.profiles, job.min_similarity)
    comp = profile_components(edges, job.profiles)
    sizes = (comp.join(job.profiles.select("profile", "subjects"), "profile")
             .groupBy("component").agg(F.sum("subjects").cast("bigint").alias("size")))
    return (job.members.join(comp, "profile").join(sizes, "component")
            .select("subject", "component", "size"))


# --- cohorts ---------------------------------------------------------------------------

def neighbourhoods(spark, folder):
    return _job(spark, folder, "exact").subject_neighbourhoods()


def cohorts(spark, folder):
    return _job(spark, folder, "exact").cohorts


def cohorts_lossless(spark, folder):
    return _job(spark, folder, "lossless").cohorts


def cohort_facts(spark, folder):
    return _job(spark, folder, "exact").cohort_facts


def cohort_predicates(spark, folder):
    return _cohort_predicates(_job(spark, folder, "exact").cohort_facts)


def property_groups(spark, folder):
    return _job(spark, folder, "exact").groups


def large_groups(spark, folder):
    return _job(spark, folder, "exact").large_groups


def group_quartiles(spark, folder):
    return _job(spark, folder, "exact").fences.select("cohort_id", "predicate", "n", "q1", "q3")


def iqr_fences(spark, folder):
    return _job(spark, folder, "exact").fences


# --- outliers --------------------------------------------------------------------------

def outliers_exact(spark, folder):
    return _job(spark, folder, "exact").outliers


def outliers_lossless(spark, folder):
    return _job(spark, folder, "lossless").outliers


def outliers_vocabulary(spark, folder):
    return _job(spark, folder, "vocabulary").outliers


def outliers_hashing(spark, folder):
    return _job(spark, folder, "hashing").outliers


def outliers_exact_iri_identity(spark, folder):
    return _job(spark, folder, "exact", identity="iri").outliers


def outliers_exact_stripped(spark, folder):
    return _job(spark, folder, "exact", strip_generic=True).outliers


def approx_iqr_outliers(spark, folder):
    job = _job(spark, folder, "exact")
    return O.approx_iqr_outliers(job.cohort_facts, O.GROUP_KEYS, job.limit, job.k)


def global_predicate_outliers(spark, folder):
    facts = T.numeric_facts(read_triples(spark, folder))
    return O.iqr_outliers(facts, ("predicate",))


# --- reports ---------------------------------------------------------------------------

def _report_job(spark: SparkSession, folder: str) -> OutlierJob:
    """An exact job whose cohort facts are stored, since reports read them several times."""
    job = _job(spark, folder, "exact")
    job.cohort_facts = materialize(job.cohort_facts, "cohort_facts")
    return job


def cohort_summary(spark, folder):
    job = _report_job(spark, folder)
    members = job.cohorts.groupBy("cohort_id").agg(F.count("*").alias("subjects"))
    valued = job.cohort_facts.where(F.col("value").isNotNull())
    facts = valued.groupBy("cohort_id").agg(F.count("*").alias("facts"),
                                            F.countDistinct("predicate").alias("predicates"))
    scored = job.large_groups.groupBy("cohort_id").agg(F.count("*").alias("scored_groups"))
    flagged = job.outliers.groupBy("cohort_id").agg(F.count("*").alias("outliers"))
    out = members.join(facts, "cohort_id", "left").join(scored, "cohort_id", "left").join(flagged, "cohort_id", "left")
    return out.select("cohort_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("subjects", "facts", "predicates", "scored_groups", "outliers")])


def outlier_summary_by_predicate(spark, folder):
    job = _report_job(spark, folder)
    scored = job.large_groups.groupBy("predicate").agg(
        F.count("*").alias("scored_groups"), F.sum("n").alias("scored_facts"))
    flagged = job.outliers.groupBy("predicate").agg(F.count("*").alias("outliers"))
    out = scored.join(flagged, "predicate", "left").select(
        "predicate", F.col("scored_groups").cast("bigint"), F.col("scored_facts").cast("bigint"),
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))
    return out.withColumn("outlier_share", F.col("outliers") / F.col("scored_facts"))


def top_outlier_subjects(spark, folder, top: int = 100):
    """The ``top`` subjects with the most flagged facts.

    Counting is a partial aggregation; the top-k keeps the best ``top`` rows per
    partition before the single final merge, so the last step holds at most
    ``top`` rows per partition.
    """
    counts = _job(spark, folder, "exact").outliers.groupBy("subject").agg(F.count("*").alias("outliers"))
    best = counts.orderBy(F.col("outliers").desc(), F.col("subject")).limit(top)
    w = Window.orderBy(F.col("outliers").desc(), F.col("subject"))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def outlier_severity_top(spark, folder, top: int = 10, salts: int = 64):
    """Per property, the ``top`` flagged facts furthest beyond their fence in IQR units.

    Two-phase top-k: rows are first ranked within (property, salt) sub-groups and only
    each sub-group's best ``top`` survive, then those at most ``top * salts`` rows per
    property are ranked.  A property with very many flagged facts is never sorted in
    one task.
    """
    out = _job(spark, folder, "exact").outliers
    iqr = F.col("q3") - F.col("q1")
    sev = F.when(iqr == 0, F.lit(None).cast("double")).when(
        F.col("value") < F.col("lower"), (F.col("lower") - F.col("value")) / iqr).otherwise(
        (F.col("value") - F.col("upper")) / iqr)
    order = [F.col("severity").desc_nulls_last(), F.col("subject"), F.col("lexical")]
    scored = out.withColumn("severity", sev).withColumn(
        "_salt", F.pmod(F.xxhash64("subject", "lexical"), F.lit(salts)))
    first = (scored.withColumn("_r", F.row_number().over(Window.partitionBy("predicate", "_salt").orderBy(*order)))
             .where(F.col("_r") <= top))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("predicate").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= top).select("predicate", "rank", "subject", "lexical", "value", "severity")


def unscored_facts(spark, folder):
    job = _report_job(spark, folder)
    facts = job.facts
    scored = (job.cohort_facts.where(F.col("value").isNotNull())
              .join(job.large_groups.select("cohort_id", "predicate"), ["cohort_id", "predicate"]))
    rest = facts.join(scored.select("subject", "predicate", "lexical"), ["subject", "predicate", "lexical"], "left_anti")
    cohort = job.cohorts.select("subject", "cohort_id")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("cohort_id").isNull(), "not_eligible").otherwise("small_group"))
    return rest.join(cohort, "subject", "left").select("subject", "predicate", "lexical", reason.alias("reason"))


def strategy_comparison(spark, folder):
    """Outliers of each strategy against the exact strategy's, by one tagged aggregation."""
    keys = ["subject", "predicate", "lexical"]
    strategies = config.STRATEGIES
    job = _job(spark, folder, "exact")
    exact = materialize(job.outliers.select(*keys), "exact_outliers")
    parts = [spark.createDataFrame([(s, None, None, None, 0, 0) for s in strategies],
                                   "strategy string, subject string, predicate string, lexical string, a int, e int")]
    for name in strategies:
        o = exact if name == "exact" else job.with_strategy(name).outliers.select(*keys)
        parts.append(o.select(F.lit(name).alias("strategy"), *keys, F.lit(1).alias("a"), F.lit(0).alias("e")))
        parts.append(exact.select(F.lit(name).alias("strategy"), *keys, F.lit(0).alias("a"), F.lit(1).alias("e")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    per_fact = tagged.groupBy("strategy", *keys).agg(F.max("a").alias("a"), F.max("e").alias("e"))
    out = per_fact.groupBy("strategy").agg(
        F.sum("a").cast("bigint").alias("outliers"),
        F.sum(F.col("a") * F.col("e")).cast("bigint").alias("shared_with_exact"),
        F.sum("e").cast("bigint").alias("_e"))
    denom = F.col("outliers") + F.col("_e") - F.col("shared_with_exact")
    return out.select("strategy", "outliers", "shared_with_exact",
                      F.when(denom == 0, F.lit(1.0)).otherwise(F.col("shared_with_exact") / denom)
                      .alias("jaccard_with_exact"))


def predicate_value_profile(spark, folder):
    facts = T.numeric_facts(read_triples(spark, folder))
    base = facts.groupBy("predicate").agg(
        F.count("*").alias("facts"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.countDistinct("subject").alias("subjects"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = O.group_quantiles(facts, ("predicate",), (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    return base.join(q, "predicate", "left").select(
        "predicate", "facts", "null_values", "subjects", "min", "max", "q1", "median", "q3")


def approx_predicate_cardinality(spark, folder):
    t = read_triples(spark, folder)
    return t.groupBy(local_name("predicate").alias("predicate")).agg(
        F.approx_count_distinct(local_name("subject"), 0.02).cast("double").alias("subjects_approx"))


def graph_without_outliers(spark, folder):
    """The triple table without the rows behind flagged facts, which go to a review table with their fences."""
    triples = read_triples(spark, folder)
    clean, _ = SC.split_outliers(triples, OutlierJob(triples, "exact").outliers, scratch_path(spark, "clean_graph"),
                                 scratch_path(spark, "outlier_triples"))
    return clean


def planted_error_recall(spark, folder):
    """How many planted errors each strategy finds."""
    return _planted_error_recall(read_triples(spark, folder))


def merge_same_as(spark, folder):
    """The triples with linked resources merged; a table says which resource became which."""
    triples = read_triples(spark, folder)
    return merge_resources(triples, materialize(same_resources(triples), "merged_resources"))


def predict_missing_types(spark, folder):
    """Classes that the properties of untyped subjects suggest."""
    return missing_types(read_triples(spark, folder))


# --- N-Triples in and out --------------------------------------------------------------

def _lines(spark, folder):
    return NT.read_lines_table(spark, table_path(folder, NT_LINES))


def ingest_ntriples(spark, folder):
    """Dump lines to the stored triple table plus quarantine; returns the stored table."""
    triples, _ = I.ingest_ntriples(_lines(spark, folder), scratch_path(spark, "triples"),
                                   scratch_path(spark, "quarantine"))
    return triples


def ntriples_rejects(spark, folder):
    return NT.ntriples_rejects(_lines(spark, folder))


def dump_ingest_report(spark, folder):
    return NT.dump_ingest_report(_lines(spark, folder))


def write_ntriples(spark, folder):
    """Export the triple table as N-Triples text, store rows that no line can hold apart, and return the lines."""
    path, triples = scratch_path(spark, "ntriples"), read_triples(spark, folder)
    materialize(NT.unwritable_triples(triples), "unwritable_triples")
    NT.write_lines(NT.to_ntriples(triples), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_outliers(spark, folder):
    """Write the exact-strategy outliers as text lines and return the lines as written."""
    path = scratch_path(spark, "outliers")
    I.write_outliers(_job(spark, folder, "exact").outliers, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def detect_outliers_from_dump(spark, folder, strategy: str = "exact"):
    return I.detect_outliers_from_dump(spark, table_path(folder, NT_LINES), scratch_path(spark, "dump_outliers"),
                                       strategy, scratch_path(spark, "dump_rejects"))


def dump_outliers_by_threshold(spark, folder):
    """What each strategy flags in the dumps at several similarity cut-offs; malformed lines are stored apart."""
    triples, _ = I.ingest_ntriples(_lines(spark, folder), scratch_path(spark, "triples"), scratch_path(spark, "quarantine"))
    return outliers_by_threshold(triples.select(*NT.TRIPLE_COLUMNS))


def screen_dump_against_graph(spark, folder):
    """Judge the numeric facts of incoming dumps within the stored graph; malformed lines are stored apart."""
    incoming, _ = I.ingest_ntriples(_lines(spark, folder), scratch_path(spark, "incoming_triples"),
                                    scratch_path(spark, "incoming_rejects"))
    return SC.screen_triples(read_triples(spark, folder), incoming.select(*NT.TRIPLE_COLUMNS))


# --- edit feed ---------------------------------------------------------------------------

def _changes(spark, folder):
    return read_table(spark, folder, TRIPLE_CHANGES)


def class_ancestors(spark, folder):
    return _class_ancestors(read_table(spark, folder, ONTOLOGY_CLASSES))


def infer_class_types(spark, folder):
    """Classes that follow from the stated ones; the triples completed with them are stored as a table."""
    triples = read_triples(spark, folder)
    implied = materialize(implied_types(triples, read_table(spark, folder, ONTOLOGY_CLASSES)), "implied_types")
    with_types(triples, implied).write.parquet(scratch_path(spark, "completed_triples"))
    return implied


# --- streaming -----------------------------------------------------------------------------

def _stream_dirs(spark, name):
    root = scratch_path(spark, name)
    return root, f"{root}/out", f"{root}/quarantine", f"{root}/checkpoint"
