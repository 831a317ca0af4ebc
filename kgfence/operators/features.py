"""Per-subject feature sets, eligibility, profiles and feature encodings.

A subject's features are its ontology type names plus its hypernym names with a
``hypernym`` suffix.  Subjects that share a feature set share every similarity
score, so the similarity work runs on *profiles* (distinct feature sets) and the
subjects are mapped back with one equi-join.  A profile is named by the member
that sorts first, which is unique because profiles partition the subjects.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.terms import local_name
from .ranking import row_rank_global
from .triples import _identity, hypernym_triples, type_triples


def type_tokens(triples: DataFrame, identity: str = "local", type_namespaces=config.TYPE_NAMESPACES) -> DataFrame:
    return type_triples(triples, type_namespaces).select(
        _identity("subject", identity).alias("subject"), local_name("object").alias("token"))


def hypernym_tokens(triples: DataFrame, identity: str = "local",
                    hypernym_predicate=config.HYPERNYM_PREDICATE) -> DataFrame:
    return hypernym_triples(triples, hypernym_predicate).select(
        _identity("subject", identity).alias("subject"),
        F.concat(local_name("object"), F.lit(config.HYPERNYM_SUFFIX)).alias("token"))


def _token_sets(tokens: DataFrame, out: str) -> DataFrame:
    # collect_set runs as a partial aggregate, so repeated triples collapse map-side.
    return tokens.groupBy("subject").agg(F.array_sort(F.collect_set("token")).alias(out))


def subject_type_sets(triples: DataFrame, **kw) -> DataFrame:
    return _token_sets(type_tokens(triples, **kw), "types")


def subject_hypernym_sets(triples: DataFrame, **kw) -> DataFrame:
    return _token_sets(hypernym_tokens(triples, **kw), "hypernyms")


def feature_tokens(triples: DataFrame, identity: str = "local") -> DataFrame:
    """(subject, token) rows of both kinds, repeats kept."""
    return type_tokens(triples, identity).unionByName(hypernym_tokens(triples, identity))


def subject_features(triples: DataFrame, identity: str = "local") -> DataFrame:
    """One sorted, distinct token array per subject having any type or hypernym token."""
    return _token_sets(feature_tokens(triples, identity), "features")


def distinct_features(features: DataFrame) -> DataFrame:
    """Remove repeated (subject, features) rows; arrays are compared after sorting."""
    return features.select("subject", F.array_sort("features").alias("features")).dropDuplicates()


def eligible_features(features: DataFrame, facts: DataFrame) -> DataFrame:
    """Feature rows of subjects that also hold at least one numeric fact (null values count)."""
    return features.join(facts.select("subject").distinct(), "subject", "left_semi")


def eligible_subjects(features: DataFrame, facts: DataFrame) -> DataFrame:
    return eligible_features(features, facts).select("subject")


def strip_supertypes(features: DataFrame, supertypes=config.GENERIC_CLASSES) -> DataFrame:
    """Remove generic classes (exact token match) from every feature set; sets may become empty."""
    generic = F.array(*[F.lit(t) for t in supertypes]).cast("array<string>")
    return features.select("subject", F.array_sort(F.array_except("features", generic)).alias("features"))


def feature_profiles(features: DataFrame) -> DataFrame:
    """Distinct feature sets with their subject count and profile id (first member name).

    Grouping by the array is a partial aggregate, so a set held by a large share
    of subjects is pre-aggregated before the shuffle.
    """
    return features.groupBy("features").agg(
        F.min("subject").alias("profile"), F.count("*").alias("subjects"))


def subject_profiles(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """(subject, profile) for every subject of the feature table."""
    return features.join(profiles.select("features", "profile"), "features").select("subject", "profile")


def profile_tokens(profiles: DataFrame) -> DataFrame:
    return profiles.select("profile", "subjects", F.explode("features").alias("token"))


def feature_vocabulary(profiles: DataFrame) -> DataFrame:
    """Tokens with the number of subjects holding them and a gap-free index.

    The index ranks tokens by subject count descending, ties by token in code point
    order.  Counts are summed over profiles weighted by their subject counts, so
    they count subjects, not profiles.  The rank is computed with a range-partitioned
    distributed rank, so the vocabulary never passes through one task or the driver.
    """
    counts = profile_tokens(profiles).groupBy("token").agg(F.sum("subjects").alias("subjects"))
    ranked = row_rank_global(counts, [F.col("subjects").desc(), F.col("token").asc()], "index")
    return ranked.select("token", "subjects", (F.col("index") - 1).cast("int").alias("index"))


def profile_indices(profiles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(profile, indices) with the sorted vocabulary indices of each profile's tokens.

    Tokens missing from the vocabulary are ignored; profiles left without a known
    token are dropped.
    """
    return (
        profile_tokens(profiles).join(vocabulary.select("token", "index"), "token")
        .groupBy("profile").agg(F.array_sort(F.collect_list("index")).alias("indices"))
    )


def token_buckets(tokens: DataFrame, num_features: int = config.NUM_FEATURES) -> DataFrame:
    """Bucket of every distinct token under Spark ML's HashingTF (MurmurHash3 x86 32-bit, seed 42).

    The hashing runs in the JVM; the one-entry sparse vector is read back through its
    JSON form to get the bucket as an integer.
    """
    distinct = tokens.select("token").distinct().withColumn("toks", F.array("token"))
    hashed = HashingTF(inputCol="toks", outputCol="vec", numFeatures=num_features, binary=True).transform(distinct)
    return hashed.select(
        "token",
        F.from_json(F.to_json(F.struct("vec")), "vec struct<indices: array<int>>")["vec"]["indices"][0]
        .alias("bucket"),
    )


def profile_buckets(profiles: DataFrame, num_features: int = config.NUM_FEATURES) -> DataFrame:
    """(profile, buckets): the sorted distinct buckets of each profile's tokens."""
    toks = profile_tokens(profiles)
    return (
        toks.join(token_buckets(toks, num_features), "token")
        .groupBy("profile").agg(F.array_sort(F.collect_set("bucket")).alias("indices"))
    )


def minhash_coefficients(tables: int, seed: int = 42, prime: int = config.MINHASH_PRIME) -> list[tuple[int, int]]:
    """(a, b) of each hash table, as Spark ML's MinHashLSH draws them: 1 <= a < prime and 0 <= b < prime - 1.

    The draws are those of a 48-bit linear congruential generator, cut to 31 bits.  The
    tables for a smaller number are the first ones of a larger number.
    """
    multiplier, mask = 0x5DEECE66D, (1 << 48) - 1
    state = (seed ^ multiplier) & mask

    def draw() -> int:
        nonlocal state
        while True:
            state = (state * multiplier + 11) & mask
            if state >> 17 < prime - 1:
                return state >> 17

    return [(1 + draw(), draw()) for _ in range(tables)]


def minhash(profile_sets: DataFrame, tables: int = config.MINHASH_TABLES, prime: int = config.MINHASH_PRIME) -> DataFrame:
    """MinHash signature h_k = min over indices i of ((1 + i) a_k + b_k) mod prime.

    Takes (profile, indices) and returns (profile, h0, h1, ...).  This is the hash
    family of Spark ML's MinHashLSH; it is written with built-in expressions so the
    signature is plain bigint columns that join and group like any key.
    """
    ex = profile_sets.select("profile", F.explode("indices").alias("i"))
    hs = [
        F.min(F.pmod((F.col("i").cast("bigint") + 1) * F.lit(a) + F.lit(b), F.lit(prime))).alias(f"h{k}")
        for k, (a, b) in enumerate(minhash_coefficients(tables, prime=prime))
    ]
    return ex.groupBy("profile").agg(*hs)
