"""Similarity self-joins over feature profiles.

Every join here pairs *profiles* (distinct feature sets), never subjects: all
subjects of one profile have the same scores, so the profile pairs carry the whole
answer and subject pairs are only produced when a caller asks for them.

Exact similarity is made an equi-join.  Any pair whose Jaccard similarity reaches
a cut-off ``t`` shares a token among the first ``|x| - ceil(t |x|) + 1`` tokens of
each set when tokens are ordered rarest first (prefix filtering, Bayardo et al.
2007), and its sizes satisfy ``t |x| <= |y| <= |x| / t``.  Pairs whose hypernym sets
are equal score 1.0 whatever their Jaccard value, so they come from a second
equi-join on the sorted hypernym array.  Candidates are then scored exactly.

That second join lists every pair inside a hypernym group, so it is used only for
the pair reports, which are as large as their answer.  Cohorts use
:func:`exact_neighbourhood_keys`, which names a whole group by one token instead,
and connected components use :func:`exact_component_edges`, a star per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config

_EPS = 1e-9
FEW_TABLES = 10  # hash tables up to which MinHash buckets are joined one by one


def hypernym_part(features: str | Column = "features") -> Column:
    """The tokens of a feature set that contain the text 'hypernym' (case-sensitive)."""
    c = F.col(features) if isinstance(features, str) else features
    return F.array_sort(F.filter(c, lambda t: t.contains(config.HYPERNYM_SUFFIX)))


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| in double precision for distinct arrays; 0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)).cast("double") / union.cast("double"))


def exact_score(a: Column, b: Column) -> Column:
    """1.0 when both hypernym parts are non-empty and equal, else the Jaccard similarity."""
    ha, hb = hypernym_part(a), hypernym_part(b)
    return F.when((F.size(ha) > 0) & (ha == hb), F.lit(1.0)).otherwise(jaccard(a, b))


def pair_similarity(pairs: DataFrame, features: DataFrame, left: str = "id1", right: str = "id2",
                    key: str = "subject") -> DataFrame:
    """Score given pairs with the exact rule; ``features`` maps ``key`` to its feature set."""
    f1 = features.select(F.col(key).alias(left), F.col("features").alias("_f1"))
    f2 = features.select(F.col(key).alias(right), F.col("features").alias("_f2"))
    return (pairs.join(f1, left).join(f2, right)
            .select(left, right, exact_score(F.col("_f1"), F.col("_f2")).alias("similarity")))


def _bucket_blocks(rows: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """``rows`` with ``_blocks``, how many blocks their bucket (equal ``keys``) is cut into, and their own ``_block``."""
    crowded = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block_size).cast("int").alias("_blocks")).where("_blocks > 1")
    blocks = F.coalesce("_blocks", F.lit(1))
    return rows.join(crowded, keys, "left").withColumn("_blocks", blocks).withColumn(
        "_block", F.pmod(F.xxhash64("profile"), blocks).cast("int"))


def _meetings(rows: DataFrame, keys: list[str], min_similarity: float, block_size: int) -> DataFrame:
    """Every two profiles with equal ``keys``, once for each key, with the columns of both (suffixes 1 and 2).

    ``rows`` has the keys, ``profile`` and its set ``_s``.  One common key can put every
    profile into a single bucket, so a bucket is cut into blocks of about ``block_size``
    profiles and every two blocks meet under a key of their own: no task compares more than
    ``block_size`` squared pairs for one key.  The rows are few bytes but much work, so they
    are dealt to all partitions, which Spark would otherwise merge by their bytes.  A pair whose
    sizes already rule out ``min_similarity`` (Jaccard similarity is at most the ratio of the
    smaller size to the larger) is dropped in the join, before any score is computed.
    """
    own = [c for c in rows.columns if c not in keys]
    rows = _bucket_blocks(rows, keys, block_size)
    a = rows.select(*keys, *[F.col(c).alias(f"{c}1") for c in own], F.size("_s").alias("_l1"),
                    F.col("_block").alias("_low"), F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_high"))
    b = rows.select(*keys, *[F.col(c).alias(f"{c}2") for c in own], F.size("_s").alias("_l2"),
                    F.explode(F.sequence(F.lit(0), "_block")).alias("_low"), F.col("_block").alias("_high"))
    once = (F.col("_low") < F.col("_high")) | (F.col("profile1") <= F.col("profile2"))
    least = F.lit(float(min_similarity))
    size_ok = ((F.col("_l2") >= F.col("_l1") * least - F.lit(_EPS)) & (F.col("_l2") * least <= F.col("_l1") + F.lit(_EPS)))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = [*keys, "_low", "_high"]
    return a.repartition(partitions, *block).join(b, block).where(once & size_ok)


def _both_ways(pairs: DataFrame, *columns: str) -> DataFrame:
    """(p1, p2, *columns) in both directions, for pairs that are listed once."""
    there, back = F.struct("p1", "p2"), F.struct(F.col("p2").alias("p1"), F.col("p1").alias("p2"))
    both = F.explode(F.when(F.col("p1") == F.col("p2"), F.array(there)).otherwise(F.array(there, back)))
    return pairs.select(both.alias("_p"), *columns).select("_p.p1", "_p.p2", *columns)


def _prefix_pairs(sets: DataFrame, set_col: str, threshold: float, block_size: int = 2000) -> DataFrame:
    """Profile pairs sharing a token in their rarest-first prefixes and passing the size filter.

    ``sets`` has (profile, <set_col>) and maybe more columns, which are carried along for both
    profiles (suffixes 1 and 2).  The result holds (p1, p2, _s1, _s2, _jaccard), each pair
    once and self-pairs included, and is a superset of all pairs with Jaccard >= threshold.
    Each row carries its set and prefix.  So a pair is scored where it is found, and it counts
    only under the first token that both prefixes share: no table of candidates is kept
    to remove repeats from.
    """
    if threshold <= 0:
        raise ValueError("prefix filtering needs a positive similarity threshold")
    tok = sets.select("profile", F.explode(set_col).alias("_tok"))
    freq = tok.groupBy("_tok").agg(F.count("*").alias("_df"))
    ranked = tok.join(freq, "_tok").groupBy("profile").agg(F.array_sort(F.collect_list(F.struct("_df", "_tok"))).alias("_ranked"))
    size = F.size("_ranked")
    prefix_len = (size - F.ceil(size * F.lit(threshold) - F.lit(_EPS)) + 1).cast("int")
    carried = [c for c in sets.columns if c not in ("profile", set_col)]
    prefixes = sets.select("profile", F.col(set_col).alias("_s"), *carried).join(ranked, "profile").select(
        "profile", "_s", *carried, F.slice("_ranked._tok", F.lit(1), prefix_len).alias("_prefix"))
    met = _meetings(prefixes.withColumn("_tok", F.explode("_prefix")), ["_tok"], threshold, block_size)
    first_shared = F.array_intersect("_prefix1", "_prefix2")[0]
    return met.where(F.col("_tok") == first_shared).select(
        F.col("profile1").alias("p1"), F.col("profile2").alias("p2"), "_s1", "_s2",
        *(f"{c}{i}" for c in carried for i in (1, 2)), jaccard(F.col("_s1"), F.col("_s2")).alias("_jaccard"))


def _same_hypernyms(a: Column, b: Column) -> Column:
    ha, hb = hypernym_part(a), hypernym_part(b)
    return (F.size(ha) > 0) & (ha == hb)


def exact_profile_pairs(profiles: DataFrame, min_similarity: float = config.MIN_SIMILARITY) -> DataFrame:
    """Ordered profile pairs (self-pairs included) whose exact score exceeds ``min_similarity``.

    ``profiles`` has (profile, features).  Returns (p1, p2, similarity).
    """
    sets = profiles.select("profile", "features")
    hyp = sets.select("profile", hypernym_part("features").alias("_h")).where(F.size("_h") > 0)
    same_h = (hyp.select(F.col("profile").alias("p1"), "_h")
              .join(hyp.select(F.col("profile").alias("p2"), "_h"), "_h").select("p1", "p2", F.lit(1.0).alias("similarity")))
    pairs = _other_partners(sets, min_similarity).unionByName(same_h)
    return pairs.where(F.col("similarity") > F.lit(float(min_similarity)))


def _other_partners(sets: DataFrame, min_similarity: float) -> DataFrame:
    """(p1, p2, similarity) for all pairs above the cut-off by Jaccard similarity whose hypernym sets are not equal and non-empty."""
    found = _prefix_pairs(sets, "features", min_similarity).where(F.col("_jaccard") > F.lit(float(min_similarity)))
    others = found.where(~_same_hypernyms(F.col("_s1"), F.col("_s2")))
    return _both_ways(others.withColumnRenamed("_jaccard", "similarity"), "similarity")


def _exact_units_and_partners(profiles: DataFrame, min_similarity: float):
    """Hypernym units of the profiles and their Jaccard partners outside their own unit.

    ``units`` has (profile, _g, _unit, _usize): ``_g`` names the hypernym group (its
    smallest profile) or is null for a profile without hypernyms, ``_unit`` is
    ``g:<group>`` or ``p:<profile>``, ``_usize`` the unit's profile count.
    ``partners`` has (p1, p2, _u2, _n2) for every ordered pair with Jaccard similarity
    above the cut-off whose hypernym sets are not equal and non-empty.
    """
    sets = profiles.select("profile", "features", hypernym_part("features").alias("_h"))
    groups = (sets.where(F.size("_h") > 0).groupBy("_h")
              .agg(F.min("profile").alias("_g"), F.count("*").alias("_gsize")))
    units = sets.join(groups, "_h", "left").select(
        "profile", "_g",
        F.when(F.col("_g").isNotNull(), F.concat(F.lit("g:"), F.col("_g")))
        .otherwise(F.concat(F.lit("p:"), F.col("profile"))).alias("_unit"),
        F.coalesce(F.col("_gsize"), F.lit(1)).alias("_usize"))
    theirs = units.select(F.col("profile").alias("p2"), F.col("_unit").alias("_u2"), F.col("_usize").alias("_n2"))
    partners = _other_partners(sets.select("profile", "features"), min_similarity).join(theirs, "p2").select("p1", "p2", "_u2", "_n2")
    return units, partners


def exact_neighbourhood_keys(profiles: DataFrame, min_similarity: float = config.MIN_SIMILARITY) -> DataFrame:
    """(profile, neighbours): a canonical key of PN(P) under the exact rule, built without hypernym pairs.

    Profiles with the same non-empty hypernym set are all similar to each other, so
    listing PN(P) pair by pair is quadratic in the size of such a group.  Instead the
    profiles are split into units: one unit per hypernym set, and one unit per profile
    without hypernyms.  PN(P) is P's own unit plus the profiles whose Jaccard similarity
    to P exceeds the cut-off.  The key lists ``g:<unit>`` for every unit that PN(P)
    covers whole and ``p:<profile>`` for the members of units it covers in part.  That
    split of a set is unique, so two profiles have equal keys exactly when they have
    equal neighbourhoods, and each key is no longer than P's Jaccard partner list.
    """
    units, partners = _exact_units_and_partners(profiles, min_similarity)
    covered = partners.groupBy("p1", "_u2", "_n2").agg(F.count("*").alias("_c"), F.collect_list("p2").alias("_ps"))
    tokens = covered.select(
        F.col("p1").alias("profile"),
        F.explode(F.when(F.col("_c") == F.col("_n2"), F.array(F.col("_u2")))
                  .otherwise(F.transform("_ps", lambda p: F.concat(F.lit("p:"), p)))).alias("_t"))
    own = units.select("profile", F.col("_unit").alias("_t"))
    return (tokens.unionByName(own).groupBy("profile")
            .agg(F.array_sort(F.collect_set("_t")).alias("neighbours")))


def exact_component_edges(profiles: DataFrame, min_similarity: float = config.MIN_SIMILARITY) -> DataFrame:
    """(p1, p2) edges with the same connected components as the exact similarity graph.

    A hypernym group is joined by a star from each member to the group's smallest
    profile instead of all pairs inside it; the Jaccard partners are kept as they are.
    """
    units, partners = _exact_units_and_partners(profiles, min_similarity)
    star = units.where(F.col("_g").isNotNull()).select(F.col("profile").alias("p1"), F.col("_g").alias("p2"))
    return partners.select("p1", "p2").unionByName(star)


def distance_profile_pairs(sets: DataFrame, set_col: str = "features",
                           max_distance: float = config.MAX_DISTANCE) -> DataFrame:
    """All ordered profile pairs (self-pairs included) with Jaccard distance < ``max_distance``."""
    pairs = _prefix_pairs(sets, set_col, 1.0 - max_distance).withColumn("distance", F.lit(1.0) - F.col("_jaccard"))
    return _both_ways(pairs.where(F.col("distance") < F.lit(float(max_distance))), "distance")


def _hash_columns(signatures: DataFrame) -> list[str]:
    return [c for c in signatures.columns if c.startswith("h") and c[1:].isdigit()]


def _signature_rows(sets: DataFrame, signatures: DataFrame, set_col: str) -> DataFrame:
    """(profile, _s, k, h): each profile's set once for every hash table ``k``, with its MinHash value there."""
    hcols = _hash_columns(signatures)
    keyed = signatures.join(sets.select("profile", F.col(set_col).alias("_s")), "profile")
    values = F.explode(F.array(*[F.struct(F.lit(int(c[1:])).alias("k"), F.col(c).alias("h")) for c in hcols]))
    return keyed.select("profile", "_s", values.alias("_kh")).select("profile", "_s", "_kh.k", "_kh.h")


def lsh_profile_pairs(sets: DataFrame, signatures: DataFrame, set_col: str = "indices",
                      max_distance: float = config.MAX_DISTANCE, block_size: int = 2000) -> DataFrame:
    """Profile pairs that agree on some MinHash value and lie within ``max_distance``.

    ``signatures`` has (profile, h0, h1, ...).  Returns (p1, p2, distance, table) in both
    directions, where ``table`` is the first hash table in which the two agree.  Equal sets
    always agree, so self-pairs are among the results.

    The profiles that share a value form a bucket.  Each signature row carries its set, so a
    candidate is scored as soon as it is found.  Similar profiles share most of their values, so
    with more than ``FEW_TABLES`` tables they would meet over and over; then
    :func:`_pairs_by_signature` finds the same pairs.
    """
    if len(_hash_columns(signatures)) > FEW_TABLES and max_distance < 1:
        return _pairs_by_signature(sets, signatures, set_col, max_distance)
    rows = _signature_rows(sets, signatures, set_col)
    scored = _meetings(rows, ["k", "h"], 1.0 - max_distance, block_size).select(
        "k", F.least("profile1", "profile2").alias("p1"), F.greatest("profile1", "profile2").alias("p2"),
        (F.lit(1.0) - jaccard(F.col("_s1"), F.col("_s2"))).alias("distance"))
    pairs = (scored.where(F.col("distance") < F.lit(float(max_distance)))
             .groupBy("p1", "p2", "distance").agg(F.min("k").alias("table")))
    return _both_ways(pairs, "distance", "table")


def _pairs_by_signature(sets: DataFrame, signatures: DataFrame, set_col: str, max_distance: float) -> DataFrame:
    """The pairs of :func:`lsh_profile_pairs`, each met once: its signatures are compared where its sets are.

    The work does not grow with the tables' buckets, only the rows get longer.
    """
    hcols = sorted(_hash_columns(signatures), key=lambda c: int(c[1:]))
    signed = sets.select("profile", set_col).join(signatures.select("profile", F.array(*hcols).alias("_h")), "profile")
    close = _prefix_pairs(signed, set_col, 1.0 - max_distance).withColumn("distance", F.lit(1.0) - F.col("_jaccard")).where(
        F.col("distance") < F.lit(float(max_distance)))
    agree = F.zip_with("_h1", "_h2", lambda a, b: a == b)
    tables = F.array(*(F.lit(int(c[1:])) for c in hcols))
    first = F.get(tables, (F.array_position(agree, True) - 1).cast("int"))
    return _both_ways(close.withColumn("table", first).where("table is not null"), "distance", "table")


def lsh_matches(sets: DataFrame, signatures: DataFrame, known_sets: DataFrame, known_signatures: DataFrame,
                set_col: str = "indices", max_distance: float = config.MAX_DISTANCE, block_size: int = 2000) -> DataFrame:
    """(p1, p2, distance): profiles of ``sets`` with the known ones that agree in some MinHash value within ``max_distance``.

    Known profiles are not compared with each other.  A bucket is cut into blocks as in
    :func:`lsh_profile_pairs`; each block of one side meets each block of the other in a task of its
    own, and a candidate is scored there, so only the matches are gathered to remove repeats.
    """
    sides = (_signature_rows(sets, signatures, set_col).withColumn("_known", F.lit(False)),
             _signature_rows(known_sets, known_signatures, set_col).withColumn("_known", F.lit(True)))
    rows = _bucket_blocks(sides[0].unionByName(sides[1]), ["k", "h"], block_size)
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = rows.where("not _known").select("k", "h", F.col("profile").alias("p1"), F.col("_s").alias("_s1"),
                                        F.col("_block").alias("_b1"), every.alias("_b2"))
    b = rows.where("_known").select("k", "h", F.col("profile").alias("p2"), F.col("_s").alias("_s2"),
                                    every.alias("_b1"), F.col("_block").alias("_b2"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["k", "h", "_b1", "_b2"]
    distance = F.lit(1.0) - jaccard(F.col("_s1"), F.col("_s2"))
    scored = a.repartition(partitions, *block).join(b, block).select("p1", "p2", distance.alias("distance"))
    return scored.where(F.col("distance") < F.lit(float(max_distance))).distinct()


def clean_pairs(pairs: DataFrame, left: str = "id1", right: str = "id2") -> DataFrame:
    """Drop pairs with a missing id and self-pairs."""
    return pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))


def subject_pairs(profile_pairs: DataFrame, members: DataFrame, score: str, keep_self: bool) -> DataFrame:
    """Expand profile pairs to subject pairs; ``members`` is (subject, profile).

    The output is as large as the set of similar subject pairs; the pipelines never
    call this, they work on profile pairs.
    """
    m1 = members.select(F.col("subject").alias("id1"), F.col("profile").alias("p1"))
    m2 = members.select(F.col("subject").alias("id2"), F.col("profile").alias("p2"))
    out = profile_pairs.join(m1, "p1").join(m2, "p2").select("id1", "id2", score)
    return out if keep_self else clean_pairs(out)


def containment_relation(a: Column, b: Column) -> Column:
    """'equal', 'left_in_right' (a is a proper subset of b), 'right_in_left', or null; distinct arrays."""
    inter = F.size(F.array_intersect(a, b))
    la, lb = F.size(a), F.size(b)
    return (F.when((inter == la) & (inter == lb), "equal")
            .when(inter == la, "left_in_right").when(inter == lb, "right_in_left"))


def containment_pairs(profile_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile pairs whose feature sets are equal or where one contains the other: (p1, p2, relation)."""
    sets = profiles.select("profile", "features")
    pairs = (profile_pairs.select("p1", "p2")
             .join(sets.select(F.col("profile").alias("p1"), F.col("features").alias("_a")), "p1")
             .join(sets.select(F.col("profile").alias("p2"), F.col("features").alias("_b")), "p2"))
    rel = containment_relation(F.col("_a"), F.col("_b"))
    return pairs.select("p1", "p2", rel.alias("relation")).where(F.col("relation").isNotNull())
