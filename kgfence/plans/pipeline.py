"""The outlier job: triples in, implausible numeric facts out.

``OutlierJob`` wires the operators together for one triple table and one
similarity strategy and keeps each intermediate as a lazily built DataFrame, so
a report that needs cohorts and one that needs outliers share the same work.
The intermediates that several later steps read (facts, profiles, profile pairs)
are written once to the checkpoint folder, which cuts the lineage and means a
lost executor only recomputes from there.

Strategies:

* ``exact``      exact score > 0.6, equal hypernym sets score 1, self-pairs kept
* ``lossless``   Jaccard distance < 0.45 between distinct subjects, found without loss
* ``vocabulary`` MinHash over vocabulary indices, then distance < 0.45
* ``hashing``    MinHash over 2^20 hashed buckets, then distance < 0.45
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators import cohorts as C
from ..operators import features as FT
from ..operators import outliers as O
from ..operators import similarity as S
from ..operators.ranking import materialize
from ..operators.triples import numeric_facts


class OutlierJob:
    """All stages of outlier detection over one triple table.

    Parameters mirror the job's settings: ``strategy`` (see module docstring),
    ``identity`` ('local' merges IRIs by local name, 'iri' keeps full IRIs),
    ``strip_generic`` (remove the generic classes before similarity),
    cut-offs, group size limit, fence multiplier, hashing width and number of MinHash tables.
    """

    def __init__(self, triples: DataFrame, strategy: str = "exact", identity: str = "local",
                 strip_generic: bool = False, min_similarity: float = config.MIN_SIMILARITY,
                 max_distance: float = config.MAX_DISTANCE, group_size_limit: int = config.GROUP_SIZE_LIMIT,
                 k: float = config.FENCE_K, num_features: int = config.NUM_FEATURES,
                 hash_tables: int = config.MINHASH_TABLES, materialize_stages: bool = True):
        if strategy not in config.STRATEGIES:
            raise ValueError(f"unknown strategy {strategy!r}; expected one of {config.STRATEGIES}")
        if identity not in ("local", "iri"):
            raise ValueError(f"identity must be 'local' or 'iri', not {identity!r}")
        self.triples = triples
        self.strategy = strategy
        self.identity = identity
        self.strip_generic = strip_generic
        self.min_similarity = min_similarity
        self.max_distance = max_distance
        self.limit = group_size_limit
        self.k = k
        self.num_features = num_features
        self.hash_tables = hash_tables
        self._materialize = materialize_stages

    def with_strategy(self, strategy: str, cutoff: float | None = None) -> OutlierJob:
        """The same job under another strategy; both share facts, features and profiles.

        ``cutoff`` replaces the strategy's own: the least similarity for ``exact``, the distance
        that pairs must stay below for the others.
        """
        least, most = self.min_similarity, self.max_distance
        if cutoff is not None:
            least, most = (cutoff, most) if strategy == "exact" else (least, cutoff)
        job = OutlierJob(self.triples, strategy, self.identity, self.strip_generic, least, most, self.limit, self.k,
                         self.num_features, self.hash_tables, self._materialize)
        job.facts, job.eligible_features, job.profiles = self.facts, self.eligible_features, self.profiles
        return job

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self._materialize else df

    # --- facts and features -------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(numeric_facts(self.triples, identity=self.identity), "facts")

    @cached_property
    def features(self) -> DataFrame:
        return FT.subject_features(self.triples, identity=self.identity)

    @cached_property
    def eligible_features(self) -> DataFrame:
        """(subject, features) of every subject with a feature and a fact; written once."""
        f = FT.eligible_features(self.features, self.facts)
        if self.strip_generic:
            f = FT.strip_supertypes(f).where(F.size("features") > 0)
        return self._keep(f, "eligible_features")

    @cached_property
    def profiles(self) -> DataFrame:
        """(features, profile, subjects) over eligible subjects."""
        return self._keep(FT.feature_profiles(self.eligible_features), "profiles")

    @cached_property
    def members(self) -> DataFrame:
        """(subject, profile) for every eligible subject."""
        return FT.subject_profiles(self.eligible_features, self.profiles)

    # --- encodings ----------------------------------------------------------------------
    @cached_property
    def vocabulary(self) -> DataFrame:
        return FT.feature_vocabulary(self.profiles)

    @cached_property
    def profile_sets(self) -> DataFrame:
        """(profile, indices): vocabulary indices or hashed buckets, by strategy."""
        if self.strategy == "hashing":
            return FT.profile_buckets(self.profiles, self.num_features)
        return FT.profile_indices(self.profiles, self.vocabulary)

    @cached_property
    def signatures(self) -> DataFrame:
        return FT.minhash(self.profile_sets, self.hash_tables)

    # --- similarity and cohorts ---------------------------------------------------------
    @property
    def with_self_pairs(self) -> bool:
        return self.strategy == "exact"

    @cached_property
    def profile_pairs(self) -> DataFrame:
        """Ordered similar profile pairs (p1, p2, similarity or distance)."""
        if self.strategy == "exact":
            pairs = S.exact_profile_pairs(self.profiles, self.min_similarity)
        elif self.strategy == "lossless":
            pairs = S.distance_profile_pairs(self.profiles, "features", self.max_distance)
        else:
            pairs = S.lsh_profile_pairs(self.profile_sets, self.signatures, "indices", self.max_distance)
        return self._keep(pairs, "profile_pairs")

    @cached_property
    def profile_neighbourhoods(self) -> DataFrame:
        return C.profile_neighbourhoods(self.profile_pairs, self.profiles, self.with_self_pairs)

    @cached_property
    def cohort_keys(self) -> DataFrame:
        """(profile, neighbours): keys that are equal exactly when neighbourhoods are.

        For the exact strategy these are built per hypernym group, without the
        pairs inside a group; the other strategies use the neighbourhoods as keys.
        """
        if self.strategy == "exact":
            return S.exact_neighbourhood_keys(self.profiles, self.min_similarity)
        return self.profile_neighbourhoods

    @cached_property
    def profile_cohorts(self) -> DataFrame:
        return self._keep(C.profile_cohorts(self.cohort_keys, self.profiles), "profile_cohorts")

    @cached_property
    def cohorts(self) -> DataFrame:
        """(subject, cohort_id, cohort_size).

        Subjects reach their cohort with one equi-join on the feature array, so the
        subject-level data is joined once; the profile-level tables are small.
        """
        by_features = self.profiles.select("features", "profile").join(self.profile_cohorts, "profile")
        return self.eligible_features.join(by_features, "features").select("subject", "cohort_id", "cohort_size")

    @cached_property
    def cohort_facts(self) -> DataFrame:
        return C.cohort_facts(self.facts, self.cohorts)

    # --- scoring ------------------------------------------------------------------------
    @cached_property
    def groups(self) -> DataFrame:
        return O.property_groups(self.cohort_facts)

    @cached_property
    def large_groups(self) -> DataFrame:
        return O.large_groups(self.groups, self.limit)

    @cached_property
    def fences(self) -> DataFrame:
        return O.iqr_fences(self.cohort_facts, O.GROUP_KEYS, self.limit, self.k)

    @cached_property
    def outliers(self) -> DataFrame:
        return O.iqr_outliers(self.cohort_facts, O.GROUP_KEYS, self.limit, self.k)

    # --- subject-level views (sized like their output) ----------------------------------
    def subject_pairs(self) -> DataFrame:
        score = "similarity" if self.strategy == "exact" else "distance"
        pairs = self.profile_pairs.select("p1", "p2", score)
        return S.subject_pairs(pairs, self.members, score, keep_self=self.with_self_pairs)

    def subject_neighbourhoods(self) -> DataFrame:
        return C.subject_neighbourhoods(self.members, self.profile_neighbourhoods)


def detect_outliers(triples: DataFrame, strategy: str = "exact", **kw) -> DataFrame:
    """Outlying facts of a triple table under one strategy (see :class:`OutlierJob`)."""
    return OutlierJob(triples, strategy=strategy, **kw).outliers
