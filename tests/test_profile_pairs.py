"""Pairs of feature sets, checked against the subject pairs they stand for."""

import os
from collections import defaultdict

from kgfence.plans import queries as Q

JOINS = {"exact": Q.exact_similarity_join, "lossless": Q.distance_similarity_join,
         "vocabulary": Q.lsh_similarity_join_vocabulary, "hashing": Q.lsh_similarity_join_hashing}


def test_each_row_stands_for_its_subject_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    features = {r.subject: tuple(r.features) for r in Q.subject_features(spark, folder).collect()}
    want = defaultdict(int)
    for strategy, join in JOINS.items():
        for a, b, score in join(spark, folder).collect():
            want[strategy, features[a], features[b], round(score if strategy == "exact" else 1 - score, 9)] += 1
    rows = Q.profile_pairs(spark, folder).collect()
    got = {(r.strategy, tuple(r.features1), tuple(r.features2), round(r.similarity, 9)): r.pairs for r in rows}
    assert len(got) == len(rows) and got == want
    for r in rows:
        a, b = set(r.features1), set(r.features2)
        assert r.relation == ("equal" if a == b else "left_in_right" if a < b else "right_in_left" if b < a else None)
