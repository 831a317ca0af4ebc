"""Outliers at several similarity cut-offs equal those of a separate run with each."""

import os

from kgfence.plans.evaluation import outliers_by_threshold
from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.tables import read_triples

from .conftest import triples_df, typed

COLUMNS = ("subject", "predicate", "lexical", "value", "cohort_id", "n", "lower", "upper")


def test_each_run_equals_a_job_with_its_cutoff(spark, data_dir):
    triples = read_triples(spark, os.path.join(data_dir, "sf0.001"))
    got = outliers_by_threshold(triples, {"exact": (0.4, 0.6), "hashing": (0.45, 0.6)}).collect()
    for strategy, cutoff, setting in (("exact", 0.4, "min_similarity"), ("exact", 0.6, None), ("hashing", 0.45, None),
                                      ("hashing", 0.6, "max_distance")):
        job = OutlierJob(triples, strategy, **({setting: cutoff} if setting else {}))
        want = sorted(map(tuple, job.outliers.select(*COLUMNS).collect()))
        assert want and sorted(tuple(r[c] for c in COLUMNS) for r in got if (r.strategy, r.threshold) == (strategy, cutoff)) == want


def test_a_stricter_cutoff_separates_less_similar_subjects(spark):
    # Two of three classes in common: similar above 0.6 or below a distance of 0.45, but not above 0.8 or below 0.3.
    triples = triples_df(spark, typed("A", ["Town", "Place"], values=range(1, 7))
                         + typed("B", ["Town", "Place", "Port"], values=[7, 8, 9, 10, 1000]))
    found = outliers_by_threshold(triples, {"exact": (0.6, 0.8), "lossless": (0.3, 0.45)}).collect()
    assert sorted((r.strategy, r.threshold, r.lexical, r.n) for r in found) == [("exact", 0.6, "1000", 11), ("lossless", 0.45, "1000", 11)]
    assert outliers_by_threshold(triples_df(spark, [])).isEmpty()
