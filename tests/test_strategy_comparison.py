"""Strategy comparison, checked against the four outlier tables counted in Python."""

import os

from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.queries import strategy_comparison
from kgfence.plans.tables import read_triples

STRATEGIES = ("exact", "lossless", "vocabulary", "hashing")


def test_counts_equal_the_outlier_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    triples = read_triples(spark, folder)
    rows = {s: [(r.subject, r.predicate, r.lexical) for r in OutlierJob(triples, s).outliers.collect()]
            for s in STRATEGIES}
    exact = set(rows["exact"])
    got = {r.strategy: r for r in strategy_comparison(spark, folder).collect()}
    assert set(got) == set(STRATEGIES)
    for s in STRATEGIES:
        n = len(rows[s])
        shared = sum(1 for k in rows[s] if k in exact)
        denom = n + len(rows["exact"]) - shared
        assert (got[s].outliers, got[s].shared_with_exact) == (n, shared)
        assert abs(got[s].jaccard_with_exact - (shared / denom if denom else 1.0)) < 1e-12
    assert got["exact"].jaccard_with_exact == 1.0
