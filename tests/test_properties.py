"""Invariants over the real tables and bounds of the approximate jobs."""

import os
import random

from pyspark.sql import functions as F

from kgfence.functions.terms import local_name
from kgfence.operators.outliers import approx_iqr_outliers, _position
from kgfence.plans import queries as Q
from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.tables import read_triples


def test_order_partitions_and_repeats_change_nothing(spark, data_dir):
    triples = read_triples(spark, os.path.join(data_dir, "sf0.001"))
    want = sorted(OutlierJob(triples, "exact").outliers.collect())
    shuffled = triples.unionByName(triples.sample(fraction=0.3, seed=5)).orderBy(F.rand(11)).repartition(7)
    assert sorted(OutlierJob(shuffled, "exact").outliers.collect()) == want


def test_approximate_quartiles_stay_within_one_percent_of_positions(spark):
    random.seed(9)
    # A made-up group large enough for the sketch, plus a small exact one.
    rows = [(f"s{i}", "p", f"l{i}", float(random.gauss(100, 15)), "big") for i in range(12000)]
    rows += [(f"t{i}", "p", f"m{i}", float(i), "small") for i in range(30)]
    facts = spark.createDataFrame(rows, "subject string, predicate string, lexical string, value double, "
                                        "cohort_id string")
    out = approx_iqr_outliers(facts)
    big = sorted(v for *_, v, g in rows if g == "big")
    n = len(big)
    stats = out.where("cohort_id = 'big'").select("q1", "q3").distinct().collect()
    assert len(stats) == 1
    for p, q in ((0.25, stats[0].q1), (0.75, stats[0].q3)):
        pos = spark.range(1).select(_position(F.lit(n), p)).first()[0]
        lo = big[max(1, int(pos - 0.01 * n)) - 1]
        hi = big[min(n, int(pos + 0.01 * n) + 1) - 1]
        assert lo <= q <= hi
    flagged = {r.lexical for r in out.where("cohort_id = 'big'").collect()}
    lower, upper = stats[0].q1 - 1.5 * (stats[0].q3 - stats[0].q1), stats[0].q3 + 1.5 * (stats[0].q3 - stats[0].q1)
    assert flagged == {lex for _, _, lex, v, g in rows if g == "big" and (v < lower or v > upper)}


def test_approximate_cardinality_within_ten_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.predicate: r.subjects_approx for r in Q.approx_predicate_cardinality(spark, folder).collect()}
    t = read_triples(spark, folder)
    exact = {r.p: r.n for r in t.groupBy(local_name("predicate").alias("p"))
             .agg(F.countDistinct(local_name("subject")).alias("n")).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.1 * n
