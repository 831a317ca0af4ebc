"""Type-6 quartiles, strict fences, and the balanced ranking behind them."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kgfence.operators.outliers import approx_iqr_outliers, iqr_fences, iqr_outliers
from kgfence.operators.ranking import rank_within_groups

# (values, q1, q3, outlying values)
CASES = {
    "g17": (list(range(1, 11)) + [17], 3, 9, []),
    "g18": (list(range(1, 11)) + [18], 3, 9, []),
    "g19": (list(range(1, 11)) + [19], 3, 9, [19]),
    "low": ([-50] + list(range(1, 11)), 2, 8, [-50]),
    "interp": (list(range(1, 12)) + [100], 3.25, 9.75, [100]),
    "zero_iqr": ([5] * 10 + [6], 5, 5, [6]),
}


def _facts(spark, cases):
    rows = [(f"s{i}", g, f"{g}-{i}", float(v), g) for g, (vals, *_) in cases.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "subject string, predicate string, lexical string, value double, cohort_id string")


def test_quartiles_and_fences(spark):
    fences = {r.cohort_id: r for r in iqr_fences(_facts(spark, CASES)).collect()}
    for g, (vals, q1, q3, _) in CASES.items():
        assert fences[g].n == len(vals)
        assert fences[g].q1 == pytest.approx(q1) and fences[g].q3 == pytest.approx(q3)
    assert (fences["g17"].lower, fences["g17"].upper) == (-6, 18)


def test_outliers_are_strictly_outside(spark):
    got = {}
    for r in iqr_outliers(_facts(spark, CASES)).collect():
        got.setdefault(r.cohort_id, []).append(r.value)
    for g, (*_, outs) in CASES.items():
        assert sorted(got.get(g, [])) == sorted(outs)


def test_small_groups_are_not_scored(spark):
    # Ten facts is not more than the limit of ten, so nothing is scored.
    facts = _facts(spark, {"five": ([0] * 4 + [100], 0, 0, []), "ten": (list(range(1, 10)) + [600], 0, 0, [])})
    assert iqr_outliers(facts).count() == 0
    assert iqr_fences(facts).count() == 0


def test_rank_matches_window_on_a_hot_group(spark):
    random.seed(7)
    # A made-up table where one group holds most rows, with many repeated values.
    rows = [("hot", float(random.randint(0, 50)), f"k{i}") for i in range(3000)]
    rows += [(f"g{j}", float(random.random()), f"k{j}-{i}") for j in range(40) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v double, k string").repartition(6)
    got = rank_within_groups(df, ["g"], ["v", "k"])
    w = Window.partitionBy("g").orderBy("v", "k")
    want = df.withColumn("rank", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("g")))
    assert sorted(got.select("g", "k", "rank", "n").collect()) == sorted(want.select("g", "k", "rank", "n").collect())


def test_approximate_quartiles_keep_exact_small_groups(spark):
    exact = sorted(iqr_outliers(_facts(spark, CASES)).collect())
    approx = sorted(approx_iqr_outliers(_facts(spark, CASES)).collect())
    assert exact == approx
