"""Plan shape of the pipelines: no Python in the hot path, no cartesian products."""

import os

import pytest

from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.tables import read_triples


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy", ["exact", "lossless", "vocabulary", "hashing"])
def test_pipeline_plans(spark, data_dir, strategy):
    job = OutlierJob(read_triples(spark, os.path.join(data_dir, "sf0.001")), strategy)
    plan = _plan(job.outliers) + _plan(job.profile_pairs) + _plan(job.facts)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    from kgfence.operators.triples import numeric_facts
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    facts = numeric_facts(read_triples(spark, os.path.join(data_dir, "sf0.001")))
    plan = facts._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(object_kind,literal)" in pushed and "In(datatype" in pushed
    assert "lang" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _inner_joins_on(df, column):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.split("\n") if "Join Inner" in line and f"({column}#" in line]


def test_exact_cohorts_do_not_pair_profiles_by_hypernym_set(spark):
    from kgfence.operators.similarity import exact_neighbourhood_keys, exact_profile_pairs
    profiles = spark.createDataFrame(
        [("p1", ["a", "Xhypernym"]), ("p2", ["b", "Xhypernym"]), ("p3", ["a", "b"])],
        "profile string, features array<string>")
    # The pair report lists the pairs inside a hypernym group; the cohort keys must not.
    assert _inner_joins_on(exact_profile_pairs(profiles), "_h")
    assert not _inner_joins_on(exact_neighbourhood_keys(profiles), "_h")
