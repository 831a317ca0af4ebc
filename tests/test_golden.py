"""A small made-up graph that tells the strategies and the cohort rule apart."""

import pytest

from kgfence.plans.pipeline import OutlierJob

from .conftest import R, XSD_INT, triples_df, typed


@pytest.fixture(scope="module")
def golden(spark):
    rows = (
        typed("T1", ["Town", "Place"], values=range(1, 7))
        + typed("T2", ["Town", "Place"], values=[7, 8, 9, 10, 100])
        + typed("A", ["a", "b", "c", "d"], values=range(1, 7))
        + typed("B", ["a", "b", "c", "d", "e"], values=[7, 8, 9, 10])
        + typed("C", ["b", "c", "d", "e"], values=[200])
        + typed("H1", ["x"], hypernym="Country", values=range(1, 11))
        + typed("H2", ["y"], hypernym="Country", values=[300])
        + typed("Solo", ["z"], values=list(range(1, 11)) + [400])
        + typed("N1", ["n"], values=range(1, 10))
        + typed("N2", ["n"], values=[600])
        + [(R + "NoType", "http://kg.example.org/ontology/v", str(v), "literal", XSD_INT, None)
           for v in list(range(1, 11)) + [500]]
    )
    # Repeated rows must change nothing.
    return triples_df(spark, rows + rows[:7])


def _flagged(job):
    return sorted((r.subject, r.predicate, r.lexical) for r in job.outliers.collect())


def _cohorts(job):
    groups = {}
    for r in job.cohorts.collect():
        groups.setdefault(r.cohort_id, set()).add(r.subject)
    return sorted(sorted(g) for g in groups.values())


def test_exact_strategy(golden):
    job = OutlierJob(golden, "exact")
    assert _cohorts(job) == [["A"], ["B"], ["C"], ["H1", "H2"], ["N1", "N2"], ["Solo"], ["T1", "T2"]]
    assert _flagged(job) == [("H2", "v", "300"), ("Solo", "v", "400"), ("T2", "v", "100")]


def test_lossless_strategy(golden):
    job = OutlierJob(golden, "lossless")
    assert _cohorts(job) == [["A", "B", "C"], ["N1", "N2"], ["T1", "T2"]]
    assert _flagged(job) == [("C", "v", "200"), ("T2", "v", "100")]


@pytest.mark.parametrize("strategy", ["vocabulary", "hashing"])
def test_minhash_strategies_find_a_subset_of_lossless_pairs(golden, strategy):
    lossless = {(r.id1, r.id2) for r in OutlierJob(golden, "lossless").subject_pairs().collect()}
    found = {(r.id1, r.id2) for r in OutlierJob(golden, strategy).subject_pairs().collect()}
    assert found <= lossless
    # Identical feature sets always share every MinHash value.
    assert {("T1", "T2"), ("T2", "T1"), ("N1", "N2")} <= found


def test_cohort_id_is_first_member(golden):
    for r in OutlierJob(golden, "exact").cohorts.collect():
        assert r.cohort_id <= r.subject


def test_no_scored_group_gives_empty_result(spark):
    rows = typed("P", ["Town"], values=range(1, 5))
    assert OutlierJob(triples_df(spark, rows), "exact").outliers.count() == 0


def test_unknown_strategy_is_rejected(golden):
    with pytest.raises(ValueError):
        OutlierJob(golden, "cartesian")


@pytest.mark.parametrize("strategy", ["exact", "lossless", "vocabulary", "hashing"])
def test_empty_graph_gives_empty_results(spark, strategy):
    job = OutlierJob(triples_df(spark, []), strategy)
    assert job.outliers.count() == 0 and job.cohorts.count() == 0


def test_dump_job_without_scored_groups_writes_empty_output(spark, tmp_path):
    from kgfence.plans.ingest import detect_outliers_from_dump
    (tmp_path / "in").mkdir()
    # Made-up dump with one small group only.
    (tmp_path / "in" / "d.nt").write_text(
        "<http://kg.example.org/resource/A> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> "
        "<http://kg.example.org/ontology/Town> .\n"
        "<http://kg.example.org/resource/A> <http://kg.example.org/ontology/v> "
        "\"5\"^^<http://www.w3.org/2001/XMLSchema#integer> .\n")
    out = str(tmp_path / "out")
    assert detect_outliers_from_dump(spark, str(tmp_path / "in"), out, "exact").count() == 0
    with pytest.raises(ValueError):
        detect_outliers_from_dump(spark, str(tmp_path / "in"), str(tmp_path / "other"), "Exact")
    assert not (tmp_path / "other").exists()
