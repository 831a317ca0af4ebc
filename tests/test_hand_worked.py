"""Results worked out by hand on a few made-up triples."""

import datetime as dt

import pytest

from kgfence.operators import features as FT
from kgfence.operators import triples as T
from kgfence.plans import ingest as I

from .conftest import HYP, O, R, RDF_TYPE, XSD_INT, triples_df


def _sets(spark, rows):
    return spark.createDataFrame(rows, "subject string, features array<string>")


def test_repeated_feature_rows_are_removed(spark):
    rows = _sets(spark, [("a", ["x", "y"]), ("a", ["y", "x"]), ("a", ["x"]), ("b", ["x", "y"])])
    assert sorted(map(tuple, FT.distinct_features(rows).collect())) == [("a", ["x"]), ("a", ["x", "y"]), ("b", ["x", "y"])]


def test_tokens_hash_to_known_buckets(spark):
    known = {"Town": 720213, "Place": 968303, "Agent": 117428, "Countryhypernym": 390339}
    tokens = spark.createDataFrame([(t,) for t in known], "token string")
    assert {r.token: r.bucket for r in FT.token_buckets(tokens).collect()} == known


def test_facts_of_a_subject_are_sorted_and_counted(spark):
    facts = spark.createDataFrame([("s", "q", "2", 2.0), ("s", "p", "x1", None), ("s", "p", "10", 10.0), ("t", "p", "1", 1.0)],
                                  "subject string, predicate string, lexical string, value double")
    got = {r.subject: ([tuple(f) for f in r.facts], r.n_facts) for r in T.subject_fact_sets(facts).collect()}
    assert got == {"s": ([("p", "10", 10.0), ("p", "x1", None), ("q", "2", 2.0)], 3), "t": ([("p", "1", 1.0)], 1)}


def test_only_iri_objects_are_shortened(spark):
    rows = [(R + "a", HYP, R + "Town", "iri", None, None), (R + "b", O + "note", "see http://x/y", "literal", None, "en"),
            (R + "c", O + "part", "_:n/1", "bnode", None, None)]
    got = sorted((r.subject, r.predicate, r.object) for r in T.local_names(triples_df(spark, rows)).collect())
    assert got == [("a", "hypernym", "Town"), ("b", "note", "see http://x/y"), ("c", "part", "_:n/1")]


def test_invalid_triples_are_stored_apart(spark, tmp_path):
    good = (R + "a", O + "p", "1", "literal", XSD_INT, None)
    bad = {"bad_kind": (R + "a", O + "p", "1", "Literal", None, None), "bad_subject": ("", O + "p", "1", "literal", None, None),
           "bad_predicate": (R + "a", "p", "1", "literal", None, None), "tagged_term": (R + "a", O + "p", R + "b", "iri", None, "en"),
           "both_tags": (R + "a", O + "p", "1", "literal", XSD_INT, "en")}
    I.store_valid_triples(triples_df(spark, [good, *bad.values()]), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "clean")).collect()] == [good]
    assert {r.reason: tuple(r)[:6] for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == bad
