"""Cleaning a graph, screening incoming triples, corrections of flags, and types that follow from others."""

import os
from collections import Counter

from kgfence.plans import screening as SC
from kgfence.plans.ontology import implied_types, with_types
from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.tables import ONTOLOGY_CLASSES, read_table, read_triples

from .conftest import HYP, O, R, RDF_TYPE, XSD_INT, triples_df, typed

XSD_DOUBLE = "http://www.w3.org/2001/XMLSchema#double"


def towns(values):
    """One town for each value; they form a single cohort."""
    return [row for i, v in enumerate(values) for row in typed(f"T{i:02d}", ["Town"], "town", [v])]


def test_every_row_behind_a_flagged_fact_is_taken_out(spark, tmp_path):
    rows = towns([*range(10, 22), 900])
    behind = [(R + "T12", O + "v", "900", "literal", XSD_INT, None), (R + "T12", O + "v", "900", "literal", XSD_DOUBLE, None),
              ("http://de.kg.example.org/resource/T12", O + "v", "900", "literal", XSD_INT, None)]
    alike = [(R + "T12", O + "v", "900", "literal", None, None), (R + "T12", O + "v", "0900", "literal", XSD_INT, None),
             (None, O + "v", "900", "literal", XSD_INT, None)]
    triples = triples_df(spark, [*rows, *behind, *alike])
    outliers = triples_df(spark, rows)
    clean, review = SC.split_outliers(triples, OutlierJob(outliers, "exact").outliers, str(tmp_path / "clean"), str(tmp_path / "review"))
    taken = Counter(tuple(r)[:6] for r in review.collect())
    assert taken == Counter([behind[0], *behind])
    assert Counter(map(tuple, clean.collect())) + taken == Counter([*rows, *behind, *alike])
    assert all(r.lower < r.upper < 900 for r in review.collect())


def test_screening_equals_scoring_everything(spark, data_dir):
    triples = read_triples(spark, os.path.join(data_dir, "sf0.001"))
    arriving = triples.where("crc32(subject) % 4 = 0")
    stored = triples.where("crc32(subject) % 3 > 0")  # some facts are in both, some types only here
    got = {tuple(r)[:3]: tuple(r)[4:] for r in SC.screen_triples(stored, arriving).collect()}
    job = OutlierJob(stored.unionByName(arriving), "exact")
    fences = {(r.cohort_id, r.predicate): (r.lower, r.upper) for r in job.fences.collect()}
    flagged = {tuple(r)[:3] for r in job.outliers.collect()}
    cohort = {r.subject: r.cohort_id for r in job.cohorts.collect()}
    want = {}
    for r in OutlierJob(arriving, "exact").facts.collect():
        limits = fences.get((cohort.get(r.subject), r.predicate)) if r.value is not None else None
        status = "outlier" if tuple(r)[:3] in flagged else "plausible" if limits else "unscored"
        want[tuple(r)[:3]] = (status, *(limits or (None, None)))
    assert got == want and {s for s, *_ in want.values()} == {"outlier", "plausible", "unscored"}


def test_flags_are_judged_by_later_edits(spark):
    values = [*range(10, 22), 900, 901]
    before = towns(values)
    gone = {"900", "10", "11"}
    again = [(R + "T00", O + "v", "10", "literal", XSD_DOUBLE, None)]  # another row still yields this fact
    edited = [r for r in before if r[2] not in gone] + again
    quiet = [row for i in range(11) for row in typed(f"T{i:02d}", values=[5], predicate="w")]
    report = {r.predicate: tuple(r)[1:] for r in SC.flag_corrections(triples_df(spark, before + quiet), triples_df(spark, edited + quiet)).collect()}
    assert report == {"v": (14, 2, 2, 1, 0.5, 0.5), "w": (11, 0, 0, 0, None, None)}


def test_types_follow_from_the_class_hierarchy(spark, data_dir):
    classes = spark.createDataFrame([("C", "B", "c"), ("B", "A", "b"), ("A", None, "a"), ("X", "Y", "x"), ("Y", "X", "y")],
                                    "class_iri string, parent_iri string, label string")
    rows = [("s", RDF_TYPE, "C", "iri", None, None), ("s", RDF_TYPE, "C", "iri", None, None), ("s", RDF_TYPE, "A", "odd", None, None),
            ("_:b", RDF_TYPE, "B", "iri", None, None), ("t", HYP, "C", "iri", None, None), ("u", RDF_TYPE, "c", "iri", None, None),
            ("v", RDF_TYPE, "X", "iri", None, None)]
    triples = triples_df(spark, rows)
    implied = implied_types(triples, classes)
    assert sorted(map(tuple, implied.collect())) == [("_:b", "A"), ("s", "B"), ("v", "Y")]
    assert implied_types(with_types(triples, implied), classes).isEmpty()
    folder = os.path.join(data_dir, "sf0.001")
    triples, classes = read_triples(spark, folder), read_table(spark, folder, ONTOLOGY_CLASSES)
    completed = with_types(triples, implied_types(triples, classes))
    assert completed.count() > triples.count() and implied_types(completed, classes).isEmpty()
