"""Planted errors are chosen by checksum, and each strategy's finds are counted against them."""

import os
import zlib
from collections import Counter

from kgfence.operators.triples import numeric_facts
from kgfence.operators.type_prediction import missing_types
from kgfence.plans.evaluation import plant_errors, planted_error_recall
from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.tables import read_triples

from .conftest import triples_df


def error_of(fact):
    draw = zlib.crc32("\t".join(fact[:3]).encode()) % 300
    changeable = fact[3] is not None and 0 < abs(fact[3]) < 1e300
    return {0: "times_1000", 1: "over_1000", 2: "sign"}.get(draw) if changeable else None


def test_planted_errors_are_counted_for_each_strategy(spark, data_dir):
    triples = read_triples(spark, os.path.join(data_dir, "sf0.001"))
    facts = [tuple(r) for r in numeric_facts(triples).collect()]
    change = {"times_1000": lambda v: v * 1000, "over_1000": lambda v: v / 1000, "sign": lambda v: -v, None: lambda v: v}
    changed = plant_errors(numeric_facts(triples))
    assert sorted(map(tuple, changed.collect()), key=repr) == sorted(((*f[:3], change[error_of(f)](f[3])) for f in facts), key=repr)
    planted, original = Counter(map(error_of, facts)), {f[:3]: f for f in facts}
    job = OutlierJob(triples, "lossless")
    job.facts = changed
    flagged = [original[tuple(r)[:3]] for r in job.outliers.collect()]
    found = Counter(map(error_of, flagged))
    report = {(r.strategy, r.error): tuple(r)[2:] for r in planted_error_recall(triples).collect()}
    assert len(report) == 15 and sum(planted[e] for e in change if e) > 0
    for error in ("times_1000", "over_1000", "sign"):
        recall = found[error] / planted[error] if planted[error] else None
        assert report["lossless", error] == (planted[error], found[error], recall, len(flagged))
        assert report["global", error][0] == planted[error]


def test_a_graph_without_facts_or_types_has_an_empty_report(spark):
    empty = triples_df(spark, [])
    assert {tuple(r)[2:] for r in planted_error_recall(empty).collect()} == {(0, 0, None, 0)}
    assert missing_types(empty).isEmpty()
    assert missing_types(triples_df(spark, [("s", "p", "o", "iri", None, None)])).isEmpty()
