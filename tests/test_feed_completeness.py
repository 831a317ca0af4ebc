"""No change of the edit feed is lost or counted twice, however late its file arrives."""

import datetime as dt

from kgfence.operators.components import connected_components
from kgfence.plans.history import empty_history, merge_run
from kgfence.sources import ntriples as NT

from .conftest import R, XSD_INT

P = "http://kg.example.org/ontology/population"


def _change(change_id, event, delay_minutes=1):
    return (change_id, None, "add", R + "S", P, str(change_id), "literal", XSD_INT, None, event,
            event + dt.timedelta(minutes=delay_minutes))


def test_escapes_that_stand_for_no_character_are_rejected(spark):
    # Deliberately corrupted lines: a lone surrogate and a code point beyond the last.
    good = [r'<a:s> <a:p> "\uD83D\uDE00" .', r'<a:s> <a:p> "\U0001F600 é" .']
    bad = [r'<a:s> <a:p> "\uD83D" .', r'<a:s> <a:p> "\U00110000" .', r'<a:s> <a:p> "\uDE00\uD83D" .']
    lines = spark.createDataFrame([("d", i, x) for i, x in enumerate(good + bad)], NT.LINE_SCHEMA)
    assert [r.object for r in NT.parse_lines(lines).orderBy("line_no").collect()] == ["😀", "😀 é"]
    assert sorted(r.line for r in NT.ntriples_rejects(lines).collect()) == sorted(bad)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1500).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(edges.union(spark.createDataFrame([(9000, 8000), (7, 7)], "a bigint, b bigint")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 1501), (8000, 2)}


def test_an_older_run_merged_late_does_not_change_what_is_current(spark):
    def run(*lexicals):
        return spark.createDataFrame([("s", "p", x, 1.0, 0.0, 0.5) for x in lexicals],
                                     "subject string, predicate string, lexical string, value double, lower double, upper double")
    history = merge_run(merge_run(empty_history(spark), run("1"), 1), run("3"), 3)
    merged = merge_run(history, run("1", "2"), 2)
    assert {r.lexical: r.current for r in merged.collect()} == {"1": False, "2": False, "3": True}
