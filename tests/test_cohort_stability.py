"""Cohort stability between two versions of a graph, checked against member sets built in Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from kgfence.operators.cohorts import cohort_stability

SCHEMA = "subject string, cohort_id string"
COLUMNS = ["subjects_before", "subjects_after", "kept_subjects", "cohorts_before", "cohorts_after", "kept_cohorts"]


def _brute(before, after):
    def members(rows):
        by = {}
        for s, c in rows:
            by.setdefault(c, set()).add(s)
        return {s: frozenset(by[c]) for s, c in rows}, {frozenset(v) for v in by.values()}
    mb, cb = members(before)
    ma, ca = members(after)
    kept = [s for s in mb if s in ma and mb[s] == ma[s]]
    return [len(mb), len(ma), len(kept), len(cb), len(ca), len(cb & ca)]


def _row(df):
    r = df.collect()
    assert len(r) == 1
    return [r[0][c] for c in COLUMNS]


def test_renamed_cohort_with_same_members_is_kept(spark):
    before = spark.createDataFrame([("s1", "A"), ("s2", "A"), ("s3", "B"), ("s4", "C")], SCHEMA)
    after = spark.createDataFrame([("s1", "X"), ("s2", "X"), ("s3", "Y"), ("s5", "Y")], SCHEMA)
    assert _row(cohort_stability(before, after)) == [4, 4, 2, 3, 2, 1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert _row(cohort_stability(empty, empty)) == [0, 0, 0, 0, 0, 0]


assignment = st.dictionaries(st.sampled_from([f"s{i}" for i in range(12)]), st.sampled_from("ABCD"), max_size=12)


@settings(max_examples=8, deadline=None)
@given(assignment, assignment)
def test_matches_member_sets(spark, before, after):
    b, a = sorted(before.items()), sorted(after.items())
    got = _row(cohort_stability(spark.createDataFrame(b, SCHEMA), spark.createDataFrame(a, SCHEMA)))
    assert got == _brute(b, a)
