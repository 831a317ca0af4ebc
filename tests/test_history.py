"""Outlier history merges, checked against the history stated directly from the merged runs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from kgfence.plans.history import empty_history, merge_run

OUTLIER_SCHEMA = "subject string, predicate string, lexical string, value double, lower double, upper double"
FACTS = [("s1", "p", "1"), ("s1", "p", "2"), ("s2", "p", "1"), ("s3", "q", "5")]


def _outliers(spark, run, flagged):
    rows = [(s, p, x, float(run * 10 + i), float(-run), float(run)) for i, (s, p, x) in enumerate(FACTS)
            if (s, p, x) in flagged]
    return spark.createDataFrame(rows, OUTLIER_SCHEMA)


def _expected(runs, merged_upto):
    out = {}
    for fact in FACTS:
        hits = [r for r in range(1, merged_upto + 1) if fact in runs[r]]
        if not hits:
            continue
        last = max(hits)
        i = FACTS.index(fact)
        out[fact] = (min(hits), last, len(hits), merged_upto in hits, float(last * 10 + i), float(-last), float(last))
    return out


def _table(df):
    return {(r.subject, r.predicate, r.lexical): (r.first_run, r.last_run, r.runs_flagged, r.current, r.value,
                                                   r.lower, r.upper) for r in df.collect()}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.sets(st.sampled_from(FACTS)), min_size=1, max_size=3),
       st.lists(st.integers(min_value=0, max_value=2), min_size=3, max_size=3))
def test_history_equals_the_merged_runs_and_remerging_changes_nothing(spark, flagged, remerge):
    runs = {r + 1: set(f) for r, f in enumerate(flagged)}
    history = empty_history(spark)
    for run in sorted(runs):
        history = merge_run(history, _outliers(spark, run, runs[run]), run)
        assert _table(history) == _expected(runs, run)
        again = min(remerge[run - 1] + 1, run)  # any run merged so far, the latest included
        history = merge_run(history, _outliers(spark, again, runs[again]), again)
        assert _table(history) == _expected(runs, run)
