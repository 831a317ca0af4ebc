"""Exact and distance similarity on profiles, checked against all pairs scored in Python."""

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from kgfence.operators.cohorts import profile_components
from kgfence.operators.similarity import (_prefix_pairs, distance_profile_pairs, exact_component_edges, exact_neighbourhood_keys,
                                         exact_profile_pairs)


def _sets(spark, sets):
    rows = [(f"p{i:03d}", sorted(s)) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "profile string, features array<string>")


def _score(a, b):
    ha = sorted(t for t in a if "hypernym" in t)
    hb = sorted(t for t in b if "hypernym" in t)
    if ha and ha == hb:
        return 1.0
    return len(a & b) / len(a | b)


def _brute(sets, keep):
    named = {f"p{i:03d}": set(s) for i, s in enumerate(sets)}
    return {(x, y) for x, a in named.items() for y, b in named.items() if keep(a, b)}


def test_cut_off_examples(spark):
    sets = [{"a", "b", "c", "d"}, {"a", "b", "c", "d", "e"}, {"b", "c", "d", "e"},
            {f"t{i}" for i in range(20)}, {f"t{i}" for i in range(11)}, {f"t{i}" for i in range(10)},
            {"x", "Countryhypernym"}, {"y", "Countryhypernym"}, {"a", "b", "Statehypernym"},
            {"a", "b", "Countryhypernym"}]
    df = _sets(spark, sets)
    exact = {(r.p1, r.p2) for r in exact_profile_pairs(df).collect()}
    dist = {(r.p1, r.p2) for r in distance_profile_pairs(df).collect()}
    assert ("p000", "p001") in exact and ("p000", "p002") not in exact  # 4/5 in, 3/5 out
    assert ("p006", "p007") in exact  # equal hypernyms score 1
    assert ("p008", "p009") not in exact and ("p008", "p009") not in dist
    assert ("p000", "p002") in dist  # distance 0.4
    assert ("p003", "p004") in dist  # J = 11/20: 1 - 0.55 rounds below 0.45
    assert ("p003", "p005") not in dist  # J = 1/2
    assert ("p006", "p007") not in dist


token = st.sampled_from([f"t{i}" for i in range(9)] + ["Ahypernym", "Bhypernym"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sets(token, min_size=1, max_size=7), min_size=2, max_size=25))
def test_prefix_filtered_join_loses_nothing(spark, sets):
    df = _sets(spark, sets)
    exact = {(r.p1, r.p2) for r in exact_profile_pairs(df).collect()}
    assert exact == _brute(sets, lambda a, b: _score(a, b) > 0.6)
    dist = {(r.p1, r.p2) for r in distance_profile_pairs(df).collect()}
    assert dist == _brute(sets, lambda a, b: 1.0 - len(a & b) / len(a | b) < 0.45)


def test_rational_cut_offs_are_safe(spark):
    random.seed(3)
    sets = [set(random.sample([f"t{i}" for i in range(30)], random.randint(3, 12))) for _ in range(60)]
    exact = {(r.p1, r.p2) for r in exact_profile_pairs(_sets(spark, sets)).collect()}
    want = _brute(sets, lambda a, b: Fraction(len(a & b), len(a | b)) > Fraction(3, 5))
    assert exact == want


def _cohort_partition(key_rows):
    by_key = {}
    for profile, key in key_rows:
        by_key.setdefault(tuple(key), set()).add(profile)
    return {frozenset(v) for v in by_key.values()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sets(token, min_size=1, max_size=5), min_size=2, max_size=25, unique_by=frozenset))
def test_neighbourhood_keys_group_like_neighbourhoods(spark, sets):
    df = _sets(spark, sets)
    named = {f"p{i:03d}": set(s) for i, s in enumerate(sets)}
    brute = {x: frozenset(y for y, b in named.items() if _score(a, b) > 0.6) for x, a in named.items()}
    keys = [(r.profile, r.neighbours) for r in exact_neighbourhood_keys(df).collect()]
    assert {p for p, _ in keys} == set(named)
    assert _cohort_partition(keys) == _cohort_partition(brute.items())


def test_neighbourhood_keys_name_whole_hypernym_groups(spark):
    # Three profiles share a hypernym set; the fourth is a Jaccard partner of one of them only.
    sets = [{"a", "Xhypernym"}, {"b", "Xhypernym"}, {"c", "Xhypernym"},
            {"a", "d", "e", "f"}, {"a", "d", "e", "f", "Xhypernym"}]
    keys = {r.profile: r.neighbours for r in exact_neighbourhood_keys(_sets(spark, sets)).collect()}
    assert keys["p000"] == keys["p001"] == keys["p002"] == ["g:p000"]
    assert keys["p003"] == ["p:p003", "p:p004"]
    assert keys["p004"] == ["g:p000", "p:p003"]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {frozenset(g) for g in groups.values()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sets(token, min_size=1, max_size=5), min_size=2, max_size=20, unique_by=frozenset))
def test_component_edges_connect_like_all_similar_pairs(spark, sets):
    df = _sets(spark, sets)
    named = {f"p{i:03d}": set(s) for i, s in enumerate(sets)}
    want = _union_find(named, _brute(sets, lambda a, b: _score(a, b) > 0.6))
    comp = profile_components(exact_component_edges(df), df)
    got = {}
    for r in comp.collect():
        got.setdefault(r.component, set()).add(r.profile)
    assert {frozenset(v) for v in got.values()} == want
    assert all(c == min(v) for c, v in got.items())  # named by the smallest member


def test_candidates_are_scored_where_they_meet(spark):
    # Made-up sets: all share one token and many share several, so most pairs meet more than once.
    rng = random.Random(3)
    sets = [{"t0", *rng.sample([f"t{i}" for i in range(1, 7)], rng.randint(1, 5))} for _ in range(40)]
    df = _sets(spark, sets)
    found = [tuple(sorted((r.p1, r.p2))) for r in _prefix_pairs(df, "features", 0.5, block_size=4).where("_jaccard >= 0.5").collect()]
    assert len(found) == len(set(found))
    assert set(found) == {tuple(sorted(p)) for p in _brute(sets, lambda a, b: len(a & b) / len(a | b) >= 0.5)}
    plan = distance_profile_pairs(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [p1" not in plan and "Aggregate [profile1" not in plan  # no table of candidates is gathered
