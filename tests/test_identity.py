"""Merging linked resources, checked against a plain search over the links."""

import os
from collections import Counter, defaultdict

from kgfence.config import SAME_AS
from kgfence.operators import components
from kgfence.operators.ranking import materialize
from kgfence.plans.identity import merge_resources, same_resources
from kgfence.plans.tables import read_triples

from .conftest import triples_df


def plain_merge(rows):
    near, described = defaultdict(set), Counter(r[0] for r in {tuple(r) for r in rows} if r[1] != SAME_AS)
    for s, p, o, *_ in rows:
        if p == SAME_AS and s is not None and o is not None:
            near[s].add(o)
            near[o].add(s)
    chosen = {}
    for start in near:
        if start not in chosen:
            group, pending = {start}, [start]
            while pending:
                fresh = near[pending.pop()] - group
                group |= fresh
                pending += fresh
            chosen |= dict.fromkeys(group, min(group, key=lambda r: (-described[r], r)))
    return {(chosen.get(s, s), p, o if (kind or "").strip().lower() == "literal" else chosen.get(o, o), kind, *rest)
            for s, p, o, kind, *rest in rows if p != SAME_AS}


def merged(triples):
    return merge_resources(triples, same_resources(triples))


def test_links_of_any_kind_and_length_are_followed(spark):
    def link(a, b, kind="iri"):
        return (a, SAME_AS, b, kind, None, None)
    rows = [link("b", "a"), link("b", "c"), link("d", "c", "literal"), link("e", "e"), link(None, "a"), link("f", None),
            ("c", "p", "1", "literal", None, None), ("c", "p", "1", "literal", None, None), ("d", "p", "1", "literal", None, None),
            ("d", "q", "a", "iri", None, None), ("x", "q", "b", "IRI", None, None), ("x", "q", "b", " Literal", None, None),
            ("x", "q", "b", None, None, None), ("x", "q", None, "iri", None, None), (None, None, "a", "iri", None, "en"), ("B", "p", "a", "iri", None, None)]
    got = merged(triples_df(spark, rows))
    assert Counter(map(tuple, got.collect())) == Counter(plain_merge(rows))
    assert ("d", "q", "d", "iri", None, None) in plain_merge(rows)
    assert sorted(map(tuple, merged(got).collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_a_whole_graph_merges_like_the_plain_search(spark, data_dir):
    triples = read_triples(spark, os.path.join(data_dir, "sf0.001"))
    rows = [tuple(r) for r in triples.select("subject", "predicate", "object", "object_kind", "datatype", "lang").collect()]
    assert Counter(map(tuple, merged(triples).collect())) == Counter(plain_merge(rows))


def test_a_graph_without_links_stays(spark):
    rows = [("s", "p", "o", "iri", None, None)]
    assert [tuple(r) for r in merged(triples_df(spark, rows * 2)).collect()] == rows
    assert merged(triples_df(spark, [])).isEmpty()


def test_finished_components_take_no_part_in_later_rounds(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        kept = materialize(df, name)
        sizes.append((name, kept.count()))
        return kept

    monkeypatch.setattr(components, "materialize", counted)
    chain = [(i, i + 1) for i in range(40)]
    stars = [(1000 * s + 500, 1000 * s + i) for s in range(1, 31) for i in range(10)]
    found = components.connected_components(spark.createDataFrame(chain + stars, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(n, n // 1000 * 1000) for pair in stars for n in pair}
    edges = [n for name, n in sizes if name == "component_edges"]
    assert edges[0] == 340 and len(edges) > 3 and max(edges[2:]) <= 40
