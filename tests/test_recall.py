"""Pair recall of the MinHash joins, checked against the subject pairs themselves."""

import os

from kgfence import config
from kgfence.operators import similarity
from kgfence.operators.features import minhash, minhash_coefficients
from kgfence.operators.similarity import lsh_matches, lsh_profile_pairs
from kgfence.plans.pipeline import OutlierJob
from kgfence.plans.queries import lsh_pair_recall, minhash_table_recall
from kgfence.plans.tables import read_triples


def _pairs(triples, strategy):
    return {(r.id1, r.id2) for r in OutlierJob(triples, strategy).subject_pairs().collect()}


def test_weighted_counts_equal_subject_pair_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    triples = read_triples(spark, folder)
    truth = _pairs(triples, "lossless")
    got = {r.method: r for r in lsh_pair_recall(spark, folder).collect()}
    assert set(got) == {"vocabulary", "hashing"}
    for method in ("vocabulary", "hashing"):
        found = _pairs(triples, method)
        r = got[method]
        assert (r.lossless_pairs, r.found_pairs, r.true_pairs) == (len(truth), len(found), len(truth & found))
        assert abs(r.recall - (len(truth & found) / len(truth) if truth else 1.0)) < 1e-12


def test_recall_grows_with_the_number_of_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = minhash_table_recall(spark, folder, (1, 3, 40)).orderBy("method", "tables").collect()
    three = {r.method: r for r in lsh_pair_recall(spark, folder).collect()}
    assert [(r.method, r.tables) for r in rows] == [(m, t) for m in ("hashing", "vocabulary") for t in (1, 3, 40)]
    for few, more in zip(rows, rows[1:]):
        assert few.lossless_pairs == more.lossless_pairs
        if few.method == more.method:
            assert few.found_pairs <= more.found_pairs and few.true_pairs <= more.true_pairs
        if few.tables == 3:
            assert (few.found_pairs, few.true_pairs, few.recall) == three[few.method][2:]


def test_a_token_that_all_share_is_compared_in_blocks(spark):
    """The shared token hashes lowest in the first table, so one bucket holds every profile."""
    (a, b), = minhash_coefficients(1)
    shared = min(range(20_000), key=lambda i: ((1 + i) * a + b) % config.MINHASH_PRIME)
    rows = [(f"p{i:03d}", sorted({shared, 1 + i % 7, 10 + i % 3, 20 + i % 11})) for i in range(150)]
    sets = spark.createDataFrame(rows, "profile string, indices array<int>")
    hashes = {r.profile: r[1:] for r in minhash(sets).collect()}
    want = {(p, q, min(k for k in range(3) if hashes[p][k] == hashes[q][k])) for p, a in rows for q, b in rows
            if any(x == y for x, y in zip(hashes[p], hashes[q])) and 1 - len({*a} & {*b}) / len({*a} | {*b}) < 0.45}
    assert len({h[0] for h in hashes.values()}) == 1
    for block_size in (10, 1000):
        got = lsh_profile_pairs(sets, minhash(sets), block_size=block_size).collect()
        assert sorted((r.p1, r.p2, r.table) for r in got) == sorted(want)


def test_new_sets_meet_only_known_ones_each_match_once(spark):
    """Made-up sets with one common token, so most pairs agree in several tables and buckets are crowded."""
    rows = [(f"p{i:03d}", sorted({0, 1 + i % 7, 10 + i % 3, 20 + i % 5})) for i in range(90)]
    schema = "profile string, indices array<int>"
    new, known = spark.createDataFrame(rows[:30], schema), spark.createDataFrame(rows[30:], schema)
    hashes = {r.profile: r[1:] for r in minhash(new.union(known)).collect()}
    want = {(p, q) for p, a in rows[:30] for q, b in rows[30:]
            if any(x == y for x, y in zip(hashes[p], hashes[q])) and 1 - len({*a} & {*b}) / len({*a} | {*b}) < 0.45}
    assert want
    for block_size in (8, 1000):
        got = lsh_matches(new, minhash(new), known, minhash(known), block_size=block_size).collect()
        assert sorted((r.p1, r.p2) for r in got) == sorted(want)


def test_pairs_are_the_same_with_many_tables(spark, monkeypatch):
    """Made-up sets; joining every table's buckets is the plain way to find the pairs and their first table."""
    rows = [(f"p{i:03d}", sorted({i % 2, 2 + i % 3, 10 + i % 5, 20 + i % 7})) for i in range(120)]
    sets = spark.createDataFrame(rows, "profile string, indices array<int>")
    signatures = minhash(sets, 12)

    def pairs():
        return sorted(map(tuple, lsh_profile_pairs(sets, signatures).collect()))

    met_once = pairs()
    monkeypatch.setattr(similarity, "FEW_TABLES", 12)
    assert met_once == pairs()
    assert len({table for *_, table in met_once}) > 2


def test_more_tables_do_not_multiply_the_rows_that_meet(spark, monkeypatch):
    """Made-up sets, joined with 12 and with 48 tables."""
    sets = spark.createDataFrame([(f"p{i}", [0, 1 + i]) for i in range(4)], "profile string, indices array<int>")
    joined, meetings = [], similarity._meetings
    monkeypatch.setattr(similarity, "_meetings", lambda rows, *rest: joined.append(rows.count()) or meetings(rows, *rest))
    for tables in (12, 48):
        lsh_profile_pairs(sets, minhash(sets, tables))
    assert joined[0] == joined[1]
