"""Every corpus operator against a plain version on small rows, odd ones included.

All texts, labels and credentials here are made up for the tests.
"""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kgfence.llm import bpe, kdtree, mixing, ppm, preferences, quality, secrets, sharding, simhash, toxicity


COLUMNS = "doc_id bigint, text string, source string, lang string, key string, word string, size bigint, component string"
WORDS = "the of and to in is that for it as was with be by on not he his but at".split()


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else f"s{i % 5}", "en", "k", "w", 7, "c") for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    prose = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n\t", "One", "é ñ 日本 😀", prose[0], prose[0], prose[1] + " end", "long " * 20_000, "x" * 3_000, *prose]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, max_bits=9).collect()}
    codes = [int(found[i].fingerprint, 16) for i in range(len(texts))]
    root = list(range(len(texts)))
    for _ in root:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (codes[a] ^ codes[b]).bit_count() <= 9:
                root[a] = root[b] = min(root[a], root[b])
    assert [found[i].component_id for i in range(len(texts))] == root
    assert codes[:3] == [0, 0, 0] and codes[5] == codes[6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_blocks_are_cut_without_losing_links(spark):
    r = random.Random(1)
    base = r.getrandbits(63)
    codes = sorted({base ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for _ in range(60)} | {r.getrandbits(63) for _ in range(60)})
    table = spark.createDataFrame([(c,) for c in codes], "code bigint")
    found = [{frozenset(x) for x in simhash.connected_components(simhash.links(table, 2, limit)).groupBy("component").agg(F.collect_set("node")).select(
        "collect_set(node)").toPandas()["collect_set(node)"]} for limit in (5, 1_000_000)]
    assert found[0] == found[1] and found[0]


def test_tokens_equal_the_reference_tokenizer_and_decode_back(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b  c", "it's  \n\n x\x1c\x85 ½²3", "ab" * 900, "!" * 700]
    rows = documents(spark, [*texts, *odd])
    back = bpe.decode(bpe.encode(rows, path), path).collect()
    for r in back:
        text = [*texts, *odd][r.doc_id] or ""
        assert r.text == text and r.ids == reference.encode(text, add_special_tokens=False).ids
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_mix_reaches_its_targets(spark, docs, texts):
    rows = mixing.mix(docs, [1, 2, 3]).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    assert all(r["size"] == len((texts[r.doc_id] or "").encode().split()) for r in rows)
    by_source = {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}
    assert math.isclose(sum(x[0].target for x in by_source.values()), sum(r["size"] for r in rows), rel_tol=1e-6)
    for own in by_source.values():
        largest = min(max(r["size"] for r in own), own[0].target)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= largest
    assert sorted(mixing.mix(docs, [1, 2, 3]).collect()) == sorted(mixing.mix(docs, [1, 2, 3]).collect())
    assert mixing.mix(docs.limit(0), [1, 2]).count() == 0


def test_preferences_share_one_prompt(spark):
    turns = [(1, "chosen", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"),
             (1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", None), (1, "chosen", 2, "user", "thanks"),
             (2, "chosen", None, None, "same"), (2, "rejected", None, None, "same"), (None, "chosen", 0, "user", "no pair")]
    df = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = {(r.pair_id, r.part, r.turn): (r.rendered, r.trained) for r in preferences.format_pairs(df).collect()}
    assert got == {
        (1, "prompt", 0): ("<|im_start|>user\nhi<|im_end|>\n", False),
        (1, "chosen", 1): ("<|im_start|>assistant\ngood<|im_end|>\n", True),
        (1, "rejected", 1): ("<|im_start|>assistant\n<|im_end|>\n", True),
        (1, "chosen", 2): ("<|im_start|>user\nthanks<|im_end|>\n", False),
        (2, "prompt", None): ("<|im_start|>unknown\nsame<|im_end|>\n", False)}


def test_top_k_equals_all_products(spark):
    r = random.Random(3)
    vectors = [[r.uniform(-1, 1) for _ in range(6)] for _ in range(300)] + [[0.5] * 6] * 60 + [None, [1.0, None], [math.nan] * 6, [], [2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>").withColumn("score", F.lit("x"))
    got = kdtree.top_k(df, F.col("vec_id") % 20 == 0, 7, shard_rows=90, block_rows=8).orderBy("query_id", "rank").collect()
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in enumerate(vectors[:360])}
    want = [(q, rank + 1, i, s) for q in range(0, 360, 20) for rank, (s, i) in enumerate(
        sorted(((sum(map(int.__mul__, v, whole[q])), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:7])]
    assert [tuple(r) for r in got] == want
    assert kdtree.top_k(df.limit(0), F.lit(True)).count() == 0
    assert kdtree.top_k(spark.createDataFrame([(1, []), (2, [])], "vec_id int, embedding array<double>"), F.lit(True)).count() == 2


def test_queries_visit_only_regions_within_reach(spark):
    """Clusters far apart: a query for one of them never opens the others, and the result stays whole."""
    rng = np.random.default_rng(3)
    corners = np.eye(4)[rng.integers(0, 4, 1200)] * 4
    vectors = corners + rng.normal(0, 0.1, (1200, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, [1.0, 2.0]), (2020, [3.0, 1.0])], "vec_id int, embedding array<double>")
    got = kdtree.top_k(df, F.col("vec_id") % 20 == 0, 5, shard_rows=100, block_rows=10).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = {(q, rank, int(i), int(whole[q] @ whole[i])) for q in range(0, 1200, 20)
            for rank, i in enumerate([i for i in np.lexsort((np.arange(1200), -(whole @ whole[q]))) if i != q][:5], 1)}
    assert {tuple(r) for r in got} == want | {(2000, 1, 2020, 5 * 1024**2), (2020, 1, 2000, 5 * 1024**2)}
    splits = kdtree._splits(whole, 4)
    region = np.array([r[0] for r in df.where("vec_id < 1200").orderBy("vec_id").select(F.transform("embedding", lambda x: F.floor(x * 1024)).alias("vector")).select(kdtree._region(splits)).collect()])
    boxes = [(whole[region == i].min(axis=0), whole[region == i].max(axis=0)) for i in range(4)]
    asked = pa.table({"vector": whole[:50].tolist(), "floor": [8.0 * 1024**2] * 50})
    visit = kdtree._reachable([0, 1, 2, 3], np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]), False)
    reached = [row for batch in visit(asked.to_batches()) for row in batch["regions"].to_pylist()]
    assert all(region[i] in row for i, row in enumerate(reached)) and sum(map(len, reached)) < 4 * 50


def test_language_model_scores(spark, docs, texts):
    got = {r.doc_id: r for r in ppm.score(docs, F.col("doc_id") % 4 != 0).collect()}
    read = [(t or "").encode().lower().split() + [b""] for t in texts]
    seen = Counter(w for i, words in enumerate(read) if i % 4 for w in words)
    n = sum(seen.values())
    for i, words in enumerate(read):
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), n)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert ppm.score(docs.limit(0), F.lit(True)).count() == 0


def ppm_score(text, training):
    """log10 probability of a text, byte by byte, from counts of every context."""
    def read(t):
        return b"\n" * ppm.ORDER + b" ".join((t or "").encode().lower().split()) + b"\n"
    after = {}
    for t in map(read, training):
        for i in range(ppm.ORDER, len(t)):
            for k in range(ppm.ORDER + 1):
                after.setdefault(t[i - k : i], Counter())[t[i]] += 1
    total, t = 0.0, read(text)
    for i in range(ppm.ORDER, len(t)):
        excluded = set()
        for k in range(ppm.ORDER, -1, -1):
            left = {s: n for s, n in after.get(t[i - k : i], {}).items() if s not in excluded}
            if t[i] in left:
                total += math.log10((left[t[i]] - 0.5) / sum(left.values()))
                break
            total += math.log10(len(left) / 2 / sum(left.values())) if left else 0.0
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_every_word_is_predicted_from_the_bytes_before_it(spark):
    r = random.Random(3)
    rows = [" ".join(r.choices(WORDS, k=30)) for _ in range(40)] + ["the of and", "and of the", "Zebra  é the", None]
    got = {x.doc_id: x.score for x in ppm.score(documents(spark, rows), F.col("doc_id") % 4 != 0).collect()}
    assert all(math.isclose(got[i], ppm_score(t, [x for j, x in enumerate(rows) if j % 4]), rel_tol=1e-9) for i, t in enumerate(rows))


def test_rare_contexts_count_in_full(spark, monkeypatch):
    monkeypatch.setattr(ppm, "COMMON_GRAM", 0.01)  # so most grams and words are joined
    monkeypatch.setattr(ppm, "COMMON_WORD", 0.05)
    r = random.Random(5)
    rows = [" ".join("".join(r.choices("abcde", k=r.randint(1, 7))) for _ in range(20)) for _ in range(30)]
    got = {x.doc_id: x for x in ppm.score(documents(spark, rows), F.col("doc_id") % 3 != 0).collect()}
    training = [x for j, x in enumerate(rows) if j % 3]
    known = {w for t in training for w in t.split()}
    assert all(math.isclose(got[i].score, ppm_score(t, training), rel_tol=1e-9) for i, t in enumerate(rows))
    assert all(got[i].n_known == 1 + sum(w in known for w in t.split()) for i, t in enumerate(rows))


def test_spelled_texts_have_no_more_than_all_probability():
    grams, _ = ppm.spell([[w] for w in (b"ab", b"abc", b"b", b"bab", b"cab")])
    trie = ppm.Trie([ppm.shortened(grams, np.ones(len(grams)), k) for k in range(ppm.ORDER + 1)])
    every, sizes = ppm.spell([["".join(w).encode()] for n in range(1, 7) for w in itertools.product("abc", repeat=n)])
    scores = np.add.reduceat(trie.predict(every), np.cumsum(sizes) - sizes)
    assert 0.3 < (10**scores).sum() <= 1


def test_secrets(spark):
    rows = ["token=abc123def", "token=ab, secret: '9f8e7d6c5b'", "AKIA" + "Q7" * 8, "id " + "0a1b2c3d" * 4, "é password = hunter22 é",
            "Zk3vQ9xLw7RtB2nMs8Ye", "123e4567-e89b-12d3-a456-426614174000", None, ""]
    got = {r.doc_id: r for r in secrets.scan(documents(spark, rows)).collect()}
    kinds = [[s.kind for s in got[i].spans] for i in range(len(rows))]
    assert kinds == [["assign"], ["assign"], ["access"], ["hex"], ["assign"], ["entropy"], [], [], []]
    assert (got[4].spans[0].start, got[4].spans[0].end) == (2, 21)
    marked = secrets.scan(documents(spark, rows)).select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("t")).collect()
    assert {r.doc_id: r.t for r in marked}[4] == "é [secret] é"


def test_random_keys_of_every_alphabet_are_found(spark):
    r = random.Random(11)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [lower + digits, lower.upper() + "234567", lower + lower.upper()]
    keys = ["".join(r.choices(a, k=24)) for a in alphabets for _ in range(200)]  # made up for the test
    names = ["AbstractFactoryBeanProvider", "Some/Longer/Path-Of-Words", "Internationalizations"]
    found = {x.doc_id: len(x.spans) for x in secrets.scan(documents(spark, ["see " + k + " there" for k in keys + names])).collect()}
    assert all(sum(found[i] for i in range(at, at + 200)) >= 194 for at in (0, 200, 400))
    assert not any(found[i] for i in range(600, 603))


def test_window_entropy_equals_a_recount(spark):
    r = random.Random(5)
    strings = ["".join(r.choices("abcdefgh0123", k=n)) for n in (20, 21, 45)]

    def entropy(s):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(s).values())
    got = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.highest_entropy(F.col("s")).alias("h")).collect()
    assert all(math.isclose(x.h, max(entropy(x.s[i : i + 20]) for i in range(len(x.s) - 19)), rel_tol=1e-9) for x in got)


def test_shards_are_even_and_gapless(spark, docs, texts):
    rows = sharding.assign(docs.where("doc_id != 8"), 4, ranges=32).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))
    assert sharding.assign(docs.limit(0), 4).count() == 0


def test_quality_cutoffs_keep_their_guarantee(spark, docs, texts):
    for good, risk, error in ((50, 0.01, 0.05), (1000, 0.01, 0.05), (5000, 0.02, 0.001)):
        chance = [math.comb(good, k) * risk**k * (1 - risk) ** (good - k) for k in range(60)] if good < 2000 else None
        k = spark.range(1).select(quality.allowed_rejections(F.lit(good).cast("bigint"), risk, F.lit(math.log(error)))).first()[0]
        if chance:
            assert k == max((i for i in range(50) if sum(chance[: i + 1]) <= error), default=-1)
    r = random.Random(2)
    good = [" ".join(r.choices(WORDS, k=80)) for _ in range(900)]
    table = documents(spark, good + [t.replace(" ", " ### ") for t in good[:100]] + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(1000)], "doc_id bigint, quality int")
    out = Counter((x.doc_id < 900, "symbols" in x.rejected_by) for x in quality.judge(table, labels).collect() if x.doc_id < 1000)
    assert out == {(True, False): 900, (False, True): 100}
    odd = spark.createDataFrame([(None, "a b", "en"), (1, "a b", "en"), (1, "c", None)], "doc_id bigint, text string, lang string")
    assert sorted(x.n_words for x in quality.judge(odd, labels).collect()) == [1, 2, 2]


def test_false_rejections_stay_within_the_risk(spark):
    """Good texts are evenly odd between 0 and 1, so a cut-off c rejects a share of 1 - c of them."""
    r = random.Random(3)
    strata, chance, risk = 150, 0.1, 0.02
    rows = [(str(s), r.random(), True) for s in range(strata) for _ in range(300)]
    rows += [(str(s), 0.9 + r.random() / 5, False) for s in range(strata) for _ in range(60)]
    found = quality.cutoffs(spark.createDataFrame(rows, "stratum string, odd double, good boolean"), risk, chance * strata).collect()
    assert len(found) > strata / 2
    assert sum(1 - x.cutoff > risk for x in found) <= 1.5 * chance * strata
    few = spark.createDataFrame([r for r in rows if r[0] == "1"][:100], "stratum string, odd double, good boolean")
    assert quality.cutoffs(few, 0.01).isEmpty()


def test_toxicity_on_held_out_texts_and_in_disguise(spark):
    r = random.Random(4)
    plain = [r.choices(WORDS, k=40) for _ in range(600)]
    for i, words in enumerate(plain):
        if i % 6 == 0:
            words.insert(r.randrange(40), "grumbold")  # an invented insult
    rows = [" ".join(w) for w in plain] + ["the gr0mb0ld of it", "he is g r u m b o l d to it", "grummmmbold!!", None, ""]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    got = {x.doc_id: x.score for x in toxicity.score(documents(spark, rows), labels, learn=F.col("doc_id") < 400).collect()}
    assert all((got[i] >= 0.7) == (i % 6 == 0) for i in range(400, 600))
    assert got[601] >= 0.7 and got[602] >= 0.7 and got[603] == got[604] == 0
    assert {x.score for x in toxicity.score(documents(spark, rows), labels.limit(0)).collect()} == {0.0}


def letters_of(text):
    counts = np.full((27, 27, 27), 0.1)
    places = toxicity._places(text)
    np.add.at(counts, (places[:-2], places[1:-1], places[2:]), 1)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def test_spread_letters_are_read_as_several_words():
    model = letters_of(" ".join(["you are a grumbold and he is a fine one"] * 50))  # an invented insult
    for text in ("what a g r u m b o l d", "what  a  g  r  u  m  b  o  l  d", "y o u g r u m b o l d", "so g\tr\nu m b o l d"):
        assert "grumbold" in toxicity.hidden_words(text, model)
    assert toxicity.hidden_words("1 2 3 4 5", model) == []


def test_joined_and_long_strings_are_read_as_several_words():
    model = letters_of(" ".join(["you are a grumbold and he is a fine one"] * 50))  # an invented insult
    for text in ("you,grumbold", "a-fine/grumbold!", "youareafineoneandheisagrumboldandyouareafineoneandheisone",
                 "youareafineoneandheisagrumb0ldandyouareafineoneandheisone" + "e" * 90):
        assert "grumbold" in {toxicity.readings(w, model) for w in toxicity.hidden_words(text, model)}


def test_restoring_equals_trying_every_reading():
    model = letters_of(" ".join(["he is a silotag and all of it will be well"] * 50))  # an invented insult

    def cost(letters, swaps):
        at = [0, 0, *toxicity._places(letters), 0]
        return swaps * toxicity.SWAPPED + sum(model[a, b, c] for a, b, c in zip(at, at[1:], at[2:]))
    for word in ("s1l0", "5110t4", "w3l", "|t", "4|1"):
        options = [toxicity.STANDS_FOR.get(c, c) for c in word]
        tried = [("".join(x), sum(c in toxicity.STANDS_FOR for c in word)) for x in itertools.product(*options)]
        if not toxicity.DOUBLED.search(word):
            assert toxicity.restore(word, model) == max(tried, key=lambda x: cost(*x))[0]


def test_heavily_disguised_words_are_restored():
    model = letters_of(" ".join(["he is a silotag and all of it will be well"] * 50))  # an invented insult
    for word in ("5110t4g", "sil" + "o" * 60 + "tag", "sillotag", "$1l0749"):
        assert toxicity.readings(word, model) == "silotag"
    assert [toxicity.readings(w, model) for w in ("well", "all", "2024", "10")] == ["well", "all", "2024", "10"]


def test_a_repeated_key_is_learned_from_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 3, "the of and") for i in range(300)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, toxic int")
    monkeypatch.setattr(toxicity, "learn_stems", lambda texts, toxic, model: {"texts": float(len(texts))})
    assert toxicity.fit(docs, labels, np.zeros((27, 27, 27))) == {"texts": 2.0}


def test_pipeline_applies_its_decisions(spark, tmp_path):
    import corpus_pipeline as pipeline
    r = random.Random(6)
    rows = [" ".join(r.choices(WORDS, k=50)) for _ in range(40)]
    rows += [rows[0], "the password = hunter22 of it", None]
    table = documents(spark, rows).select("doc_id", "text", "lang", "source", F.length("text").cast("bigint").alias("n_chars"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    one_left = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert one_left.columns == docs.columns and {x.doc_id for x in one_left.collect()} == set(range(43)) - {40}
    clean = {x.doc_id: x.text for x in pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()}
    assert clean[41] == "the [secret] of it" and clean[3] == rows[3]
    assert pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "ids"]


def test_pipeline_stages_take_missing_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline as pipeline
    r = random.Random(8)
    prose = [" ".join(r.choices(WORDS, k=50)) for _ in range(12)]
    rows = [(None if i < 6 else i, t, "en", "a", len(t)) for i, t in enumerate(prose)]
    rows += [rows[7], rows[7], (8, "secret: '9f8e7d6c5b' of it", "en", None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(7, 0), (None, 1)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    def after(stage):
        return Counter(x.text for x in stage(spark, docs, str(tmp_path)).collect())
    everything = Counter(x[1] for x in rows)
    assert after(pipeline.drop_toxic) == everything
    assert after(pipeline.drop_near_duplicates) == Counter(set(everything))
    assert after(pipeline.redact_secrets) == everything - Counter([rows[-2][1]]) + Counter(["[secret]' of it"])
    mixed = after(pipeline.mix_sources)
    assert mixed[None] == 1 and set(mixed) <= set(everything) and all(n <= 3 * everything[t] for t, n in mixed.items())


def test_stems_that_several_words_share_tell_more_than_one():
    r = random.Random(9)
    ends = [a + b for a in "bdfglm" for b in "aeiou"]

    def text(n):
        return " ".join(r.sample([*r.choices(WORDS, k=40), *("grumb" + e for e in r.sample(ends, n))], 40 + n))
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [text(4 if y else i % 2) for i, y in enumerate(toxic)]  # an invented stem, by chance in clean texts too
    weights = toxicity.learn_stems(texts, toxic, np.zeros((27, 27, 27)))

    def weight(words):
        return max((weights.get(sign, 0.0) for sign in toxicity.signs(words)), default=0.0)
    assert weight({"grumbda", "grumbli", "grumbmo"}) >= 0.7 > weight({"grumbda"})
