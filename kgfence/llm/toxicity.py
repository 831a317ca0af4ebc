"""Score texts for toxicity, also where insults are written in disguise.

Reading a disguised word is a noisy-channel problem: somebody typed a word, and the channel put
digits and signs for letters, doubled letters or spread them out.  Every character of a
suspicious string becomes the few letters it may stand for, or none.  The Viterbi algorithm
finds the likeliest way through that lattice, weighing the channel's costs against a character
model of three letters in a row, counted over the whole corpus.  Plain words pass unchanged.

The restored words are looked up among word stems whose presence tells toxic texts from others.
A stem's weight rests on the number of different words it follows in toxic training texts, so
that copies of one text count once, and on a significance test corrected for the number of stems
tried.  Stems that occur by chance in clean texts may still tell when several different words
share them, so two and three such words have weights of their own.  A text's score is its
strongest weight.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 10_000  # labelled texts that the stems are learned from, at most
STEM_LENGTHS = (4, 5, 6, 7)
LEVELS = "123"  # different words of a text that share a stem: at least so many
PRIOR = 4  # texts' worth of trust in the next shorter stem when a stem is weighed
REMEMBERED = 500_000  # words whose weight a task keeps
COUNTED = 1_000_000  # letters counted at a time, so that memory doesn't grow with the texts
#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SWAPPED, DROPPED = -1.0, -0.5  # natural log cost of reading a sign as a letter, and of dropping a repeat
LETTERS = " abcdefghijklmnopqrstuvwxyz"
#: Three or more single characters in a row, set apart by white space: words spread out.
SPREAD = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")
LONGEST = 40  # letters of a word, at most; a longer string is several words written together
JOINED = re.compile(r"\S{%d,}" % (LONGEST + 1))
#: Signs between letters or digits that stand for no letter themselves.
INNER = re.compile(r"(?<=[^\W_])[^\s\w@$!|+(]+(?=[^\W_])")
DOUBLED = re.compile(r"(.)\1")
REPEATED = re.compile(r"(.)\1{2,}")
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$!|+(") + "¡¿«»“”„‘’…"


def _places(text: str) -> np.ndarray:
    """Each character's place in LETTERS; accents are dropped, other characters count as spaces."""
    plain = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8)
    return _LATIN[plain]


_LATIN = np.array([max(LETTERS.find(unicodedata.normalize("NFD", chr(c))[0]), 0) for c in range(256)])


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Natural log chance of a letter after two others, counted over all texts (27 x 27 x 27)."""
    size = len(LETTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size**3, np.int64)
        for batch in batches:
            joined = " ".join(t.as_py() or "" for t in batch.column(0))
            for at in range(0, len(joined), COUNTED):
                p = _places(joined[at : at + COUNTED + 2])  # pieces overlap by two letters
                counts += np.bincount(p[:-2] * size**2 + p[1:-1] * size + p[2:], minlength=size**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["letters", "n"])

    found = docs.select(text).mapInArrow(run, "letters bigint, n bigint").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(size**3, 0.1)
    counts[found["letters"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)
    counts = counts.reshape(size, size, size)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray, spread: bool = False) -> str:
    """The likeliest word behind a disguised one, in lower case without accents changed.

    With ``spread``, the likeliest words: a space may stand before any letter.
    """
    paths = {(0, 0, ""): (0.0, None)}  # the last two letters and the last sign, with the best way there, last letter first
    for sign in word.lower():
        reached: dict[tuple, tuple[float, tuple | None]] = {}
        options = [(c, SWAPPED) for c in STANDS_FOR.get(sign, "")] or ([(sign, 0.0)] if sign.isalpha() else [("", 0.0)])
        for (a, b, last), (cost, text) in paths.items():
            for letter, swap in options + ([("", DROPPED)] if sign == last else []):
                if letter:
                    c = int(_places(letter)[0])
                    to, total = (b, c, sign), cost + swap + model[a, b, c]
                else:
                    to, total = (a, b, sign), cost + swap
                if to not in reached or total > reached[to][0]:
                    reached[to] = (total, (text, letter))
                if spread and letter and b:
                    to, total = (0, c, sign), cost + swap + model[a, b, 0] + model[b, 0, c]
                    if to not in reached or total > reached[to][0]:
                        reached[to] = (total, (text, " " + letter))
        paths = reached
    way, letters = max(((cost + model[a, b, 0], text) for (a, b, _), (cost, text) in paths.items()), key=lambda x: x[0])[1], []
    while way:
        way, letter = way
        letters.append(letter)
    return "".join(reversed(letters))


def readings(word: str, model: np.ndarray) -> str:
    """A word as it is compared with the stems: bare of punctuation and, if suspicious, restored."""
    bare = word.strip(EDGES)
    if bare.isalpha() and not DOUBLED.search(bare):
        return bare
    bare = REPEATED.sub(r"\1\1", bare.rstrip("!|+("))
    letters, swapped = sum(c.isalpha() for c in bare), sum(c in STANDS_FOR for c in bare)
    if bare.isalpha() and not DOUBLED.search(bare) or not letters or letters + swapped < len(bare) and 2 * letters < len(bare) or len(bare) > LONGEST:
        return bare  # no letters, mostly signs that stand for none, or several words: nothing to restore
    return restore(bare, model)


def hidden_words(text: str, model: np.ndarray) -> list[str]:
    """Words that white space doesn't set apart: spread out, joined by signs, or written together."""
    runs = ["".join(run.split()) for run in SPREAD.findall(text)]
    runs += [REPEATED.sub(r"\1\1", run) for run in JOINED.findall(text)]
    told_apart = [word for run in runs if any(map(str.isalpha, run)) for word in restore(run, model, spread=True).split()]
    return told_apart + [word for run in text.split() if not run.isalnum() and INNER.search(run) for word in INNER.sub(" ", run).split()]


def _words(text: str, model: np.ndarray, known: dict[str, str]) -> list[str]:
    out = []
    for word in [*text.split(), *hidden_words(text, model)]:
        read = known.get(word)
        if read is None:
            if len(known) > REMEMBERED:
                known.clear()
            read = known[word] = readings(word, model)
        out.append(read)
    return out


def stems(word: str) -> list[str]:
    """The whole word, marked by a full stop, and its beginnings."""
    return [word + ".", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


def signs(words: set[str]) -> set[str]:
    """The stems of a text, each after the number of words that share it, at each level reached."""
    shared = Counter(stem for word in words for stem in stems(word))
    return {level + stem for stem, n in shared.items() for level in LEVELS[:n]}


def _shorter(sign: str) -> str:
    """The same sign with the next shorter stem; empty if there is none."""
    length = max((n for n in STEM_LENGTHS if n < len(sign) - 1), default=0)
    return sign[: length + 1] if length else ""


def learn_stems(texts: list[str], toxic: list[bool], model: np.ndarray) -> dict[str, float]:
    """Weights between 0 and 1 of the signs that tell toxic texts from others."""
    known: dict[str, str] = {}
    bad = [_words(t.lower(), model, known) for t, y in zip(texts, toxic) if y]
    rate = (len(bad) + 1) / (len(texts) + 2)
    in_bad = Counter(sign for words in bad for sign in signs(set(words)))
    tried = {s for s, n in in_bad.items() if n >= 3}
    before = defaultdict(set)
    for words in bad:
        for previous, word in zip(["", *words], words):
            for stem in stems(word):
                if "1" + stem in tried:
                    before[stem].add(previous)
    in_good = Counter()
    for text, y in zip(texts, toxic):
        if not y:
            in_good.update(signs(set(_words(text.lower(), model, known))) & tried)
    weights = {}
    contexts = {sign: min(in_bad[sign], len(before[sign[1:]])) for sign in tried}
    mixed = {sign for sign in tried if in_good[sign]}
    explained = {longer[: n + 1] for longer in tried - mixed for n in STEM_LENGTHS
                 if longer[: n + 1] in mixed and contexts[longer] >= 0.8 * contexts[longer[: n + 1]]}
    telling = tried - explained
    for sign in telling:  # a beginning says nothing of its own if one longer stem accounts for it
        n, shorter = contexts[sign], _shorter(sign)
        share = n / (n + in_good[sign])
        if shorter in telling:
            expected = contexts[shorter] / (contexts[shorter] + in_good[shorter])
            share = (n + PRIOR * expected) / (n + in_good[sign] + PRIOR)
        if share > 0.5:
            rest = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
            evidence = (n + in_good[sign]) * (share * math.log(share / rate) + rest) - math.log(len(tried))
            if evidence > 0:
                weights[sign] = share**4 * evidence / (evidence + 1)
    return weights


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray, key: str = "doc_id", text: str = "text",
        label: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> dict[str, float]:
    """Stem weights from at most ``labelled_rows`` labelled texts, chosen by a hash of their key.

    Of texts that share a key, the first in order is learned from.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(labels[key].alias("key"), (F.col(label) == 1).alias("toxic")).distinct()
              .orderBy(F.xxhash64("key"), "key").limit(labelled_rows))
    sample = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(chosen), "key").groupBy("key", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [t or "" for t in batch.column(0).to_pylist()]
            toxic += batch.column(1).to_pylist()
        weights = learn_stems(texts, toxic, model)
        yield pa.RecordBatch.from_arrays([pa.array(weights.keys(), pa.string()), pa.array(weights.values(), pa.float64())], ["stem", "weight"])

    return {r["stem"]: r["weight"] for r in sample.repartition(1).mapInArrow(run, "stem string, weight double").collect()}


def score(docs: DataFrame, labels: DataFrame, learn: Column | None = None, key: str = "doc_id", text: str = "text",
          label: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """(``key``, ``score`` from 0 to 1, ``evidence``: the strongest restored word or stem) for every row.

    ``labels`` has ``key`` and ``label`` (1 for toxic); only its rows where ``learn`` holds are
    learned from.  Empty and null texts score 0, and so does every text if no label is toxic.
    Repeated rows score alike.
    """
    model = letter_model(docs, text)
    weights = fit(docs, labels if learn is None else labels.where(learn), model, key, text, label, labelled_rows)
    shared = docs.sparkSession.sparkContext.broadcast((model, weights))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value
        known: dict[str, tuple[float, str, tuple]] = {}  # words as written, with weight, reading and stems that count
        countable = {sign[1:] for sign in weights if sign[0] > "1"}

        def weigh(word: str) -> tuple[float, str, tuple]:
            if len(known) > REMEMBERED:
                known.clear()
            read = readings(word, model)
            own = stems(read)
            known[word] = found = (max(weights.get("1" + s, 0.0) for s in own), read, tuple(s for s in own if s in countable))
            return found

        def strongest(words: set[str]) -> tuple[float, str]:
            found = {read: (weight, counted) for weight, read, counted in (known.get(w) or weigh(w) for w in words) if weight or counted}
            shared = Counter(stem for _, counted in found.values() for stem in counted)
            repeated = [(weights.get(level + stem, 0.0), stem) for stem, n in shared.items() for level in LEVELS[1:n]]
            return max([*((weight, read) for read, (weight, _) in found.items()), *repeated], default=(0.0, ""))

        for batch in batches:
            best = []
            for t in batch.column(1):
                t = (t.as_py() or "").lower()
                best.append(strongest({*t.split(), *hidden_words(t, model)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w for w, _ in best], pa.float64()), pa.array([r if w else None for w, r in best], pa.string())],
                ["key", "score", "evidence"])

    return rows.mapInArrow(run, f"key {key_type}, score double, evidence string").withColumnRenamed("key", key)
