"""Score texts by prediction by partial matching (PPM), learned from a corpus.

A text is read as its words, with A-Z in lower case and one space between them, and one end.
Each byte is predicted after the longest known context of up to ``ORDER`` bytes, which reaches
back over the spaces into the words before.  When the byte never followed that context, the
model escapes to the next shorter one, and at last to equal chances for all bytes.

Escapes are estimated by method D: half an occurrence of each symbol seen in a context is left
for the others.  What a longer context would have predicted is excluded from the shorter ones,
so no probability is spent twice.

A byte's code length depends on the byte and the ``ORDER`` bytes before it alone: its gram.  All
grams are counted, and scored once each, in a distributed table, and the texts are joined to it.
Scoring a gram takes the counts of its shorter contexts too.  Grams are therefore dealt out by
the last ``DEALT`` bytes of their contexts, and only the counts of still shorter contexts, whose
number the alphabet bounds, are broadcast.  Grams and words that make up at least
``COMMON_GRAM`` and ``COMMON_WORD`` of the corpus are broadcast with their scores, which spares
most of a text the join and changes no score.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import materialize

ORDER = 5
DEALT = 3
COMMON_GRAM = 2e-7  # so at most five million grams
COMMON_WORD = 2e-6  # so at most 500,000 words
PENDING_WORDS = 300_000  # distinct words counted in a task before it passes them on
PIECE = 4_000_000  # bytes of text that are spelled at a time
SLOTS = 1 << 22  # places where common grams are looked up before they are searched for
END = ""  # stands for the end of a text among its words
BREAK = b"\n"  # stands for it among its bytes, where no word holds one


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _texts(docs: DataFrame, learn: Column, key: str, text: str) -> DataFrame:
    return docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE`` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE)) + 1
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(batch)]):
            if start < end:
                yield batch.slice(start, end - start)


def count_words(rows: DataFrame) -> DataFrame:
    """(``word``, ``total``, ``learned``): occurrences in all texts, and in the training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def counted() -> Iterator[pa.RecordBatch]:
            for learn, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.keys(), pa.binary()).cast(pa.string()), pa.array([learn] * len(words), pa.bool_()), pa.array(words.values(), pa.int64())],
                    ["word", "learn", "n"])
                words.clear()

        for batch in batches:
            for text, learn in zip(batch.column(1), batch.column(2).to_pylist()):
                counts[learn].update(words_of(text.as_py()))
                counts[learn][END.encode()] += 1
            if sum(map(len, counts.values())) > PENDING_WORDS:
                yield from counted()
        yield from counted()

    return _totals(rows.mapInArrow(run, "word string, learn boolean, n bigint"), "word")


def _totals(counts: DataFrame, what: str) -> DataFrame:
    return counts.groupBy(what).agg(F.sum("n").alias("total"), F.sum(F.when(F.col("learn"), F.col("n")).otherwise(0)).alias("learned"))


def spell(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, one for each byte and each end, and the number of grams of each text.

    A gram is a number that holds the byte and, in higher places, the ``ORDER`` bytes before it.
    Before a text stand ends.
    """
    spelled = [BREAK * ORDER + b" ".join(words) + BREAK for words in texts]
    flat = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
    grams = flat.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= flat[:-back] << 8 * back
    sizes = np.array([len(s) for s in spelled])
    inside = np.ones(len(flat), bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[inside], sizes - ORDER


def count_grams(rows: DataFrame) -> DataFrame:
    """(``gram``, ``total``, ``learned``): occurrences in all texts, and in the training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            grams, sizes = spell([words_of(t.as_py()) for t in piece.column(1)])
            learn = np.repeat(np.array(piece.column(2).to_pylist(), np.int64), sizes)
            found, n = np.unique(grams << 1 | learn, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array((found & 1).astype(bool)), pa.array(n.astype(np.int64))], ["gram", "learn", "n"])

    return _totals(rows.mapInArrow(run, "gram bigint, learn boolean, n bigint"), "gram")


def shortened(grams: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted grams with contexts of ``order`` bytes, and their counts, from those of longer ones."""
    short, at = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
    return short, np.bincount(at, n, len(short))


class Trie:
    """Symbol counts by context, with what each context excludes from the next shorter one."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = []
        for order, (grams, n) in enumerate(levels):
            contexts, at = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            excluded = np.zeros(len(contexts))
            if order:
                shorter = self._find(*levels[order - 1], grams & ((1 << 8 * order) - 1))
                excluded = np.bincount(at, shorter, len(contexts))
            self.levels.append((grams, n, contexts, total, kinds, excluded))

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The values of the wanted keys, 0 where there is none."""
        if not len(keys):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0).astype(np.float64)

    def predict(self, wanted: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's byte after its context."""
        score, open_ = np.zeros(len(wanted)), np.ones(len(wanted), bool)
        out_total, out_kinds = np.zeros(len(wanted)), np.zeros(len(wanted))
        for order in range(len(self.levels) - 1, -1, -1):
            grams, n, contexts, total, kinds, excluded = self.levels[order]
            at = np.flatnonzero(open_)
            gram = wanted[at] & ((1 << 8 * (order + 1)) - 1)
            of_context = self._find(contexts, np.arange(1, len(contexts) + 1), gram >> 8).astype(np.int64) - 1
            at, gram, of_context = at[of_context >= 0], gram[of_context >= 0], of_context[of_context >= 0]
            seen = self._find(grams, n, gram)
            left, new = total[of_context] - out_total[at], kinds[of_context] - out_kinds[at]
            part = np.where(seen > 0, seen - 0.5, new / 2)
            score[at] += np.log10(np.where(new > 0, part, 1.0) / np.where(new > 0, left, 1.0))  # with nothing new, the escape is certain
            open_[at[seen > 0]] = False
            out_total[at], out_kinds[at] = excluded[of_context], kinds[of_context]
        score[open_] -= np.log10(np.maximum(256 - out_kinds[open_], 1.0))
        return score


def score_grams(counts: DataFrame) -> DataFrame:
    """(``gram``, ``total``, ``score``): the log10 probability of every gram's byte after its context."""
    short = F.col("gram").bitwiseAND(F.lit((1 << 8 * DEALT) - 1))
    known = counts.where("learned > 0").groupBy(short.alias("gram")).agg(F.sum("learned").alias("n")).toPandas()
    shared = counts.sparkSession.sparkContext.broadcast((known["gram"].to_numpy(np.int64), known["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if len(b)]):
            return
        grams, total, learned = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(3))
        seen = learned > 0
        trie = Trie([shortened(*(shared.value if order < DEALT else (grams[seen], learned[seen])), order) for order in range(ORDER + 1)])
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(total), pa.array(trie.predict(grams))], ["gram", "total", "score"])

    dealt = counts.select("gram", "total", "learned").repartition(F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * DEALT) - 1)))
    return dealt.mapInArrow(run, "gram bigint, total bigint, score double")


def score_words(counts: DataFrame, base_added: float = 0.1) -> tuple[DataFrame, int]:
    """(``word``, ``total``, ``known``, ``base``), and the number of training words.

    ``base`` is the log10 share of the word in the training texts with ``base_added`` to each count.
    """
    n, kinds = counts.agg(F.sum("learned"), F.count(F.when(F.col("learned") > 0, 1))).first()
    n = n or 0
    base = F.log10((F.col("learned") + base_added) / (n + base_added * (kinds + 1)))
    return counts.select("word", "total", (F.col("learned") > 0).cast("double").alias("known"), base.alias("base")), n


def _slot(grams: np.ndarray) -> np.ndarray:
    """A place among ``SLOTS`` for each gram, by its hash."""
    return (grams * np.int64(-7046029254386353131)) >> 40 & (SLOTS - 1)


def _common(table: DataFrame, share: float):
    """The rows that make up at least ``share`` of all occurrences."""
    everything = table.agg(F.sum("total")).first()[0] or 0
    return table.where(F.col("total") >= everything * share).drop("total").toPandas()


SUMS = ["n_known", "base_score", "score"]


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every text under the model and under smoothed word counts.

    The model learns from the rows where ``learn`` holds.  Returns (``key``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score``, ``score``), one row for each row of
    ``docs``.  A null or blank text is just an end.  With no training text, all bytes have
    equal chances.
    """
    rows = _texts(docs, learn, key, text)
    words, train_tokens = score_words(materialize(count_words(rows), "vocabulary"))
    grams = materialize(score_grams(materialize(count_grams(rows), "grams")), "scored_grams")
    common_words, common_grams = _common(words, COMMON_WORD), _common(grams, COMMON_GRAM).sort_values("gram")
    table = docs.sparkSession.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(common_words["word"])},
        *(np.append(common_words[c].to_numpy(np.float64), 0.0) for c in ("known", "base")),  # the last is for other words
        np.append(common_grams["gram"].to_numpy(np.int64), 1 << 62), np.append(common_grams["score"].to_numpy(np.float64), 0.0)))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known, base, keys, scores = table.value
        slots = np.zeros(SLOTS, np.int32)
        slots[_slot(keys)] = np.arange(len(keys))
        row = TaskContext.get().partitionId() << 40
        names = ["row", "key", "word", "gram", "n_tokens", *SUMS]

        def part(rows: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
            types = {"key": key_arrow, "word": pa.string(), "gram": pa.int64(), "n_tokens": pa.int64()}
            return pa.RecordBatch.from_arrays(
                [pa.array(rows), *(columns[c] if c in columns else pa.nulls(len(rows), types.get(c, pa.float64())) for c in names[1:])], names)

        for piece in _pieces(batches):
            key_arrow = piece.schema.field(0).type
            texts = [words_of(t.as_py()) for t in piece.column(1)]
            own = np.arange(len(texts)) + row
            tokens = [w for words in texts for w in (*words, END.encode())]
            n_tokens = np.array([len(words) + 1 for words in texts])
            word = np.fromiter((index.get(w, -1) for w in tokens), np.int64, len(tokens))
            gram, n_grams = spell(texts)
            at = slots[_slot(gram)]
            missed = np.flatnonzero(keys[at] != gram)
            at[missed] = np.searchsorted(keys, gram[missed])
            of_text, of_gram = np.cumsum(n_tokens) - n_tokens, np.cumsum(n_grams) - n_grams
            other, other_gram = np.flatnonzero(word < 0), missed[keys[at[missed]] != gram[missed]]
            found = scores[at]
            found[other_gram] = 0.0
            yield part(own, key=piece.column(0), n_tokens=pa.array(n_tokens), n_known=pa.array(np.add.reduceat(known[word], of_text)),
                       base_score=pa.array(np.add.reduceat(base[word], of_text)), score=pa.array(np.add.reduceat(found, of_gram)))
            yield part(np.repeat(own, n_tokens)[other], word=pa.array([tokens[i] for i in other.tolist()], pa.binary()).cast(pa.string()))
            yield part(np.repeat(own, n_grams)[other_gram], gram=pa.array(gram[other_gram]))
            row += len(texts)

    parts = materialize(rows.mapInArrow(run, f"row bigint, key {key_type}, word string, gram bigint, n_tokens bigint, " + ", ".join(f"{c} double" for c in SUMS)), "text_parts")
    none = F.lit(0.0)
    by_word = parts.where("word is not null").select("row", "word").join(words, "word").select(
        "row", F.col("known").alias("n_known"), F.col("base").alias("base_score"), none.alias("score"))
    by_gram = parts.where("gram is not null").select("row", "gram").join(grams, "gram").select(
        "row", none.alias("n_known"), none.alias("base_score"), "score")
    joined = by_word.unionByName(by_gram).groupBy("row").agg(*(F.sum(c).alias(f"other_{c}") for c in SUMS))
    both = parts.where("n_tokens is not null").select("row", "key", "n_tokens", *SUMS).join(joined, "row", "left")
    total = {c: F.col(c) + F.coalesce(f"other_{c}", none) for c in SUMS}
    return both.select(F.col("key").alias(key), "n_tokens", total["n_known"].cast("bigint").alias("n_known"),
                       F.lit(train_tokens).cast("bigint").alias("train_tokens"), total["base_score"].alias("base_score"), total["score"].alias("score"))
