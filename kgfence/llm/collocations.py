"""Find the phrases of each language whose words belong together most.

A phrase is two to ``longest`` words in a row that occur together at least ``least`` times.
Cut in two, it scores ``2,000,000 a / (l + r)``: how often it occurs, against how often its
parts do.  The weakest cut counts.  A phrase gives way to a longer one that holds it and
accounts for four fifths of its occurrences.

Phrases are grown by branch and bound.  A phrase that begins with q occurs at most as often
as q, so no such phrase scores more than ``2,000,000 f(q) / (f(first word of q) + f(q))``; the
same holds for endings.  The best pairs of words set a first score to reach.  Only phrases
whose bound reaches it are grown, by one more word in each pass over the texts.  If a language
then has too few surviving phrases, its score is lowered and more of them are grown.  Once
there are enough, every phrase with that score is known, ties included.

Phrases are counted exactly: in part within each task, then by Spark.  Which of them to count
is read from a bitmap of fixed size.  Chance hits in it cost time but change no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import materialize

#: Capitals become small, a tab a space, and every sign that ends a piece of text a full stop.
READ_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
STOP = b"."

SCALE = 2_000_000
BITS = 1 << 26  # size of the bitmaps: 8 MB
TASK_TOKENS = 2_000_000  # words a task reads before it counts them
SLICE = 1 << 20  # bytes of a text read at a time
ROWS = 50_000  # rows that a task hands on at a time
#: Bits of a phrase's hash that find its place in a bitmap, for each thing the bitmap can say of it.
FREQUENT, GROWS_RIGHT, GROWS_LEFT = 0, 19, 38
WIDEN = 16


def _rotated(number, by: int):
    """64-bit rotation, for columns and for numpy alike."""
    if not by:
        return number
    if isinstance(number, Column):
        return F.shiftleft(number, by).bitwiseOR(F.shiftrightunsigned(number, 64 - by))
    return (number << np.uint64(by)) | (number >> np.uint64(64 - by))


def _place(size: int, mark: int) -> Column:
    """The place of (``lang``, ``phrase``) in a bitmap; phrases have ``size`` words."""
    words = F.split("phrase", " ")
    hashes = [_rotated(F.xxhash64(w), i) for i, w in enumerate([F.col("lang"), *(words[i] for i in range(size))])]
    return F.shiftrightunsigned(reduce(Column.bitwiseXOR, hashes), mark).bitwiseAND(F.lit(BITS - 1))


class Bitmap:
    """A set of phrases, with chance hits, in ``BITS`` bits."""

    def __init__(self, places: DataFrame):
        """``places`` has the column ``place``; at most ``BITS`` bits come to the driver."""
        at = F.col("place") + 1
        parts = places.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        self.bits = np.zeros(BITS // 8, np.uint8)
        for part, bits in parts.toLocalIterator():
            self.bits[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, hashes: np.ndarray, mark: int) -> np.ndarray:
        at = (hashes >> np.uint64(mark)) & np.uint64(BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, int]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class PhraseCounter:
    """Counts the phrases of ``size`` words that a task reads, language by language."""

    def __init__(self, size: int, frequent: Bitmap | None, growing: Bitmap | None):
        self.size, self.frequent, self.growing = size, frequent, growing
        self.clear()

    def clear(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.stop = self.ids[STOP]
        self.read: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        self.held = 0

    def add(self, lang: str, text: str) -> Iterator[tuple[str, str, int]]:
        """The rows of :meth:`add_text` one by one."""
        return _single_rows(self.add_text(lang, text))

    def counts(self) -> Iterator[tuple[str, str, int]]:
        """The rows of :meth:`held_counts` one by one."""
        return _single_rows(self.held_counts())

    def add_text(self, lang: str, text: str) -> Iterator[pa.RecordBatch]:
        """Read a text; gives (``lang``, ``phrase``, ``n``) rows whenever enough words are held."""
        flat, start = text.encode().translate(READ_BYTES).replace(STOP, b" . "), 0
        while start < len(flat):
            end = flat.find(b" ", start + SLICE)
            end = len(flat) if end < 0 else end
            words = flat[start:end].split()
            self._hold(lang, words)
            start = end
            if self.held >= TASK_TOKENS:
                yield from self.held_counts()
                self._hold(lang, words[max(0, len(words) - self.size + 1) :] if start < len(flat) else [])
        self._hold(lang, [STOP])

    def _hold(self, lang: str, words: list[bytes]) -> None:
        self.read[lang].append(np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)))
        self.held += len(words)

    def held_counts(self) -> Iterator[pa.RecordBatch]:
        """The phrases held, joined by Arrow and not one by one."""
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in self.ids], np.uint64)
        words = pa.array(self.ids, pa.binary()).cast(pa.string())
        for lang, read in self.read.items():
            ids = np.concatenate(read)
            starts, counts = self._phrases(ids, hashes, np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42)))
            for at in range(0, len(starts), ROWS):
                parts = [words.take(pa.array(ids[starts[at : at + ROWS] + i])) for i in range(self.size)]
                phrases = pc.binary_join_element_wise(*parts, " ")
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts[at : at + ROWS], pa.int64())],
                                                 ["lang", "phrase", "n"])
        self.clear()

    def _phrases(self, ids: np.ndarray, words: np.ndarray, lang: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct phrase first starts, and how often it occurs.

        ``codes`` numbers the phrases of one length by where they start, with -1 for none.  Two
        that start side by side make a phrase of one word more.
        """
        known = np.ones(len(words), bool) if self.frequent is None else self.frequent.has(lang ^ _rotated(words, 1), FREQUENT)
        known[self.stop] = False
        codes = np.where(known[ids], ids, -1)
        if self.size == 1:
            _, first, counts = np.unique(codes, return_index=True, return_counts=True)
            return first[codes[first] >= 0], counts[codes[first] >= 0]
        right = left = None
        for size in range(2, self.size + 1):
            starts = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
            if size == self.size and right is not None:
                starts = starts[right[codes[starts]] | left[codes[starts + 1]]]
            _, first, numbers, counts = np.unique(codes[starts] << 32 | codes[starts + 1], return_index=True, return_inverse=True,
                                                  return_counts=True)
            first = starts[first]
            if size < self.size:
                hashes = reduce(np.bitwise_xor, (_rotated(words[ids[first + i]], i + 1) for i in range(size)), lang)
                known = self.frequent.has(hashes, FREQUENT) if size == 2 else np.ones(len(first), bool)
                codes = np.full(len(ids), -1)
                codes[starts] = np.where(known[numbers], numbers, -1)
                right, left = self.growing.has(hashes, GROWS_RIGHT), self.growing.has(hashes, GROWS_LEFT)
        return first, counts


def _count(texts: DataFrame, size: int, frequent: Bitmap | None = None, growing: Bitmap | None = None, least: int = 1) -> DataFrame:
    """(``lang``, ``phrase``, ``a``): how often each phrase of ``size`` words occurs, from ``least`` times."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, growing))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(size, *shared.value)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield from counter.add_text(lang, text)
        yield from counter.held_counts()

    counted = texts.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return materialize(counted.where(F.col("a") >= least), f"phrases_{size}")


def _score(a: Column, parts: Column) -> Column:
    """``SCALE * a div parts``, exact beyond 64 bits."""
    scaled, parts = F.lit(SCALE).cast("decimal(7,0)") * a.cast("decimal(19,0)"), parts.cast("decimal(20,0)")
    return ((scaled - scaled % parts) / parts).cast("bigint")


def _scored(level: DataFrame, size: int, counts: DataFrame) -> DataFrame:
    """The phrases of a level with their weakest cut: (``lang``, ``phrase``, ``a``, ``score``, ``l``, ``r``)."""
    cuts = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("left"),
                                        F.substring_index("phrase", " ", k - size).alias("right")) for k in range(1, size))))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cut = level.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l").cast("decimal(19,0)") + F.col("r")).alias("score"), "k", "l", "r"))
    return (cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a")
            .agg(weakest.alias("cut"), F.count("*").alias("known")).where(F.col("known") == size - 1)
            .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))


def _growing(level: DataFrame, size: int, words: DataFrame, needed: DataFrame) -> Bitmap:
    """The phrases of a level that longer ones with the needed score may begin or end with."""
    marked = []
    for mark, end in ((GROWS_RIGHT, 1), (GROWS_LEFT, -1)):
        outer = words.select("lang", F.col("phrase").alias("outer"), F.col("a").alias("f"))
        bound = _score(F.col("a"), F.col("f").cast("decimal(19,0)") + F.col("a"))
        marked.append(level.withColumn("outer", F.substring_index("phrase", " ", end)).join(outer, ["lang", "outer"])
                      .join(needed, "lang").where(bound >= F.col("needed")).select(_place(size, mark).alias("place")))
    return Bitmap(marked[0].unionByName(marked[1]))


def _surviving(scored: DataFrame, longer: DataFrame, size: int) -> DataFrame:
    """Without the phrases that one of the ``longer`` ones, of one word more, accounts for."""
    held = [longer.select("lang", F.substring_index("phrase", " ", n).alias("phrase"), F.col("a").alias("f")) for n in (size, -size)]
    most = held[0].unionByName(held[1]).groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    return scored.join(most.where("f > 0"), ["lang", "phrase"], "left").where("f is null or 5 * f < 4 * a").drop("f")


def mine(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: (``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``).

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of
    the language.  Equal scores rank by ``a``, then by phrase.  Texts are read in small letters;
    words are cut at spaces and tabs, and no phrase runs across ``. , ; : ! ?`` or a line end.
    A null language counts as ``und``, a null text as empty; repeated rows all count.
    """
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), F.coalesce(docs[text], F.lit("")).alias("text"))
    all_words = _count(texts, 1)
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = all_words.where(F.col("a") >= least)
    pairs = _count(texts, 2, Bitmap(words.select(_place(1, FREQUENT).alias("place"))), least=least)
    frequent = Bitmap(words.select(_place(1, FREQUENT).alias("place")).unionByName(pairs.select(_place(2, FREQUENT).alias("place"))))
    open_pairs = materialize(_scored(pairs, 2, words), "scored_pairs")
    found, tried = [], 4 * top
    while True:
        best = open_pairs.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("place") <= tried)
        needed = materialize(best.groupBy("lang").agg(F.when(F.count("*") == tried, F.min("score")).otherwise(0).alias("needed")), "needed")
        levels = {1: words, 2: pairs}
        for size in range(3, longest + 1):
            levels[size] = _count(texts, size, frequent, _growing(levels[size - 1], size - 1, words, needed), least)
        counts = reduce(DataFrame.unionByName, levels.values())
        kept = []
        for size in range(2, longest + 1):
            scored = _scored(levels[size], size, counts).join(needed, "lang").where("score >= needed").drop("needed")
            kept.append(_surviving(scored, levels[size + 1], size) if size < longest else scored)
        kept = materialize(reduce(DataFrame.unionByName, kept), "surviving")
        enough = needed.join(kept.groupBy("lang").count(), "lang", "left").where((F.col("needed") == 0) | (F.col("count") >= top)).select("lang")
        found.append(kept.join(enough, "lang", "left_semi"))
        open_pairs = open_pairs.join(enough, "lang", "left_anti")
        if open_pairs.isEmpty():
            break
        tried *= WIDEN
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
