"""Quality rules whose cut-offs are chosen from labelled documents with a guarantee.

Every text is measured: symbols, capitals and repeats, each as a share.  How odd a text is
within its stratum (a language, say) is one number: the furthest that any of its measures lies
above the stratum's median, in units of the measure's interquartile range.  No label has a part
in it.  A stratum has one cut-off for this number, which moves the limits of all measures
together, and texts that reach it are rejected.

A cut-off is allowed if the labelled good documents show that it rejects at most ``risk`` of
all good documents, by whatever measure: with n of them in the stratum and k rejected, the
chance of so few rejections at that risk, P(Binomial(n, risk) <= k), must not exceed the error
level.  That level is divided by the number of strata, so all guarantees hold together.  As a
lower cut-off rejects all that a higher one does, the cut-offs of a stratum need no further
correction.  Among the allowed ones the rule takes the one that separates bad from good best,
and the highest of equals.  A stratum with too few labels to prove anything gets no rule: with
the default risk and error it takes 299 good documents for one stratum and 436 for each of four.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import materialize
from .text import body, words

GRID = 500  # steps that a share between 0 and 1 is read in
LEAST_RANGE = 10  # steps that count as a measure's interquartile range, at least
ODD_STEPS = 20  # steps that a distance of one interquartile range is read in, so that a stratum has at most a thousand cut-offs
MEASURES = ["symbols", "capitals", "repeats", "same_lines"]


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts and shares of every text; a null text counts as empty.

    Returns (``key``, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``) and the shares in ``MEASURES``.  ``n_repeat_words`` counts the words
    inside three-word windows that occur at least twice in the text.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
                       body(docs[text]).alias("text"), words(docs[text]).alias("words"))
    n = F.size("words")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))))
    rows = rows.select(
        "key", "stratum", n.alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        lines.alias("lines"), F.sort_array(windows).alias("windows"))
    same = F.filter("windows", lambda w, j: (F.get("windows", j - 1)["h"] == w["h"]).eqNullSafe(F.lit(True))
                    | (F.get("windows", j + 1)["h"] == w["h"]).eqNullSafe(F.lit(True)))
    covered = F.array_distinct(F.flatten(F.transform(same, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    counts = rows.select(
        "key", "stratum", *(F.col(c).cast("bigint") for c in ("n_words", "word_chars", "n_symbols", "n_capitals")),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.least(F.try_divide(F.col(part), F.col(whole)), F.lit(1.0)), F.lit(0.0))

    return counts.select(
        F.col("key").alias(key), "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbols"), share("n_capitals", "word_chars").alias("capitals"),
        share("n_repeat_words", "n_words").alias("repeats"), share("n_dup_lines", "n_lines").alias("same_lines"))


def allowed_rejections(good: Column, risk: float, log_error: Column) -> Column:
    """The most rejections among ``good`` documents that still prove the risk, or -1 if none does.

    Sums the binomial terms in logarithms, so that it works for any number of documents.
    """
    odds = math.log(risk / (1 - risk))
    first = good * math.log1p(-risk)

    def step(state: Column, i: Column) -> Column:
        term = state["term"] + F.ln(good - i + 1) - F.ln(i) + odds
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("total"), F.when(total <= log_error, i).otherwise(state["k"]).alias("k"))

    start = F.struct(first.alias("term"), first.alias("total"), F.when(first <= log_error, F.lit(0)).otherwise(F.lit(-1)).cast("bigint").alias("k"))
    most = F.greatest(F.least(good, F.ceil(good * risk)), F.lit(1)).cast("bigint")
    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), most), start, step, lambda state: state["k"])


def rate(measured: DataFrame) -> DataFrame:
    """``measured`` with each measure's distance above its stratum's median (``MEASURES`` with ``_odd``) and the furthest, ``odd``."""
    def step(measure: str) -> Column:
        return F.floor(F.col(measure) * GRID).cast("int")

    usual = measured.groupBy("stratum").agg(*(F.percentile(step(m), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{m}_usual")
                                              for m in MEASURES))  # a row for each stratum
    rated = measured.join(usual, "stratum")
    for m in MEASURES:
        low, median, high = (F.col(f"{m}_usual")[i] for i in range(3))
        odd = (step(m) - median) / F.greatest(high - low, F.lit(LEAST_RANGE))
        rated = rated.withColumn(f"{m}_odd", F.floor(odd * ODD_STEPS) / ODD_STEPS)
    return rated.drop(*(f"{m}_usual" for m in MEASURES)).withColumn("odd", F.greatest(*(f"{m}_odd" for m in MEASURES)))


def cutoffs(rated: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """(``stratum``, ``cutoff``) from rows with ``stratum``, ``odd`` and ``good``, for strata that can have a rule.

    ``good`` is true for documents to keep.  Rows without a label are left out.
    """
    counts = (rated.where(F.col("good").isNotNull()).groupBy("stratum", "odd")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    counts = materialize(counts, "labelled_by_oddness")
    tests = counts.select("stratum").distinct().count() or 1
    above = Window.partitionBy("stratum").orderBy(F.desc("odd"))
    totals = counts.groupBy("stratum").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    totals = totals.withColumn("most", allowed_rejections(F.col("n_good"), risk, F.lit(math.log(error / tests))))
    tried = (counts.select("*", F.sum("good").over(above).alias("good_out"), F.sum("bad").over(above).alias("bad_out"))
             .join(totals, "stratum").where("odd > 0 and good_out <= most and bad_out > 0"))
    gain = F.col("bad_out") / F.col("n_bad") - F.col("good_out") / F.col("n_good") / risk
    return tried.withColumn("gain", gain).where("gain > 0").groupBy("stratum").agg(F.max(F.struct("gain", "odd"))["odd"].alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05, key: str = "doc_id",
          text: str = "text", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """The counts of every text with ``rejected_by``, the measures that reject it, and ``ruled``.

    ``ruled`` is false where the stratum has no rule.  ``labels`` has ``key`` and ``label`` (1
    good, 0 bad) for some documents; a document's label sets cut-offs only and never decides
    its own verdict.  A null stratum counts as an empty one.  Repeated rows are judged alike, a
    row without a key like any other, and a document with both labels counts as bad.
    """
    rated = rate(materialize(measure(docs, key, text, stratum), "measures"))
    known = labels.groupBy(labels[key].alias(key)).agg(F.min(labels[label] == 1).alias("good")).where("good is not null")
    judged = rated.join(cutoffs(rated.join(known, key), risk, error), "stratum", "left")
    out = F.array_compact(F.array(*(F.when(F.col(f"{m}_odd") >= F.col("cutoff"), F.lit(m)) for m in MEASURES)))
    return judged.withColumns({"rejected_by": out, "ruled": F.col("cutoff").isNotNull()}).drop(
        "stratum", "cutoff", "odd", *(f"{m}_odd" for m in MEASURES))
