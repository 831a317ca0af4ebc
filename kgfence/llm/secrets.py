"""Find secrets in text: known forms by pattern, unknown ones by the entropy of their letters.

Patterns find assignments to password-like names, cloud access keys and long hexadecimal
strings.  Any other long string without spaces is a candidate.  A window slides over it, and
the Shannon entropy of the letters inside is kept up to date from the counts of the one
letter that leaves and the one that enters.  A candidate counts as a secret when its highest
window reaches the threshold of its character class, unless an allowed form matches it.

Positions are in code points, from 0, with the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import body

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds with their pattern, the group whose length counts, and its least length.
KNOWN_FORMS = [("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
#: Strings that may be keys: letters with digits or in both cases, no spaces.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])|(?=[A-Z+/_=-]*[a-z])(?=[a-z+/_=-]*[A-Z]))"
             r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits per letter that a window of 20 must reach, by the narrowest class that holds the candidate.
#: Of random strings of 20 letters in one case and digits, 1 to 2% stay below 3.4; of letters in both cases, 2% below 3.6.
THRESHOLDS = [("^[0-9a-fA-F]+$", 3.0), ("^([a-z0-9]+|[A-Z0-9]+)$", 3.4), ("^[A-Za-z]+$", 3.6), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9)]
#: Long strings that are no secrets: UUIDs, placeholders, paths of plain words, and words joined by capitals.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example|sample|dummy|placeholder|xxxx",
           r"^/?([a-z]+[0-9]{0,4}[/_-])+[a-z]*[0-9]{0,4}$",
           r"^[+/_=-]*+(([A-Z]?+[a-z]{2,}+|[A-Z][a-z](?![A-Za-z]))[+/_=-]*+)++$"]
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches, leftmost and non-overlapping, whose group is long enough."""
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(F.length(x["part"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(found, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def highest_entropy(letters: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per letter, of any ``window`` letters in a row."""
    def weight(count: Column) -> Column:  # count * log2(count), 0 for none
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)).cast("double"))).otherwise(0.0)

    def occurs(letter: Column, part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, letter, F.lit("")))

    def step(state: Column, letter: Column) -> Column:
        inside = state["inside"]
        full = F.length(inside) == window
        kept = F.when(full, F.substring(inside, F.lit(2), F.lit(window))).otherwise(inside)
        leaves, enters = occurs(F.substring(inside, F.lit(1), F.lit(1)), inside), occurs(letter, kept)
        total = (state["total"] - F.when(full, weight(leaves) - weight(leaves - 1)).otherwise(0.0)
                 + weight(enters + 1) - weight(enters))
        bits = F.when(F.length(kept) == window - 1, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], bits).alias("best"), F.concat(kept, letter).alias("inside"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit("").alias("inside"))
    return F.aggregate(F.split(letters, ""), start, step, lambda state: state["best"])


def _is_secret(candidate: Column) -> Column:
    least = F.coalesce(*(F.when(candidate.rlike(form), F.lit(bits)) for form, bits in THRESHOLDS))
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | candidate.rlike(form)
    return ~allowed & (highest_entropy(candidate) >= least)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``text``, ``spans``) with the secrets of every text.

    ``spans`` is an array of (start, rank, end, kind), ordered by start and then by kind:
    assign, access, hex, entropy.  Entropy spans never overlap those found by pattern.  A
    null text is returned as an empty one, without spans.
    """
    t = F.col("text")
    known = F.concat(*(_matches(t, p, kind, rank, group, least) for rank, (kind, p, group, least) in enumerate(KNOWN_FORMS)))
    rows = docs.select(docs[key].alias("key"), body(docs[text]).alias("text")).withColumn("known", known)
    rows = rows.withColumn("candidates", _matches(t, CANDIDATE, "entropy", len(KNOWN_FORMS), 0, WINDOW))

    def unknown(span: Column) -> Column:
        apart = ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return apart & _is_secret(F.substring(t, span["start"] + 1, span["end"] - span["start"]))

    spans = F.array_sort(F.concat("known", F.filter("candidates", unknown)))
    return rows.select(F.col("key").alias(key), F.col("text").alias(text), spans.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), marked.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))
