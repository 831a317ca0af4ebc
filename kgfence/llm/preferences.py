"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are the prompt and are rendered once.  What
follows differs, and is rendered as two completions in which only the assistant's turns are
trained on.

The result has one row for each rendered turn rather than one text for each pair, so a
conversation of any length is handled without being gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1  # place of turns without a number
TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def _digest(side: str) -> Column:
    """A fingerprint of one side's turns with one number; differs if role, text or count differ."""
    turn = F.when(F.col("side") == side, F.col("content"))
    return F.struct(F.count(turn), F.bit_xor(turn))


def format_pairs(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """Rendered turns of every pair.

    ``turns`` has ``pair``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.
    Returns (``pair``, ``part``: prompt, chosen or rejected, ``turn``, ``rendered``,
    ``trained``).  Turns are compared by number, the common beginning ends before the first
    number whose turns differ, and turns without a number come last.  Equal conversations are
    all prompt.  Repeated rows count once; a null text is empty, a null role is ``unknown``;
    rows with another ``side`` or no pair are left out.
    """
    rows = turns.where(F.col("side").isin("chosen", "rejected") & F.col(pair).isNotNull()).select(
        F.col(pair).alias("pair"), "side", F.coalesce(F.col("turn").cast("bigint"), F.lit(LAST)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    contents = rows.select("pair", "side", "turn", F.xxhash64("role", "text").alias("content")).distinct()  # no text is moved to compare turns
    differs = contents.groupBy("pair", "turn").agg((_digest("chosen") != _digest("rejected")).alias("differs"))
    ends = differs.where("differs").groupBy("pair").agg(F.min("turn").alias("end"))
    placed = rows.join(ends, "pair", "left").withColumn("shared", F.col("end").isNull() | (F.col("turn") < F.col("end"))).drop("end")
    kept = placed.where("side = 'chosen' or not shared")  # the prompt is taken from one side
    kept = kept.repartition(*kept.columns).distinct()  # by all columns, so that a long conversation is spread
    return kept.select(
        F.col("pair").alias(pair), F.when(F.col("shared"), "prompt").otherwise(F.col("side")).alias("part"),
        F.when(F.col("turn") < LAST, F.col("turn")).alias("turn"), F.format_string(TEMPLATE, "role", "text").alias("rendered"),
        (~F.col("shared") & (F.col("role") == "assistant")).alias("trained"))
