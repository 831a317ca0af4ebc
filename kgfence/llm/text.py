"""Column helpers the corpus operators share: words, lower case and hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: ASCII white space as a plain string, for trimming.
SPACE_CHARS = " \t\n\x0b\x0c\r"


def body(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    inner = F.btrim(body(text), F.lit(SPACE_CHARS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def word_count(text: str | Column) -> Column:
    return F.regexp_count(body(text), F.lit(WORD)).cast("bigint")


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
