"""Column expressions over RDF terms and lexical forms.

All of them are native Spark expressions, so they stay inside whole-stage
codegen and push through the optimizer like any other predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lexical form "looks numeric" when, of its digits (any script), dots and letters,
# the last one is a digit or a dot.  Anchored with \z: Java's $ would also match
# before a final line break.
_LAST_DIGIT_OR_DOT = r"[\p{Nd}.][^\p{L}]*\z"

# A decimal number as the value reader accepts it: optional surrounding white space,
# a sign, ASCII digits with an optional point, and an optional exponent.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_name(term: str | Column) -> Column:
    """Text after the last '/', the whole term without one, empty after a trailing '/'.

    '#' does not split, so ``http://a/b#c`` gives ``b#c``.
    """
    return F.substring_index(_col(term), "/", -1)


def looks_numeric(lexical: str | Column) -> Column:
    """The last-character rule for numeric lexical forms; a '^' anywhere rejects the form."""
    c = _col(lexical)
    return (~c.contains("^")) & c.rlike(_LAST_DIGIT_OR_DOT)


def is_decimal(lexical: str | Column) -> Column:
    return _col(lexical).rlike(_DECIMAL)


def decimal_value(lexical: str | Column) -> Column:
    """The lexical form read as a double; null unless it is a finite decimal number.

    ``try_cast`` alone is too lenient (it reads ``NaN``, ``INF`` and ``1d``), so the
    form is checked against the decimal grammar first; overflow (``1e999``) gives null.
    """
    c = _col(lexical)
    v = F.when(is_decimal(c), F.trim(c).try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def contains_any(c: str | Column, needles) -> Column:
    """True when the column contains any of the substrings (case-sensitive)."""
    col = _col(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | col.contains(n)
    return cond
