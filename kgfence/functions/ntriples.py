"""Column expressions for N-Triples lines: classification, term splitting, escapes.

The line grammar is one Java regular expression.  Repetitions of escapes are
written as unrolled loops (``[^x\\\\]*+(?:\\\\.[^x\\\\]*+)*+``) so the matcher
never recurses per character, which keeps 6 KB literals safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four hexadecimal digits outside the surrogate range, and a pair of surrogates.  Other
# surrogates and code points above 10FFFF stand for no character, so their lines are malformed.
_HEX4 = r"(?:[0-9A-CEFa-cef][0-9A-Fa-f]{3}|[Dd][0-7][0-9A-Fa-f]{2})"
_PAIR = r"[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
_ESC = (rf"\\(?:[tbnrf\"'\\]|u{_HEX4}|u{_PAIR}"
        rf"|U(?:0000{_HEX4}|000[1-9A-Fa-f][0-9A-Fa-f]{{4}}|0010[0-9A-Fa-f]{{4}}))")
_IRI_CHARS = r"[^<>\\\x00-\x20]"
IRI_BODY = f"{_IRI_CHARS}*+(?:{_ESC}{_IRI_CHARS}*+)*+"
_LIT_CHARS = r"[^\"\\\n\r]"
LITERAL_BODY = f"{_LIT_CHARS}*+(?:{_ESC}{_LIT_CHARS}*+)*+"
BNODE = r"_:[\p{L}\p{N}_](?:[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-])?"
LANG = r"[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"

# Groups: 1 subject term, 2 predicate IRI body, 3 object IRI or blank node, 4 quoted literal, 5 its datatype or tag.
LINE = (
    rf"^[ \t]*(<{IRI_BODY}>|{BNODE})[ \t]+<({IRI_BODY})>[ \t]+"
    rf"(?:(<{IRI_BODY}>|{BNODE})|(\"{LITERAL_BODY}\")(\^\^<{IRI_BODY}>|@{LANG})?)[ \t]*\.[ \t\r]*\z"
)
# Characters that an exported IRI holds only as escapes.
IRI_ESCAPED = r"[<>\"{}|^`\\\x00-\x20]"
BLANK = r"^\s*\z"
COMMENT = r"^\s*#"

# Pieces of an escaped text: runs of \u escapes (decoded together, so surrogate pairs
# survive), \U escapes, single-character escapes, and runs of plain text.
_PIECES = r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+"

# Single-character escapes and what they stand for.
_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def line_terms(line: str | Column) -> Column:
    """[subject, predicate, object, datatype or tag] of a triple line, as written; one element for other lines.

    The line is matched once.  Its groups come back separated by line breaks, which no line holds.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, LINE, "$1\n$2\n$3$4\n$5"), "\n", -1)


def line_class(line: str | Column, terms: str | Column) -> Column:
    """'blank', 'comment', 'triple' or 'malformed', from a line and its :func:`line_terms`."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(F.size(terms) > 1, "triple").when(c.rlike(BLANK), "blank").when(c.rlike(COMMENT), "comment")
            .otherwise("malformed"))


def unescape(text: Column) -> Column:
    """Decode N-Triples escapes with native expressions.

    The text is cut into pieces; a run of ``\\uXXXX`` escapes is read as UTF-16BE
    bytes, a ``\\UXXXXXXXX`` escape as UTF-32, and the eight one-character escapes map
    to their characters.  Text without a backslash is returned as is.
    """
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), 0)

    def decode_piece(p: Column) -> Column:
        echar = F.lit(None).cast("string")
        for k, v in _ECHAR.items():
            echar = F.when(p == F.lit("\\" + k), F.lit(v)).otherwise(echar)
        return (
            F.when(p.startswith("\\u"), F.decode(F.unhex(F.regexp_replace(p, r"\\u", "")), "UTF-16BE"))
            .when(p.startswith("\\U"), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"))
            .when(p.startswith("\\"), echar)
            .otherwise(p)
        )

    decoded = F.array_join(F.transform(pieces, decode_piece), "")
    return F.when(text.contains("\\"), decoded).otherwise(text)


def escape_literal(text: Column) -> Column:
    """Escape a lexical form for a quoted N-Triples literal (\\\\, \\", \\n, \\r, \\t)."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def escape_iri(text: Column) -> Column:
    """An IRI with the characters that may not stand between brackets written as \\uXXXX."""
    escaped = F.transform(F.split(text, ""), lambda ch: F.when(
        ch.rlike(IRI_ESCAPED), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(ch)), 4, "0"))).otherwise(ch))
    return F.when(text.rlike(IRI_ESCAPED), F.array_join(escaped, "")).otherwise(text)
