"""N-Triples in and out.

Lines come either from a table of (dump, line_no, line) rows or from raw text
files.  Each line is matched once with one regular expression, which classes it as
blank, comment, triple or malformed and splits a triple into its terms.  Escapes are
decoded with native expressions, so parsing runs inside whole-stage codegen with no
Python per row.  Malformed lines go to a quarantine with their dump and line
number instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ntriples as N
from ..operators.ranking import materialize

LINE_COLUMNS = ("dump", "line_no", "line")
TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")
LINE_SCHEMA = "dump string, line_no bigint, line string"
#: Where a line of a text file lies: its file, the start of the file's split, and its row in the task.
PLACE_COLUMNS = ("_file", "_start", "_row")


def file_lines(texts: DataFrame) -> DataFrame:
    """Rows of a text source, batch or stream, as (dump, line) with the file and file split they come from."""
    return texts.select(F.col("_metadata.file_name").alias("dump"), F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines of :func:`file_lines` with their row in the task that reads them, ready for :func:`number_lines`."""
    return lines.withColumn("_row", F.monotonically_increasing_id())


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files, not numbered yet.  Only a line feed ends a line; a carriage return stays in it."""
    return placed_lines(file_lines(spark.read.option("lineSep", "\n").text(path)))


def number_lines(stored: DataFrame) -> DataFrame:
    """``line_no`` in place of the place columns: 1-based line numbers per file.

    One task reads a file split from end to end, so a line's number is its row within the
    split plus the lines of the splits before it.  Those are counted into a table with one
    row for each split, which is all that is sent around: no line is sorted or shuffled.
    The rows must be stored, so that both readings see the same splits.
    """
    splits = stored.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1
    shifts = splits.select("_file", "_start", shift.alias("_shift"))
    # One row for each file split, a millionth of the text.
    return (stored.join(F.broadcast(shifts), ["_file", "_start"]).withColumn("line_no", F.col("_row") + F.col("_shift"))
            .drop(*PLACE_COLUMNS, "_shift"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files as (dump, line_no, line) rows, with 1-based line numbers per file."""
    return number_lines(materialize(read_placed_lines(spark, path), "dump_lines")).select(*LINE_COLUMNS)


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """N-Triples text files as a triple table (subject, predicate, object, object_kind, datatype, lang).

    Malformed lines are left out; ``ntriples_rejects`` over the same lines lists them.
    """
    return triples_of(split_lines(read_placed_lines(spark, path))).select(*TRIPLE_COLUMNS)


def _without_ends(term: Column, start: int = 1) -> Column:
    """A term without its last character and its first ``start``."""
    return F.substring(term, F.lit(start + 1), F.length(term) - start - 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``line_class`` and, for a triple, its terms; ``line`` is kept for malformed lines."""
    read = lines.withColumn("_terms", N.line_terms("line"))
    read = read.withColumn("line_class", N.line_class("line", "_terms"))
    subject, predicate, obj, tag = (F.get("_terms", i) for i in range(4))
    kind = F.when(obj.startswith("<"), "iri").when(obj.startswith("_:"), "bnode").otherwise("literal")
    triple = {
        "subject": F.when(subject.startswith("<"), N.unescape(_without_ends(subject))).otherwise(subject),
        "predicate": N.unescape(predicate),
        "object": F.when(obj.startswith("_:"), obj).otherwise(N.unescape(_without_ends(obj))),
        "object_kind": kind,
        "datatype": F.when(tag.startswith("^^"), N.unescape(_without_ends(tag, 3))),
        "lang": F.when(tag.startswith("@"), F.substring(tag, 2, 1 << 30)),
    }
    is_triple = F.col("line_class") == "triple"
    others = [c for c in lines.columns if c != "line"]
    return read.select(*others, "line_class", F.when(F.col("line_class") == "malformed", F.col("line")).alias("line"),
                       *(F.when(is_triple, term).alias(name) for name, term in triple.items()))


def triples_of(split: DataFrame) -> DataFrame:
    """The triples among the lines of :func:`split_lines`."""
    return split.where("line_class = 'triple'").drop("line_class", "line")


def rejects_of(split: DataFrame) -> DataFrame:
    """The malformed lines among those of :func:`split_lines`, exactly as stored."""
    return split.where("line_class = 'malformed'").drop("line_class", *TRIPLE_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid triple lines as (dump, line_no, subject, predicate, object, object_kind, datatype, lang)."""
    return triples_of(split_lines(lines)).select("dump", "line_no", *TRIPLE_COLUMNS)


def ntriples_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, comments nor valid triples, exactly as stored."""
    return rejects_of(split_lines(lines)).select(*LINE_COLUMNS)


def dump_ingest_report(lines: DataFrame) -> DataFrame:
    """Per dump: all lines and how many were blank, comments, triples or malformed."""
    c = split_lines(lines).select("dump", "line_class")
    counts = [F.count_if(F.col("line_class") == k).alias(name)
              for k, name in (("blank", "blank"), ("comment", "comments"), ("triple", "triples"),
                              ("malformed", "malformed"))]
    return c.groupBy("dump").agg(F.count("*").alias("lines"), *counts)


def exported_terms(triples: DataFrame) -> DataFrame:
    """The distinct triples as an export reads them, with ``writable``: whether a line can hold them.

    Object kinds are trimmed and read in any letter case, ``uri`` as ``iri``.  Only literals
    have a datatype or language, and a datatype goes before a language.  No line can hold
    another kind, a missing term, or a blank node label or language tag that breaks the grammar.
    """
    kind = F.lower(F.trim("object_kind"))
    kind = F.when(kind == "uri", "iri").otherwise(kind)
    datatype = F.when(kind == "literal", F.col("datatype"))
    lang = F.when((kind == "literal") & F.col("datatype").isNull(), F.col("lang"))
    read = triples.select("subject", "predicate", "object", kind.alias("object_kind"), datatype.alias("datatype"), lang.alias("lang"))
    label = rf"^{N.BNODE}\z"
    ok = (F.col("object_kind").isin("iri", "bnode", "literal") & F.col("predicate").isNotNull() & F.col("object").isNotNull()
          & (~F.col("subject").startswith("_:") | F.col("subject").rlike(label))
          & ((F.col("object_kind") != "bnode") | F.col("object").rlike(label))
          & (F.col("lang").isNull() | F.col("lang").rlike(rf"^{N.LANG}\z")))
    return read.distinct().withColumn("writable", F.coalesce(ok, F.lit(False)))


def unwritable_triples(triples: DataFrame) -> DataFrame:
    """The distinct triples that no N-Triples line can hold, as the export reads them."""
    return exported_terms(triples).where("not writable").drop("writable")


def to_ntriples(triples: DataFrame) -> DataFrame:
    """One N-Triples line per distinct triple, as (line); see :func:`exported_terms` for how rows are read.

    Parsing the lines gives back exactly the triples written; :func:`unwritable_triples` has the others.
    """
    def iri(name: str) -> Column:
        return F.concat(F.lit("<"), N.escape_iri(F.col(name)), F.lit(">"))

    tag = F.when(F.col("datatype").isNotNull(), F.concat(F.lit("^^"), iri("datatype"))).when(
        F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang"))).otherwise("")
    literal = F.concat(F.lit('"'), N.escape_literal(F.col("object")), F.lit('"'), tag)
    subject = F.when(F.col("subject").startswith("_:"), F.col("subject")).otherwise(iri("subject"))
    obj = F.when(F.col("object_kind") == "iri", iri("object")).when(F.col("object_kind") == "bnode", F.col("object")).otherwise(literal)
    return exported_terms(triples).where("writable").select(F.concat_ws(" ", subject, iri("predicate"), obj, F.lit(".")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row, replacing any earlier output at ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of dump lines, read with the fixed (dump, line_no, line) schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)
