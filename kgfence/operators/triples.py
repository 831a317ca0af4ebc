"""Row filters and projections over the triple table, and the numeric facts.

The triple table has the columns subject, predicate, object, object_kind,
datatype and lang, all strings.  Every function here is a narrow
DataFrame -> DataFrame step, so Catalyst fuses them into one scan stage and
pushes the equality and IN predicates down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.terms import contains_any, decimal_value, is_decimal, local_name, looks_numeric

TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")
FACT_COLUMNS = ("subject", "predicate", "lexical", "value")


def literal_triples(triples: DataFrame) -> DataFrame:
    """Triples whose object is a literal."""
    return triples.where(F.col("object_kind") == "literal")


def numeric_datatype_triples(triples: DataFrame, numeric_datatypes=config.NUMERIC_DATATYPES) -> DataFrame:
    """Literal triples typed with one of the numeric datatypes (exact match)."""
    return literal_triples(triples).where(F.col("datatype").isin(list(numeric_datatypes)))


def exclude_predicates(triples: DataFrame, excluded=config.EXCLUDED_PREDICATES) -> DataFrame:
    """Drop triples whose full predicate IRI contains an identifier-property substring."""
    return triples.where(~contains_any("predicate", excluded))


def numeric_lexical_triples(triples: DataFrame) -> DataFrame:
    """Literal triples whose lexical form looks numeric under the last-character rule."""
    return literal_triples(triples).where(looks_numeric("object"))


def hypernym_triples(triples: DataFrame, hypernym_predicate=config.HYPERNYM_PREDICATE) -> DataFrame:
    return triples.where(F.col("predicate") == hypernym_predicate)


def type_triples(triples: DataFrame, type_namespaces=config.TYPE_NAMESPACES) -> DataFrame:
    """rdf:type triples whose class IRI contains one of the type namespaces."""
    return triples.where((F.col("predicate") == config.RDF_TYPE) & contains_any("object", type_namespaces))


def local_names(triples: DataFrame) -> DataFrame:
    """Subject, predicate and IRI objects shortened to their local names."""
    return triples.select(
        local_name("subject").alias("subject"),
        local_name("predicate").alias("predicate"),
        F.when(F.col("object_kind") == "iri", local_name("object")).otherwise(F.col("object")).alias("object"),
        "object_kind", "datatype", "lang",
    )


def _identity(col: str, identity: str):
    if identity == "local":
        return local_name(col)
    if identity == "iri":
        return F.col(col)
    raise ValueError(f"identity must be 'local' or 'iri', not {identity!r}")


def carries_number(numeric_datatypes=config.NUMERIC_DATATYPES, excluded=config.EXCLUDED_PREDICATES) -> Column:
    """Whether a triple is a numeric measurement: all filters of the fact extraction as one condition."""
    return ((F.col("object_kind") == "literal") & F.col("datatype").isin(list(numeric_datatypes))
            & ~contains_any("predicate", excluded) & looks_numeric("object"))


def numeric_triples(triples: DataFrame, numeric_datatypes=config.NUMERIC_DATATYPES,
                    excluded=config.EXCLUDED_PREDICATES) -> DataFrame:
    """Triples that carry a numeric measurement: all filters of the fact extraction, no projection."""
    return triples.where(carries_number(numeric_datatypes, excluded))


def subject_predicates(triples: DataFrame, **kw) -> DataFrame:
    """(subject, predicate) local names of the numeric triples, repeats kept."""
    return numeric_triples(triples, **kw).select(
        local_name("subject").alias("subject"), local_name("predicate").alias("predicate"))


def numeric_facts(triples: DataFrame, identity: str = "local", numeric_datatypes=config.NUMERIC_DATATYPES,
                  excluded=config.EXCLUDED_PREDICATES) -> DataFrame:
    """Distinct (subject, predicate, lexical) facts with their value (null when unreadable).

    The datatype is not part of the key, so one lexical form typed two ways is one
    fact.  The distinct hashes on all three key columns, so a subject holding a
    large share of the rows does not land in one task.
    """
    return (
        numeric_triples(triples, numeric_datatypes, excluded)
        .select(_identity("subject", identity).alias("subject"),
                _identity("predicate", identity).alias("predicate"),
                F.col("object").alias("lexical"))
        .distinct()
        .withColumn("value", decimal_value("lexical"))
    )


def subject_fact_sets(facts: DataFrame) -> DataFrame:
    """Each subject's facts as one sorted array of (predicate, lexical, value) structs."""
    return (
        facts.groupBy("subject")
        .agg(F.array_sort(F.collect_list(F.struct("predicate", "lexical", "value"))).alias("facts"))
        .withColumn("n_facts", F.size("facts").cast("bigint"))
    )


def malformed_numeric_literals(triples: DataFrame, numeric_datatypes=config.NUMERIC_DATATYPES,
                               excluded=config.EXCLUDED_PREDICATES) -> DataFrame:
    """Numeric-typed literals that the fact extraction drops or cannot read, with the reason."""
    lex = F.col("lexical")
    v = F.when(is_decimal(lex), F.trim(lex).try_cast("double"))
    reason = (
        F.when(lex.contains("^"), "caret")
        .when(~looks_numeric(lex), "not_numeric")
        .when(v.isNull(), "unparsable")
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), "not_finite")
    )
    return (
        exclude_predicates(numeric_datatype_triples(triples, numeric_datatypes), excluded)
        .select(local_name("subject").alias("subject"), local_name("predicate").alias("predicate"),
                F.col("object").alias("lexical"), "datatype")
        .distinct()
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def local_name_collisions(triples: DataFrame) -> DataFrame:
    """Local names reached from two or more distinct full subject IRIs."""
    return (
        triples.select("subject").distinct()
        .groupBy(local_name("subject").alias("local_name"))
        .agg(F.count("*").alias("iris"), F.array_sort(F.collect_list("subject")).alias("subject_iris"))
        .where(F.col("iris") >= 2)
    )


def validate_triples(triples: DataFrame) -> DataFrame:
    """Rows of the triple table that break the term model, each with its first failing reason."""
    kind = F.col("object_kind")
    subj = F.col("subject")
    reason = (
        F.when(~kind.isin("iri", "bnode", "literal") | kind.isNull(), "bad_kind")
        .when(subj.isNull() | (subj == "") | ~(subj.startswith("_:") | subj.rlike(r"^\p{L}[^:]*:")), "bad_subject")
        .when(F.col("predicate").isNull() | ~F.col("predicate").contains(":"), "bad_predicate")
        .when(kind.isin("iri", "bnode") & (F.col("datatype").isNotNull() | F.col("lang").isNotNull()), "tagged_term")
        .when((kind == "literal") & F.col("datatype").isNotNull() & F.col("lang").isNotNull(), "both_tags")
    )
    return triples.withColumn("reason", reason)


def triple_quarantine(triples: DataFrame) -> DataFrame:
    return validate_triples(triples).where(F.col("reason").isNotNull())


def clean_triples(triples: DataFrame) -> DataFrame:
    return validate_triples(triples).where(F.col("reason").isNull()).drop("reason")
