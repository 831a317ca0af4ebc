"""Prepare a corpus of documents for training: clean, mix and tokenize it.

Each stage takes a session, the documents that the stage before it kept, and the folder of the
input tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgfence.llm import bpe, mixing, secrets, simhash, toxicity
from kgfence.llm.queries import tokenizer_file
from kgfence.operators.ranking import materialize

TOXIC = 0.7


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells rows apart even where ids are missing or repeated."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))


def _once(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """``docs`` with one row of each ``_row``; ``counted`` has the ``_row`` of every row."""
    repeated = materialize(counted.groupBy("_row").count().where("count > 1").select("_row"), "repeated")
    if repeated.isEmpty():
        return docs
    one_each = docs.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return docs.join(repeated, "_row", "left_anti").unionByName(one_each)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC``."""
    rows = _with_row(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labels = rows.select("doc_id", "_row").join(labels, "doc_id").select("_row", "toxic")
    toxic = toxicity.score(rows, labels, key="_row").where(F.col("score") >= TOXIC).select("_row")
    return rows.join(materialize(toxic, "toxic"), "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of each class of near-duplicates; of repeated rows, one."""
    rows = _with_row(docs)
    classes = materialize(simhash.near_duplicates(rows, shingle_words=3, max_bits=2, key="_row"), "classes")
    first = F.col("_row") == F.col("component_id")
    kept = rows.join(classes.where(~first).select("_row"), "_row", "left_anti")
    return _once(kept, classes.where(first)).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    found = secrets.scan(docs.select(F.struct("*").alias("doc"), "text"), key="doc")
    redacted = found.select("doc", F.when(F.size("spans") > 0, secrets.redact(F.col("text"), F.col("spans"))).alias("redacted"))
    changed = {"text": F.coalesce("redacted", "doc.text"),
               "n_chars": F.coalesce(F.length("redacted"), "doc.n_chars").cast(docs.schema["n_chars"].dataType)}
    return redacted.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once, or repeated."""
    rows = _with_row(docs)
    mixed = materialize(mixing.mix(rows, weights=[1, 2, 3], max_copies=3, key="_row").select("_row", "copies"), "mix")
    copies = mixed.groupBy("_row").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    taken = _once(rows, mixed).join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
