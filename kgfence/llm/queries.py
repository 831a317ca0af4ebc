"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder of the Parquet tables (``documents``,
``labels``, ``embeddings``, ``benchmark``) and returns one row per document or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, collocations, kdtree, lexical, mixing, packing, ppm, quality, secrets, sharding, simhash,
               toxicity)
from .text import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose 3-word-shingle fingerprints differ in at most two bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts with digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode(_table(spark, folder, "documents"), tokenizer_file())
    decoded = bpe.decode(encoded, tokenizer_file())
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of every document, with source weights 1, 2, 3 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=[1, 2, 3], max_copies=3)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal bytes."""
    placed = sharding.assign(_table(spark, folder, "documents"), shards=8)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those found by pattern, and all spans."""
    found = secrets.scan(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: fixed limits on length and repeats, then the fitted rules."""
    judged = quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by", "ruled")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return kdtree.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    return ppm.score(docs, fold("doc_id", 10) != 0).withColumn("held_out", fold("doc_id", 10) == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.score(docs, labels, learn=fold("doc_id", 3) != 1)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the most telling words with each benchmark item."""
    index = lexical.build_index(_table(spark, folder, "documents"))
    return lexical.search(index, _table(spark, folder, "benchmark"), k=50)


def phrases_of_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand closest-knit phrases of every language."""
    return collocations.mine(_table(spark, folder, "documents"), top=2000, least=30)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    examples = packing.tokenize(_table(spark, folder, "documents"), tokenizer_file(), end_id=0)
    packed = packing.pack(examples, max_tokens=1024, max_segments=64, max_trained=1024)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")
