"""Reading the job's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPLES = "triples"
NT_LINES = "nt_lines"
TRIPLE_CHANGES = "triple_changes"
ONTOLOGY_CLASSES = "ontology_classes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_triples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPLES)
