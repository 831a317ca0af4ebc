"""Batch ingest of N-Triples dumps and the command-line outlier job.

``ingest_ntriples`` turns dump lines into the stored triple table and a quarantine
of malformed lines.  Both are written with overwrite semantics through Spark's
job commit, so a rerun after a stop gives the same tables.

``detect_outliers_from_dump`` is the whole job behind the command line: dump files
in, one ``(subject,predicate,lexical)`` text line per outlier out.
"""

from __future__ import annotations

import argparse
import sys
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.ranking import materialize, temporary_stages
from ..operators.triples import clean_triples, triple_quarantine
from ..sources import ntriples as NT
from .pipeline import OutlierJob

JOB_STRATEGIES = ("exact", "hashing", "vocabulary")


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines from a Parquet table of (dump, line_no, line) or from raw N-Triples text files.

    Lines of text files are numbered by :func:`ingest_ntriples`.
    """
    if path.rstrip("/").endswith(".parquet"):
        return NT.read_lines_table(spark, path)
    return NT.read_placed_lines(spark, path)


def ingest_ntriples(lines: DataFrame, table_path: str | None = None,
                    quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse lines into (triples, rejects); write each when a path is given.

    The lines are read and matched once.  The result is stored, numbered where it comes from
    text files, and split into the two tables; it is removed once both are written.  Triples
    keep their dump and line number, so a row can be traced to its source line and a rerun
    produces the same rows.
    """
    spark = lines.sparkSession
    with temporary_stages(spark) if table_path and quarantine_path else nullcontext():
        split = materialize(NT.split_lines(lines), "split_lines")
        if "line_no" not in split.columns:
            split = NT.number_lines(split)
        triples = NT.triples_of(split).select("dump", "line_no", *NT.TRIPLE_COLUMNS)
        rejects = NT.rejects_of(split).select(*NT.LINE_COLUMNS)
        if table_path:
            triples.write.mode("overwrite").parquet(table_path)
            triples = spark.read.parquet(table_path)
        if quarantine_path:
            rejects.write.mode("overwrite").parquet(quarantine_path)
            rejects = spark.read.parquet(quarantine_path)
    return triples, rejects


def store_valid_triples(triples: DataFrame, table_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the well-formed triples to one table and the others, with the reason, to another."""
    clean_triples(triples).write.mode("overwrite").parquet(table_path)
    triple_quarantine(triples).write.mode("overwrite").parquet(quarantine_path)
    spark = triples.sparkSession
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)


def outlier_lines(outliers: DataFrame) -> DataFrame:
    """'(' subject ',' predicate ',' lexical ')' per outlier, unquoted and unescaped."""
    return outliers.select(
        F.concat(F.lit("("), F.col("subject"), F.lit(","), F.col("predicate"), F.lit(","),
                 F.col("lexical"), F.lit(")")).alias("line"))


def write_outliers(outliers: DataFrame, path: str) -> None:
    """Write the outlier lines as text files, replacing any earlier output at ``path``."""
    NT.write_lines(outlier_lines(outliers), path)


def detect_outliers_from_dump(spark: SparkSession, input_path: str, output_path: str,
                              strategy: str = "exact", quarantine_path: str | None = None,
                              group_size_limit: int = config.GROUP_SIZE_LIMIT,
                              min_similarity: float = config.MIN_SIMILARITY,
                              max_distance: float = config.MAX_DISTANCE) -> DataFrame:
    """Dump files in, outlier lines out; returns the lines as written.

    The strategy is checked before anything is read, written or removed.  When no
    group is large enough to score, the output is empty rather than an error.  Malformed
    lines go to ``quarantine_path``, by default a folder beside the output.  The exact
    strategy compares similarities with ``min_similarity``, the others distances with
    ``max_distance``.
    """
    if strategy not in JOB_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {JOB_STRATEGIES}")
    lines = read_dump_lines(spark, input_path)
    triples, _ = ingest_ntriples(lines, quarantine_path=quarantine_path or f"{output_path.rstrip('/')}_rejects")
    job = OutlierJob(triples.select(*NT.TRIPLE_COLUMNS), strategy=strategy, group_size_limit=group_size_limit,
                     min_similarity=min_similarity, max_distance=max_distance)
    write_outliers(job.outliers, output_path)
    return spark.read.text(output_path).select(F.col("value").alias("line"))


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="kgfence", description="Find implausible numeric facts in N-Triples dumps.")
    p.add_argument("--input", required=True, help="dump files (text) or a Parquet table of dump lines")
    p.add_argument("--output", required=True, help="folder for the outlier text lines (replaced)")
    p.add_argument("--strategy", default="exact", help=f"one of {', '.join(JOB_STRATEGIES)}")
    p.add_argument("--quarantine", default=None, help="folder for malformed lines; by default beside the output")
    p.add_argument("--group-size-limit", type=int, default=config.GROUP_SIZE_LIMIT)
    p.add_argument("--min-similarity", type=float, default=config.MIN_SIMILARITY, help="cut-off of the exact strategy")
    p.add_argument("--max-distance", type=float, default=config.MAX_DISTANCE, help="cut-off of the other strategies")
    args = p.parse_args(argv)
    if args.strategy not in JOB_STRATEGIES:
        p.error(f"unknown strategy {args.strategy!r}")
    spark = SparkSession.builder.appName("kgfence").getOrCreate()
    detect_outliers_from_dump(spark, args.input, args.output, args.strategy, args.quarantine,
                              args.group_size_limit, args.min_similarity, args.max_distance)
    return 0


if __name__ == "__main__":
    sys.exit(main())
