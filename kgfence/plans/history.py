"""A history of flagged facts across runs, merged run by run.

The history table is keyed by fact (subject, predicate, lexical).  Merging run r
updates the facts flagged in r and marks the others as no longer current.  A run
that is not newer than a fact's last run leaves the fact as it is, so merging any
run that was already merged, the latest or an earlier one, changes nothing.  It is one full outer join on the
fact key; both sides are as large as the flagged facts, not the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ("subject", "predicate", "lexical")
HISTORY_SCHEMA = ("subject string, predicate string, lexical string, first_run int, last_run int, "
                  "runs_flagged int, current boolean, value double, lower double, upper double")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def merge_run(history: DataFrame, outliers: DataFrame, run: int) -> DataFrame:
    """History after merging the outliers of run ``run``; only the newest run says what is current."""
    r = outliers.select(*KEY, F.col("value").alias("r_value"), F.col("lower").alias("r_lower"),
                        F.col("upper").alias("r_upper"), F.lit(True).alias("r_hit"))
    j = history.join(r, list(KEY), "full_outer")
    run_c = F.lit(run)
    newest = history.agg(F.max("last_run")).first()[0] or run
    newer = F.col("last_run").isNull() | (F.col("last_run") < run_c)
    hit = F.coalesce(F.col("r_hit"), F.lit(False))
    take = hit & newer
    return j.select(
        *KEY,
        F.coalesce(F.col("first_run"), run_c).cast("int").alias("first_run"),
        F.when(take, run_c).otherwise(F.col("last_run")).cast("int").alias("last_run"),
        (F.coalesce(F.col("runs_flagged"), F.lit(0)) + F.when(take, 1).otherwise(0)).cast("int").alias("runs_flagged"),
        F.when(F.lit(run < newest), F.coalesce("current", F.lit(False)))
        .when(newer, hit).otherwise(F.col("current")).alias("current"),
        F.when(take, F.col("r_value")).otherwise(F.col("value")).alias("value"),
        F.when(take, F.col("r_lower")).otherwise(F.col("lower")).alias("lower"),
        F.when(take, F.col("r_upper")).otherwise(F.col("upper")).alias("upper"),
    )
