"""MinHash signatures as plain columns, checked against Spark ML's MinHashLSH with the same seed."""

import random

from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import Vectors

from kgfence.operators.features import minhash


def test_signatures_equal_spark_ml_minhash(spark):
    random.seed(7)
    rows = [(f"p{i}", sorted(random.sample(range(1 << 20), random.randint(1, 12)))) for i in range(200)]
    rows.append(("edge", [0, (1 << 20) - 1]))
    sets = spark.createDataFrame(rows, "profile string, indices array<int>")
    ours = {r.profile: (r.h0, r.h1, r.h2) for r in minhash(sets).collect()}
    vecs = spark.createDataFrame([(p, Vectors.sparse(1 << 20, idx, [1.0] * len(idx))) for p, idx in rows],
                                 ["profile", "vec"])
    model = MinHashLSH(inputCol="vec", outputCol="hashes", numHashTables=3, seed=42).fit(vecs)
    theirs = {r.profile: tuple(int(h[0]) for h in r.hashes) for r in model.transform(vecs).collect()}
    assert ours == theirs
