"""Each job with a plain-SQL statement of its result matches it on the smallest table set."""

import datetime
import math
import os

import duckdb
import pytest

from kgfence.plans import queries as Q
from kgfence.plans import reference_sql

TABLES = ("triples", "nt_lines", "triple_changes", "ontology_classes")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, duck, folder, name):
    got = getattr(Q, name)(spark, folder)
    want = duck.execute(reference_sql.statement(name)).fetchall()
    assert _rows(got.collect()) == _rows(want)
