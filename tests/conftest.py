import os
import tempfile

import pytest
from pyspark.sql import SparkSession

R = "http://kg.example.org/resource/"
O = "http://kg.example.org/ontology/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
HYP = "http://lexicon.example.org/gold/hypernym"
XSD_INT = "http://www.w3.org/2001/XMLSchema#integer"
TRIPLE_SCHEMA = "subject string, predicate string, object string, object_kind string, datatype string, lang string"


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("kgfence-tests")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "8").config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kgfence-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def triples_df(spark, rows):
    """Triple rows (s, p, o, kind, datatype, lang); bare names are expanded to graph IRIs."""
    return spark.createDataFrame(rows, TRIPLE_SCHEMA)


def typed(subject, types=(), hypernym=None, values=(), predicate="v"):
    rows = [(R + subject, RDF_TYPE, O + t, "iri", None, None) for t in types]
    if hypernym:
        rows.append((R + subject, HYP, R + hypernym, "iri", None, None))
    rows += [(R + subject, O + predicate, str(v), "literal", XSD_INT, None) for v in values]
    return rows
