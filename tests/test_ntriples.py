"""N-Triples lines: classification, decoding, quarantine and the export round trip."""

from pyspark.sql import functions as F

from kgfence.plans.ingest import ingest_ntriples
from kgfence.sources import ntriples as NT

# Made-up dump lines covering comments, blanks, escapes, bad lines and a blank node.
LINES = [
    "# comments and blank lines are skipped",
    "<http://kg.example.org/resource/Alpha> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> "
    "<http://kg.example.org/ontology/Town> .",
    "<http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/area> "
    "\"5\"^^<http://kg.example.org/datatype/squareKilometre> .",
    "<http://kg.example.org/resource/Alpha> <http://www.w3.org/2000/01/rdf-schema#label> "
    "\"Caf\\u00E9 \\\"A\\\" .\"@fr .",
    "_:b0 <http://kg.example.org/ontology/area> \"12\" .",
    "   ",
    "",
    "<http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/area> \"7\"\t .\r",
    "<http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/area> \"7\"",
    "<<http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/area> \"7\" .",
    "http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/area> \"7\" .",
    "<http://kg.example.org/resource/Alpha> <http://kg.example.org/ontology/abstract> \"" + "long " * 2000 + "\" .",
]


def _lines(spark):
    return spark.createDataFrame([("d.nt", i + 1, s) for i, s in enumerate(LINES)], NT.LINE_SCHEMA)


def test_every_line_lands_in_one_class(spark):
    report = NT.dump_ingest_report(_lines(spark)).collect()[0]
    assert (report.lines, report.blank, report.comments, report.triples, report.malformed) == (12, 2, 1, 6, 3)
    rejects = [r.line_no for r in NT.ntriples_rejects(_lines(spark)).collect()]
    assert sorted(rejects) == [9, 10, 11]


def test_terms_and_escapes(spark):
    rows = {r.line_no: r for r in NT.parse_lines(_lines(spark)).collect()}
    assert rows[4].object == 'Café "A" .' and rows[4].lang == "fr" and rows[4].datatype is None
    assert rows[3].datatype == "http://kg.example.org/datatype/squareKilometre"
    assert rows[5].subject == "_:b0" and rows[5].object_kind == "literal"
    assert rows[2].object_kind == "iri" and rows[2].object == "http://kg.example.org/ontology/Town"
    assert rows[12].object.startswith("long long")


def test_export_reads_back_to_the_same_triples(spark):
    triples = NT.parse_lines(_lines(spark)).drop("dump", "line_no")
    extra = spark.createDataFrame(
        [("http://kg.example.org/resource/T", "http://kg.example.org/ontology/note", 'a\\b "q"\n\r\tz', "literal",
          None, "en"), ("_:x1", "http://kg.example.org/ontology/area", "", "literal", None, None)],
        "subject string, predicate string, object string, object_kind string, datatype string, lang string")
    triples = triples.unionByName(extra)
    lines = NT.to_ntriples(triples).select(F.lit("x").alias("dump"), F.lit(1).cast("bigint").alias("line_no"), "line")
    back = NT.parse_lines(lines).drop("dump", "line_no")
    assert sorted(back.collect()) == sorted(triples.distinct().collect())


def test_rows_that_no_line_can_hold_are_set_aside(spark):
    area, alpha = "http://kg.example.org/ontology/area", "http://kg.example.org/resource/A"
    rows = [(alpha, area, "5", " Literal", "http://t", "en"), (alpha, area, "http://x", "URI", None, "en"), ("_:b.", area, "1", "literal", None, None),
            (alpha, area, "5", "weird", None, None), (alpha, area, "5", "literal", None, "e n"), (None, area, "5", "literal", None, None),
            (alpha, area, "no label", "bnode", None, None), (alpha + " {}|^`\\<>\"\x01", area, "x", "literal", None, None)]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string, datatype string, lang string")
    lines = sorted(r.line for r in NT.to_ntriples(triples).collect())
    assert lines == sorted([f'<{alpha}> <{area}> "5"^^<http://t> .', f"<{alpha}> <{area}> <http://x> .",
                            f'<{alpha}\\u0020\\u007B\\u007D\\u007C\\u005E\\u0060\\u005C\\u003C\\u003E\\u0022\\u0001> <{area}> "x" .'])
    assert sorted(r.object for r in NT.unwritable_triples(triples).collect()) == ["1", "5", "5", "5", "no label"]
    back = NT.parse_lines(spark.createDataFrame([("d", 1, line) for line in lines], NT.LINE_SCHEMA))
    assert (alpha + " {}|^`\\<>\"\x01", "x") in {(r.subject, r.object) for r in back.collect()}


def test_text_files_get_line_numbers(spark, tmp_path):
    """Also where a file is read in many splits, lies twice under one name, or holds bare carriage returns."""
    texts = {"a.nt": LINES[:5], "b.nt": LINES[5:], "more/a.nt": ["# a\rb", *LINES * 40]}
    (tmp_path / "more").mkdir()
    for name, lines in texts.items():
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        paths = [str(tmp_path), str(tmp_path / "more")]
        assert spark.read.text(paths).rdd.getNumPartitions() > 10
        for path, names in zip(paths, (["a.nt", "b.nt"], ["more/a.nt"])):
            got = sorted((r.dump, r.line_no, r.line) for r in NT.read_text_lines(spark, path).collect())
            assert got == sorted((n.removeprefix("more/"), i + 1, s) for n in names for i, s in enumerate(texts[n]))
        triples, rejects = ingest_ntriples(NT.read_placed_lines(spark, paths[1]), str(tmp_path / "triples"), str(tmp_path / "rejects"))
        table = spark.createDataFrame([("a.nt", i + 1, s) for i, s in enumerate(texts["more/a.nt"])], NT.LINE_SCHEMA)
        assert sorted(triples.collect()) == sorted(NT.parse_lines(table).collect())
        assert sorted(rejects.collect()) == sorted(NT.ntriples_rejects(table).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
