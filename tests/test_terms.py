"""Lexical rules: what looks numeric, how values are read, and local names."""

from pyspark.sql import functions as F

from kgfence.functions.terms import decimal_value, local_name, looks_numeric


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return dict(df.select("x", expr(F.col("x")).alias("y")).collect())


def test_last_character_rule(spark):
    got = _eval(spark, ["5", "+5", "5.", "-5", ".5", "1.5E3", "abc1", "1,000", ".", "12-", "1.2.3", "5%", "1e999",
                        "NaN", "INF", "1e", "1d", "12kg", "", "3^2"], looks_numeric)
    assert all(got[v] for v in ["5", "+5", "5.", "-5", ".5", "1.5E3", "abc1", "1,000", ".", "12-", "1.2.3", "5%",
                                "1e999"])
    assert not any(got[v] for v in ["NaN", "INF", "1e", "1d", "12kg", "", "3^2"])


def test_decimal_value(spark):
    got = _eval(spark, ["5", "+5", "5.", "-5", ".5", "1.5E3", " 7", "0123", "1.500E+03", "abc1", "1,000", ".",
                        "12-", "5%", "1e999", "NaN", "1d"], decimal_value)
    assert got["5"] == got["+5"] == got["5."] == 5.0
    assert (got["-5"], got[".5"], got["1.5E3"], got[" 7"], got["0123"], got["1.500E+03"]) == (
        -5.0, 0.5, 1500.0, 7.0, 123.0, 1500.0)
    assert all(got[v] is None for v in ["abc1", "1,000", ".", "12-", "5%", "1e999", "NaN", "1d"])


def test_local_names(spark):
    got = _eval(spark, ["http://a/b#c", "abc", "http://a/", "http://a/AC/DC", "_:b1"], local_name)
    assert got == {"http://a/b#c": "b#c", "abc": "abc", "http://a/": "", "http://a/AC/DC": "DC", "_:b1": "_:b1"}
