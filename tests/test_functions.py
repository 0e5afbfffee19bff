"""Column helpers on small rows built here, odd rows included."""

from __future__ import annotations


from tessera.functions.columns import is_yyyymmdd, parse_decimal, pearson, strip_suffixes


def test_date_validation(spark):
    rows = [("20170228", True), ("20160229", True), ("20170229", False), ("20170100", False),
            (" 2017010", False), ("2017-1-01", False), ("2017010", False), ("201701011", False)]
    df = spark.createDataFrame(rows, "d string, ok boolean")
    got = df.select("ok", is_yyyymmdd("d").alias("v")).collect()
    assert all(r["ok"] == r["v"] for r in got)


def test_parse_decimal(spark):
    rows = [("12.5 ", 12.5), ("-", None), ("", None), (" 7", 7.0), ("1e5", None), ("NaN", None), ("3.", 3.0), (".5", 0.5)]
    df = spark.createDataFrame(rows, "t string, want double")
    for r in df.select("want", parse_decimal("t").alias("got")).collect():
        assert r["got"] == r["want"]


def test_strip_suffixes(spark):
    rows = [("Lake County",), ("Lake",), ("Orleans Parish",), ("Kenai Borough",), ("County",), ("Salt Lake County ",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(strip_suffixes("c", [" County", " Parish", " Borough"])).collect()]
    assert got == ["Lake", "Lake", "Orleans", "Kenai", "County", "Salt Lake County"]


def test_pearson_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (None, 1.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None  # constant y
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None  # a single pair
    line = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (4.0, 9.0)], "x double, y double")
    assert abs(line.agg(pearson("x", "y")).first()[0] - 1.0) < 1e-12
