"""General operators and text readers on rows and files built here (all invented)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import frames as fr
from tessera.sources.delimited import read_by_header, read_delimited, read_numeric_matrix, read_with_preamble, read_years


@pytest.fixture()
def people(spark):
    rows = [("a", "TX", 3.0, 1), ("b", "TX", None, 2), ("c", "CA", 5.0, 2), ("d", None, 7.0, 3), ("e", "CA", 1.0, 1)]
    return spark.createDataFrame(rows, "k string, st string, v double, g int")


def test_filters_and_counts(spark, people):
    assert fr.count_where(people, F.col("v") > 2).first()["count"] == 3
    assert sorted(r["k"] for r in fr.search_names(people, "k", "A").collect()) == ["a"]
    assert sorted(r["k"] for r in fr.exclude_values(people, "st", ["TX"]).collect()) == ["c", "d", "e"]
    assert fr.distinct_count(people, ["st"]).first()["distinct"] == 2
    assert [tuple(r) for r in fr.value_counts(people, "g").collect()] == [(1, 2), (2, 2), (3, 1)]
    assert sorted(r["k"] for r in fr.keep_valid_codes(people, {"v": 6, "g": 3}).collect()) == ["a", "c", "e"]


def test_means_medians_and_shares(spark, people):
    means = {r["g"]: r["mean_v"] for r in fr.group_means(people, ["g"], ["v"]).collect()}
    assert means == {1: 2.0, 2: 5.0, 3: 7.0}
    assert fr.mean_where(people, "v", F.col("st") == "CA").first()[0] == 3.0
    med = spark.createDataFrame([("x", float(v)) for v in (4, 1, 3, 2)] + [("y", 9.0)], "k string, v double")
    got = {r["k"]: r["median_v"] for r in fr.upper_median(med, ["k"], "v").collect()}
    assert got == {"x": 3.0, "y": 9.0}
    share = fr.share_where(people, {"big": F.col("v") > 2}).first()
    assert share["rows"] == 5 and share["big"] == 3 and share["big_frac"] == 0.6
    wm = fr.weighted_mean(people, "v", "g").first()
    assert wm["numerator"] == 3 + 10 + 21 + 1 and wm["denominator"] == 7


def test_keys_joins_and_sets(spark, people):
    dec = fr.decode_key(spark.createDataFrame([("LAUCN480010000000003",)], "s string"), "s", {"state": (6, 2), "measure": (19, 2)})
    assert dec.select("state", "measure").first() == ("48", "03")
    keys = spark.createDataFrame([("TX",), ("TX",), ("ZZ",)], "st string")
    assert fr.restrict_to(people, keys, ["st"]).count() == 2
    assert sorted(r["st"] for r in fr.without(keys, people, ["st"]).collect()) == ["ZZ"]
    left = spark.createDataFrame([(1,), (2,), (2,)], "a int")
    right = spark.createDataFrame([(2,), (3,)], "b int")
    assert fr.union_all(left, right).count() == 5 and fr.union_all(left, right).columns == ["a"]
    assert sorted(r[0] for r in fr.union_distinct(left, right).collect()) == [1, 2, 3]
    assert [r[0] for r in fr.reporting_entities(left.withColumnRenamed("a", "id"), right.withColumnRenamed("b", "id"), "id").collect()] == [2]
    periods = spark.createDataFrame([("s1", 1987), ("s1", 2017), ("s2", 2017), ("s2", 2017)], "id string, y int")
    assert [r[0] for r in fr.present_in_all(periods, "id", "y", [1987, 2017]).collect()] == ["s1"]


def test_windows_and_dedupe(spark):
    series = spark.createDataFrame([("s", 1, 10), ("s", 2, 8), ("s", 5, 15), ("t", 1, 3), ("t", 2, 1)], "k string, d int, v int")
    got = {r["k"]: r["largest_increase"] for r in fr.largest_increase(series, "k", "d", "v").collect()}
    assert got == {"s": 7, "t": 0}
    tops = fr.top_per_group(spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1)], "g string, w string, n int"), ["g"], "n")
    assert sorted(r["w"] for r in tops.collect()) == ["a", "b"]
    d = fr.dedupe_by_key(series, ["k"], [F.col("v").desc()])
    assert sorted((r["k"], r["v"]) for r in d.collect()) == [("s", 15), ("t", 3)]
    cast = fr.cast_and_drop_nulls(spark.createDataFrame([("1", "x"), ("a", "y"), ("2", None)], "n string, m string"), ["n"], "int")
    assert sorted(r["n"] for r in cast.collect()) == [1, 2]


def test_text_readers(spark, tmp_path):
    (tmp_path / "m.tsv").write_text("1\t2.5\tx\n3\t\t4\n")
    m = read_numeric_matrix(spark, str(tmp_path / "m.tsv"), 3).collect()
    assert [tuple(r) for r in m] == [(1.0, 2.5, 0.0), (3.0, 0.0, 4.0)]
    nulls = read_numeric_matrix(spark, str(tmp_path / "m.tsv"), 3, on_bad="null").collect()
    assert nulls[0][2] is None
    with pytest.raises(Exception):
        read_numeric_matrix(spark, str(tmp_path / "m.tsv"), 3, on_bad="error").collect()

    (tmp_path / "s.tsv").write_text("series_id\tyear\tperiod\tvalue\tfootnote\nLAU1\t2016\tM01\t5.1\tP\n")
    d = read_delimited(spark, str(tmp_path / "s.tsv"), "series_id string, year int, period string", sep="\t").collect()
    assert [tuple(r) for r in d] == [("LAU1", 2016, "M01")]
    h = read_by_header(spark, str(tmp_path / "s.tsv"), sep="\t")
    assert h.columns == ["series_id", "year", "period", "value", "footnote"] and h.first()["year"] == "2016"

    years = tmp_path / "years"
    years.mkdir()
    (years / "1987.csv").write_text("S1,19870101,TMAX,10,,,0,,2000-01-01 00:00:00\n")
    (years / "2017.csv").write_text("S1,20170101,TMAX,20,,,0,,2018-01-01 00:00:00\nS2,20170102,TMIN,5,,,0,0700,2018-01-01 00:00:00\n")
    y = read_years(spark, str(years), [1987, 2017]).select("station_id", "file_year").collect()
    assert sorted(tuple(r) for r in y) == [("S1", 1987), ("S1", 2017), ("S2", 2017)]

    pre = tmp_path / "pre"
    pre.mkdir()
    (pre / "a.csv").write_text("title line\nunits line\n1,2,3\n4,5,6\n")
    (pre / "b.csv").write_text("title\nunits\n7,8,9\n")
    body = read_with_preamble(spark, str(pre), skip=2).select("fields").collect()
    assert sorted(r[0] for r in body) == [["1", "2", "3"], ["4", "5", "6"], ["7", "8", "9"]]


def test_pairs_dimensions_and_group_totals(spark):
    obs = spark.createDataFrame(
        [("s", 1, "TMAX", 30), ("s", 1, "TMAX", 32), ("s", 1, "TMIN", 10), ("s", 2, "TMAX", 25), ("t", 1, "TMIN", 5)],
        "station string, day int, element string, value int",
    )
    pairs = fr.pair_measures(obs, ["station", "day"], "TMAX", "TMIN").collect()
    assert [(r["station"], r["day"], r["TMAX"], r["TMIN"]) for r in pairs] == [("s", 1, 32, 10)]
    dim = spark.createDataFrame([("s", "Alpha")], "station string, name string")
    assert fr.attach_dimension(obs, dim, ["station"], "left").filter(F.col("name").isNull()).count() == 1
    top = fr.top_groups_by_sum(obs, "station", "value", 1).collect()
    assert (top[0]["rank"], top[0]["key"], top[0]["total"]) == (1, "s", 97)


def test_fixed_width_bad_field_policies(spark):
    from tessera.sources.survey import parse_fixed_width

    lines = spark.createDataFrame([("12 x",)], "line string")
    layout = [("A", 1, 2), ("B", 3, 2)]
    assert tuple(parse_fixed_width(lines, layout).first()) == (12.0, None)
    assert tuple(parse_fixed_width(lines, layout, on_bad="zero").first()) == (12.0, 0.0)
    with pytest.raises(Exception):
        parse_fixed_width(lines, layout, on_bad="error").collect()
