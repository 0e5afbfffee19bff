"""Readers: round trips, order-independent parsing and quarantines, on rows built here (invented)."""

from __future__ import annotations

import datetime as dt


from tessera.sources.citations import citation_topics, read_citation_files
from tessera.sources.observations import (
    RAW_SCHEMA,
    clean_observations,
    read_raw_observations,
    rejected_observations,
    write_observations,
)
from tessera.sources.ratings import parse_ratings, read_rating_files, rejected_rating_lines
from tessera.sources.stations import parse_station_lines, rejected_station_lines, station_catalogue
from tessera.sources.survey import SURVEY_LAYOUT, parse_fixed_width, valid_survey


def ordered(rows):
    """Rows sorted with nulls allowed."""
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))

T0 = dt.datetime(2017, 1, 5, 10, 0, 0)


def _obs_rows():
    late = T0 + dt.timedelta(days=400)
    return [
        ("S1", "20170101", "TMAX", 100, None, None, "0", None, T0),
        ("S1", "20170101", "TMAX", 100, None, None, "0", None, T0),  # exact repeat
        ("S1", "20170101", "TMAX", 120, None, None, "0", None, late),  # re-delivery wins
        ("S1", "20170101", "TMAX", 90, None, None, "0", "0700", T0),  # another time: another key
        ("S1", "20170231", "TMAX", 50, None, None, "0", None, T0),  # no such date
        ("S1", " 2017010", "TMIN", 50, None, None, "0", None, T0),
        ("S2", "20170102", "PRCP", -9999, None, None, "0", None, T0),
        ("S2", "20170102", "PRCP", None, None, None, "0", None, T0),
        ("S2", "20170102", "TMIN", 10, None, "X", "0", None, T0),
        ("S2", "20170102", "TMIN", 11, "M", None, "7", None, T0),
        ("S2", "20170102", "TMIN", 13, "M", None, "7", None, T0),  # same time: larger value wins
    ]


def test_clean_observations_and_quarantine(spark):
    raw = spark.createDataFrame(_obs_rows(), RAW_SCHEMA)
    clean = {(r["station_id"], r["element"], r["obs_time"]): r["tenths"] for r in clean_observations(raw).collect()}
    assert clean == {("S1", "TMAX", None): 120, ("S1", "TMAX", "0700"): 90, ("S2", "TMIN", None): 13}
    reasons = ordered(r["reason"] for r in rejected_observations(raw).collect())
    assert reasons == ["bad_date", "bad_date", "failed_quality_check", "missing_value", "null_value"]


def test_write_observations_is_idempotent(spark, tmp_path):
    raw = spark.createDataFrame(_obs_rows(), RAW_SCHEMA)
    out = str(tmp_path / "obs")
    first = write_observations(raw, out)
    a = ordered(spark.read.parquet(first["readings"]).drop("year").collect())
    again = write_observations(raw, out)
    b = ordered(spark.read.parquet(again["readings"]).drop("year").collect())
    assert a == b and len(a) == 3
    assert spark.read.parquet(first["readings"]).select("year").distinct().collect()[0][0] == 2017


def test_observation_csv_round_trip(spark, tmp_path):
    raw = spark.createDataFrame(_obs_rows(), RAW_SCHEMA)
    path = str(tmp_path / "csv")
    raw.write.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    back = read_raw_observations(spark, path, fmt="csv")
    assert ordered(back.collect()) == ordered(raw.collect())


def test_station_lines(spark):
    lines = [
        "USW000A0001  29.5333  -98.4667  240.2 TX SAN ANTONIO INTL AP          GSN     72253",
        "USW000A0001  29.5333  -98.4667  240.2 TX SAN ANTONIO INTL AP          GSN     72253",
        "MX000000022  19.4000  -99.1833 -999.9    MEXICO CITY",
        "CA00000000F  4X.1000  -75.0000  100.0    BAD LAT",
        "US1TX000001  30.0000  -97.0000  150.0 TX ST. ELK CREEK 4 NW",
        "US1TX000001  30.1000  -97.0000  150.0 TX ST. ELK CREEK 4 NW",
        "SHORT00001   10.0000   20.0000",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    cat = {r["station_id"]: r for r in station_catalogue(df, require_longitude=True).collect()}
    assert set(cat) == {"USW000A0001", "MX000000022", "US1TX000001", "SHORT00001"}
    assert cat["MX000000022"]["elevation"] is None and cat["MX000000022"]["state"] is None
    assert cat["US1TX000001"]["latitude"] == 30.0 and cat["US1TX000001"]["name"] == "ST. ELK CREEK 4 NW"
    assert cat["SHORT00001"]["name"] == "" and cat["SHORT00001"]["state"] is None
    assert [r["reason"] for r in rejected_station_lines(df).collect()] == ["bad_latitude"]
    assert parse_station_lines(df).count() == 6


def _rating_lines():
    files = {
        "a.txt": ["junk before header", "1:", "11,4,2005-01-02", "12,5", "", "13,,2005-01-01", "2:", "14,3,2005-13-40",
                  "15,6,2005-01-01", "16 , 2 , 2004-02-29", "17,2,2004-02-29,extra", "3:", "18,1"],
        "b.txt": ["7:", "21,2", "22,3", "23,4", "8:", "24,5"],
    }
    return [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]


def test_ratings_do_not_depend_on_chunking(spark):
    df = spark.createDataFrame(_rating_lines(), "file_name string, line_no bigint, line string")
    base = ordered(parse_ratings(df, chunk_lines=1000).collect())
    for chunk in (1, 2, 3, 5):
        assert ordered(parse_ratings(df.repartition(4), chunk_lines=chunk).collect()) == base
    got = {(r["file_name"], r["line_no"]): (r["item_id"], r["user_id"], r["rating"], r["rated_on"]) for r in base}
    assert got[("a.txt", 3)] == (1, 11, 4, dt.date(2005, 1, 2))
    assert got[("a.txt", 4)] == (1, 12, 5, None)
    assert got[("a.txt", 8)] == (2, 14, 3, None)
    assert got[("a.txt", 10)] == (2, 16, 2, dt.date(2004, 2, 29))
    assert got[("a.txt", 13)] == (3, 18, 1, None)
    assert got[("b.txt", 6)] == (8, 24, 5, None) and got[("b.txt", 4)][0] == 7
    rejected = {(r["file_name"], r["line_no"]): r["reason"] for r in rejected_rating_lines(df, chunk_lines=2).collect()}
    assert rejected == {
        ("a.txt", 1): "before_first_header",
        ("a.txt", 5): "malformed_line",
        ("a.txt", 6): "malformed_line",
        ("a.txt", 9): "malformed_line",
        ("a.txt", 11): "malformed_line",
    }


def test_rating_text_files_round_trip(spark, tmp_path):
    rows = _rating_lines()
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(line for f, _, line in rows if f == name) + "\n")
    back = read_rating_files(spark, str(tmp_path))
    assert ordered(back.collect()) == ordered(rows)
    # many small splits per file give the same numbering
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        split = read_rating_files(spark, str(tmp_path))
        blocks = spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count()
        assert blocks > 2
        assert ordered(split.collect()) == ordered(rows)
        assert ordered(parse_ratings(split, chunk_lines=2).collect()) == ordered(parse_ratings(back).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)


def test_citations_xml_file_and_column_agree(spark, tmp_path):
    # made-up records in the article-citation XML shape
    recs = [
        (1, '<MedlineCitation><PMID Version="1">1</PMID><MeshHeadingList><MeshHeading>'
            '<DescriptorName UI="D2" MajorTopicYN="N">B &amp; C</DescriptorName></MeshHeading><MeshHeading>'
            '<DescriptorName UI="D1" MajorTopicYN="Y">A</DescriptorName><QualifierName UI="Q1" MajorTopicYN="Y">q</QualifierName>'
            '</MeshHeading><MeshHeading><DescriptorName UI="D1" MajorTopicYN="N">A</DescriptorName></MeshHeading>'
            '</MeshHeadingList></MedlineCitation>'),
        (2, '<MedlineCitation><PMID Version="1">2</PMID><Article><ArticleTitle>t</ArticleTitle></Article></MedlineCitation>'),
    ]
    df = spark.createDataFrame([(p, "f1", x) for p, x in recs], "pmid bigint, file_name string, record_xml string")
    from_column = ordered(citation_topics(df).collect())
    assert [(r["pmid"], r["ui"], r["name"], r["major"]) for r in from_column] == [(1, "D1", "A", True), (1, "D2", "B & C", False)]
    (tmp_path / "c.xml").write_text("<root>" + "".join(x for _, x in recs) + "</root>")
    from_file = ordered(citation_topics(read_citation_files(spark, str(tmp_path / "c.xml"))).collect())
    assert from_file == from_column


def test_survey_layout_parse(spark):
    # a made-up record laid out like the survey lines
    line = "2017000001" + "48" + "3" + "88" + "15" + " 2" + "1" + "X" + " 7" + "2" + "888" + "4" + "2" + "1" + "7" + "99" + "88" + " 180" + " 510" + "2" + "1"
    bad = "2017000002" + "48" + "6" + "88" + "15" + " 2" + "1" + "1" + " 7" + "2" + "888" + "4" + "2" + "1" + "7" + "99" + "88" + " 180" + " 510" + "2" + "1"
    df = spark.createDataFrame([(line,), (bad,)], "line string")
    kept = valid_survey(df).collect()
    assert len(kept) == 1
    r = kept[0]
    assert r["seqno"] == 2017000001 and r["physhlth"] == 0.0 and r["menthlth"] == 15.0 and r["exerany2"] is None
    assert r["weight2"] == 180.0 and r["renthom1"] == 1.0
    zero_based = [(n, s - 1, ln) for n, s, ln in SURVEY_LAYOUT]
    a = parse_fixed_width(df, SURVEY_LAYOUT).collect()
    b = parse_fixed_width(df, zero_based, base=0).collect()
    assert a == b
