"""Delimited files with awkward text, read with splits of a few bytes. The texts are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from tessera.sources.delimited import read_by_header, read_delimited, read_with_preamble, read_years, write_named_files
from tessera.sources.citations import read_citation_files
from tessera.sources.records import read_records

PIECES = ["a", " ", ",", '"', "\n", "\r", "\r\n", "\t", "é", "00", '""', "\\", "\n\n", "-"]


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(n) for n in names]

    def cut(size):
        for n in names:
            spark.conf.set(n, str(size))

    yield cut
    for n, value in zip(names, old):
        spark.conf.set(n, value)


def _texts(rng, n, width):
    return [["".join(rng.choice(PIECES) for _ in range(rng.randrange(12))) for _ in range(width)] for _ in range(n)]


def test_records_survive_any_split(spark, tmp_path, small_splits):
    rng, want = random.Random(9), []
    for name in ("a.csv", "b.csv"):
        rows = _texts(rng, 120, 3)
        want += [(name, tuple(v or None for v in r)) for r in rows]
        with open(tmp_path / name, "w", newline="") as f:
            f.write('title, "odd\n"\n')  # made up: two lines that would upset the quotes
            csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    for size in (40, 333, 1 << 20):
        small_splits(size)
        got = [(r.file_name, tuple(r.fields)) for r in read_with_preamble(spark, str(tmp_path), skip=2).collect()]
        assert sorted(got, key=str) == sorted(want, key=str), size
    small_splits(200)
    assert read_records(spark, str(tmp_path / "a.csv"), skip_lines=2).rdd.getNumPartitions() > 10


def test_year_files_round_trip(spark, tmp_path, small_splits):
    rng = random.Random(10)
    rows = [(str(1980 + k % 3), s, "19800230" if k % 4 else "19800229", e, k if k % 5 else None, m, None, "", " 07") for k, (s, e, m) in enumerate(_texts(rng, 90, 3))]
    names = "year string, station_id string, obs_date string, element string, value int, m_flag string, q_flag string, s_flag string, obs_time string"
    folder = write_named_files(spark.createDataFrame(rows, names), str(tmp_path), "year")
    assert sorted(p.name for p in tmp_path.iterdir() if p.suffix == ".csv" and p.name[0] != ".") == ["1980.csv", "1981.csv", "1982.csv"]
    want = [(int(y), s or None, d == "19800229", e or None, v, m or None, None, None, t) for y, s, d, e, v, m, _, _, t in rows if y != "1981"]
    for size in (100, 1 << 20):
        small_splits(size)
        got = [(*r[:2], r.obs_date is not None, *r[3:]) for r in read_years(spark, folder, [1980, 1982]).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert read_years(spark, folder).count() == 90
    with pytest.raises(FileExistsError):
        write_named_files(spark.createDataFrame(rows[:1], names), folder, "year")


def test_columns_by_position_and_by_name(spark, tmp_path, small_splits):
    (tmp_path / "a.tsv").write_text('x\ty\tz\n"1\t2"\t 5.0 \t7\n')
    (tmp_path / "b.tsv").write_text('z\tx\r\n"8\n8"\t-\r\n')
    for size in (5, 1 << 20):
        small_splits(size)
        by_place = read_delimited(spark, str(tmp_path), "first string, second double", sep="\t").collect()
        assert sorted(map(tuple, by_place)) == [("1\t2", 5.0), ("8\n8", None)]
        by_name = read_by_header(spark, str(tmp_path), sep="\t", columns=["x", "y", "z"]).collect()
        assert sorted(map(tuple, by_name)) == [("-", None, "8\n8"), ("1\t2", " 5.0 ", "7")]


def test_article_files_are_cut_between_records(spark, tmp_path, small_splits):
    record = '<MedlineCitation Status="x">\n<PMID>{}</PMID><MeshHeadingList><MeshHeading><DescriptorName UI="D{}">a &amp; b</DescriptorName></MeshHeading></MeshHeadingList>\n</MedlineCitation>'
    (tmp_path / "a.xml").write_text("<MedlineCitationSet>\n" + "\n".join(record.format(i, i % 7) for i in range(60)) + "\n</MedlineCitationSet>\n")
    for size in (100, 1 << 20):
        small_splits(size)
        articles = read_citation_files(spark, str(tmp_path))
        assert articles.rdd.getNumPartitions() > (10 if size == 100 else 0)
        assert {(r.pmid, r.file_name, r.descriptors[0]["_UI"], r.descriptors[0]["_VALUE"]) for r in articles.collect()} == {(i, "a.xml", f"D{i % 7}", "a & b") for i in range(60)}
        assert articles.count() == 60
