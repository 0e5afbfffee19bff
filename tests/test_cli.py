"""The command-line runner lists reports and writes a report's result."""

from __future__ import annotations

import os

from tessera.__main__ import main, reports


def test_lists_reports(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "largest_daily_range" in names and "topic_pagerank" in names
    assert "cluster_counties" not in names
    assert len(reports()) >= 80


def test_runs_a_report_with_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    data = os.path.join(data_root, "sf0.001")
    assert main(["most_rated_items", data, "--set", "k=3", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
