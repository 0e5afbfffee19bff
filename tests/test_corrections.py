"""Cases that once gave wrong answers: one period, absent classes, undefined correlations, folder tables."""

from __future__ import annotations

import os
from tessera.plans.regional import rate_histogram_grid
from tessera.plans.survey import strongest_correlate
from tessera.sources.delimited import read_with_preamble
from tessera.streaming.observations import stream_observation_upsert


def test_histogram_of_one_period(spark, data_root):
    rows = rate_histogram_grid(spark, os.path.join(data_root, "sf0.001"), periods="M01", area_types="A").select("period", "area_type_code").distinct()
    assert [tuple(r) for r in rows.collect()] == [("M01", "A")]


def test_every_target_has_a_strongest_correlate(spark, tmp_path):
    """One record is too few for any correlation."""
    line = "         1 491 5 5 51 11 81  21  41 1 2 1 180 5061 1".ljust(45)[:45]
    spark.createDataFrame([(line,)], "line string").write.parquet(str(tmp_path / "survey_lines.parquet"))
    rows = strongest_correlate(spark, str(tmp_path)).collect()
    assert len({r.target for r in rows}) == 4 and all(r.r is None for r in rows)


def test_separator_is_taken_literally(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n1|two|3\n")
    assert read_with_preamble(spark, str(tmp_path / "a.txt"), sep="|").first().fields == ["1", "two", "3"]


def test_stream_reads_a_table_of_part_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/observations.parquet").repartition(3).write.parquet(str(tmp_path / "observations.parquet"))
    got, want = (stream_observation_upsert(spark, d) for d in (str(tmp_path), source))
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
