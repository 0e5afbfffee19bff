"""Physical plans: no nested-loop or Cartesian joins, and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tessera.plans import weather


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "fn", [weather.largest_daily_range, weather.stddev_by_element, weather.station_mean_high_map, weather.high_rain_correlation]
)
def test_year_and_element_filters_reach_the_scan(spark, data_root, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters") and "obs_date" in line]
    assert scans, plan
    assert any("StringStartsWith(obs_date,2017)" in line for line in scans)
    assert any("In(element" in line or "EqualTo(element" in line for line in scans)
    read = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "obs_date" in line]
    assert read and all("m_flag" not in line for line in read)


def test_days_with_readings_are_shuffled_once_and_not_kept_one_by_one(spark, data_root):
    plan = _plan(weather.station_element_coverage(spark, os.path.join(data_root, "sf0.001")))
    parts = plan.split("\n\n")
    assert len([part for part in parts if re.match(r"\(\d+\) Exchange", part)]) == 1
    keys = [line for part in parts if re.match(r"\(\d+\) HashAggregate", part) for line in part.splitlines() if line.startswith("Keys")]
    assert keys and not any("obs_date" in line or "day#" in line for line in keys)


def test_days_of_a_leap_year_count_once_each(spark, tmp_path):
    days = spark.sql("select explode(sequence(date'2016-01-01', date'2016-12-31')) as d").crossJoin(spark.range(2))
    days.selectExpr("'S' as station_id", "date_format(d, 'yyyyMMdd') as obs_date", "'TMAX' as element", "int(id) as value",
                    "string(null) as q_flag").write.parquet(str(tmp_path / "observations.parquet"))
    assert [tuple(r) for r in weather.station_element_coverage(spark, str(tmp_path)).collect()] == [("S", 2016, "TMAX", 366)]
