"""Wage reports on small tables made up for these tests."""

from __future__ import annotations

from tessera.plans.wages import county_wage_features, ingest_wages, wages_quarantine
from tessera.sources.wages import FIGURES, KEY


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _wages(spark, folder, rows):
    """Rows are (area, quarter, total wages); the other figures are 1."""
    full = [(area, "2", "10", qtr, total, *["1"] * (len(FIGURES) - 1)) for area, qtr, total in rows]
    _write(spark, folder, "quarterly_wages", full, ", ".join(f"{c} string" for c in [*KEY, *FIGURES]))


def test_load_types_wages_and_sets_aside_the_rest(spark, tmp_path):
    _wages(spark, tmp_path, [("01001", "1", " 12.5 "), ("01001", "1", " 12.5 "), ("01002", "2", "0"), ("01003", "1", "1e3"),
                             ("01004", "5", "7"), ("01005", None, "7"), ("01006", "1", None)])
    kept = {(r.area_fips, r.qtr, r.total_qtrly_wages) for r in ingest_wages(spark, str(tmp_path)).collect()}
    assert kept == {("01001", 1, 12.5), ("01002", 2, 0.0)}
    rejected = {r.area_fips: r.reason for r in wages_quarantine(spark, str(tmp_path)).collect()}
    assert rejected == {"01003": "no_total_wages", "01004": "bad_quarter", "01005": "bad_quarter", "01006": "no_total_wages"}


def test_county_features_need_one_partner_in_each_match(spark, tmp_path):
    codes = {n: f"CN{n:05d}00000000" for n in (1001, 1003, 1005)}
    _wages(spark, tmp_path, [("01001", "1", "10"), ("01003", "1", "20"), ("1003", "1", "30"), ("01005", "1", None)])
    _write(spark, tmp_path, "areas", [("F", c, f"C{n} County, AL") for n, c in codes.items()],
           "area_type_code string, area_code string, area_text string")
    _write(spark, tmp_path, "election_results", [(n, f"C{n} County", "AL", n) for n in codes],
           "id long, county_name string, state_abbr string, combined_fips long")
    _write(spark, tmp_path, "labour_series",
           [(f"LAU{c}{m}", 2015, period, value, None) for c in codes.values()
            for m, period, value in (("06", "M01", "100"), ("06", "M02", "200 "), ("06", "M13", "999"), ("03", "M01", "5"), ("03", "M02", "-"))],
           "series_id string, year int, period string, value string, footnote_codes string")
    rows = county_wage_features(spark, str(tmp_path)).collect()
    assert [(r.area_code, r.labor, r.unemploy, r.total_qtrly_wages) for r in rows] == [(codes[1001], 150.0, 5.0, 10.0)]
