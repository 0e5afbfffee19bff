"""DuckDB reference SQL for the labour and election reports."""

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_MONTHS = "('M01','M02','M03','M04','M05','M06','M07','M08','M09','M10','M11','M12')"

# Labour rows: exact repeats once, months only, numeric trimmed value; decoded series id.
USABLE_LABOUR_ROWS = f"""
usable AS (
  SELECT series_id, year, period, value, footnote_codes,
         substr(series_id, 4, 15) AS area_code, substr(series_id, 6, 2) AS state_fips,
         substr(series_id, 19, 2) AS measure, CAST(trim(value) AS DOUBLE) AS v
  FROM (SELECT DISTINCT series_id, year, period, value, footnote_codes FROM labour_series)
  WHERE period IN {_MONTHS} AND regexp_full_match(trim(value), {_NUM})
),
counties AS (SELECT DISTINCT area_code FROM areas WHERE area_type_code = 'F')"""

# Election results once per id, and one-to-one matches of county areas by exact title.
MATCHED_COUNTIES = """
res AS (SELECT * FROM election_results QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
fa AS (SELECT area_code, area_text FROM areas WHERE area_type_code = 'F'),
fa1 AS (SELECT area_text FROM fa GROUP BY area_text HAVING count(*) = 1),
res1 AS (SELECT county_name || ', ' || state_abbr AS t FROM res GROUP BY 1 HAVING count(*) = 1),
m AS (
  SELECT fa.area_code, res.* FROM fa JOIN res ON fa.area_text = res.county_name || ', ' || res.state_abbr
  WHERE fa.area_text IN (SELECT area_text FROM fa1) AND fa.area_text IN (SELECT t FROM res1)
)"""

INGEST_LABOUR_SERIES_SQL = f"""
WITH acc AS (
  SELECT series_id, year, period, footnote_codes, CAST(trim(value) AS DOUBLE) AS v
  FROM (SELECT DISTINCT series_id, year, period, value, footnote_codes FROM labour_series)
  WHERE regexp_full_match(trim(value), {_NUM})
)
SELECT series_id, substr(series_id, 4, 15) AS area_code, substr(series_id, 6, 2) AS state_fips,
       substr(series_id, 19, 2) AS measure, year, period, min(v) AS value, min(footnote_codes) AS footnote_codes
FROM acc GROUP BY series_id, year, period HAVING min(v) = max(v)
"""

SERIES_COUNT_BY_STATE_SQL = """
SELECT substr(series_id, 6, 2) AS state_fips, count(DISTINCT series_id) AS series, count(*) AS rows
FROM (SELECT DISTINCT series_id, year, period FROM labour_series WHERE substr(series_id, 19, 2) = '03')
GROUP BY 1
"""

MEAN_RATE_BY_PERIOD_SQL = f"""
WITH {USABLE_LABOUR_ROWS}
SELECT year, period, count(DISTINCT series_id) AS counties, avg(v) AS mean_rate FROM usable
WHERE measure = '03' AND state_fips = '48' AND area_code IN (SELECT area_code FROM counties)
GROUP BY year, period
"""

WEIGHTED_STATE_RATE_SQL = f"""
WITH {USABLE_LABOUR_ROWS},
rows48 AS (SELECT * FROM usable WHERE state_fips = '48' AND area_code IN (SELECT area_code FROM counties)),
per AS (
  SELECT area_code, period, avg(v) FILTER (WHERE measure = '03') AS r, avg(v) FILTER (WHERE measure = '06') AS w
  FROM rows48 GROUP BY 1, 2
),
wt AS (
  SELECT sum(w * r) FILTER (WHERE r IS NOT NULL AND w IS NOT NULL) AS numerator,
         sum(w) FILTER (WHERE r IS NOT NULL AND w IS NOT NULL) AS denominator
  FROM per
)
SELECT numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS weighted_rate,
       (SELECT avg(v) FROM rows48 WHERE measure = '03') AS plain_mean
FROM wt
"""

PEAK_RATE_LARGE_AREAS_SQL = f"""
WITH {USABLE_LABOUR_ROWS},
large AS (SELECT DISTINCT area_code FROM usable WHERE measure = '06' AND v > 10000 AND area_code IN (SELECT area_code FROM counties)),
ranked AS (
  SELECT area_code, year, period, v AS rate, row_number() OVER (ORDER BY v DESC, area_code, year, period) AS rank
  FROM usable WHERE measure = '03' AND area_code IN (SELECT area_code FROM large)
)
SELECT r.rank::INT AS rank, r.area_code, a.area_text, r.year, r.period, r.rate
FROM ranked r LEFT JOIN areas a ON r.area_code = a.area_code WHERE r.rank <= 10
"""

RATE_HISTOGRAM_GRID_SQL = f"""
WITH {USABLE_LABOUR_ROWS},
rt AS (
  SELECT u.period, a.area_type_code, u.v FROM usable u JOIN areas a ON u.area_code = a.area_code
  WHERE u.measure = '03' AND u.year = 2016 AND u.period IN ('M01','M02','M03','M04','M05','M06')
    AND a.area_type_code IN ('A', 'B', 'F')
),
cnt AS (
  SELECT period, area_type_code, CASE WHEN v = 50 THEN 49 ELSE CAST(floor(v) AS INT) END AS bin, count(*) AS n
  FROM rt WHERE v >= 0 AND v <= 50 GROUP BY 1, 2, 3
),
grid AS (
  SELECT p.period, t.area_type_code, b.range AS bin
  FROM (VALUES ('M01'), ('M02'), ('M03'), ('M04'), ('M05'), ('M06')) p(period),
       (VALUES ('A'), ('B'), ('F')) t(area_type_code), range(0, 50) b
)
SELECT g.period, g.area_type_code, g.bin::INT AS bin, coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN cnt c ON g.period = c.period AND g.area_type_code = c.area_type_code AND g.bin = c.bin
"""

_MONTH_MEASURES = """
mm AS (
  SELECT area_code, avg(v) FILTER (WHERE measure = '03') AS rate, avg(v) FILTER (WHERE measure = '06') AS lf
  FROM usable WHERE year = 2016 AND period = 'M11' AND measure IN ('03', '06')
    AND area_code IN (SELECT area_code FROM counties)
  GROUP BY area_code
)"""

RATE_VOTE_CORRELATION_SQL = f"""
WITH {USABLE_LABOUR_ROWS}, {MATCHED_COUNTIES}, {_MONTH_MEASURES},
pts AS (
  SELECT mm.area_code, mm.rate, CASE WHEN m.total_votes <> 0 THEN m.votes_gop / m.total_votes END AS share
  FROM mm JOIN m ON mm.area_code = m.area_code WHERE mm.rate IS NOT NULL
),
st AS (
  SELECT CASE WHEN count(*) >= 2 AND stddev_pop(rate) > 0 AND stddev_pop(share) > 0 THEN corr(rate, share) END AS r
  FROM pts WHERE rate IS NOT NULL AND share IS NOT NULL
)
SELECT area_code, rate, share, (SELECT r FROM st) AS r FROM pts
"""

TURNOUT_TABLE_SQL = f"""
WITH {USABLE_LABOUR_ROWS}, {MATCHED_COUNTIES}, {_MONTH_MEASURES}
SELECT mm.area_code, CASE WHEN mm.lf <> 0 THEN m.total_votes / mm.lf END AS turnout, mm.rate,
       CASE WHEN m.total_votes <> 0 THEN m.votes_gop / m.total_votes END AS share
FROM mm JOIN m ON mm.area_code = m.area_code WHERE mm.rate IS NOT NULL AND mm.lf IS NOT NULL
"""

COUNTY_FEATURES_SQL = f"""
WITH {USABLE_LABOUR_ROWS}, {MATCHED_COUNTIES},
per AS (
  SELECT area_code, avg(v) FILTER (WHERE measure = '06') AS mean_labour_force, avg(v) FILTER (WHERE measure = '03') AS mean_rate
  FROM usable WHERE year = 2016 AND measure IN ('03', '06') AND area_code IN (SELECT area_code FROM counties)
  GROUP BY area_code
)
SELECT per.area_code, per.mean_labour_force, per.mean_rate, m.total_votes,
       CASE WHEN m.total_votes <> 0 THEN m.votes_gop / m.total_votes END AS share_gop
FROM per JOIN m ON per.area_code = m.area_code
WHERE per.mean_labour_force IS NOT NULL AND per.mean_rate IS NOT NULL
"""

VOTE_SHARES_SQL = f"""
WITH {MATCHED_COUNTIES}
SELECT id, combined_fips, state_abbr, county_name,
       CASE WHEN total_votes <> 0 THEN votes_dem / total_votes END AS share_dem,
       CASE WHEN total_votes <> 0 THEN votes_gop / total_votes END AS share_gop,
       CASE WHEN votes_gop + votes_dem <> 0 THEN (votes_gop - votes_dem) / (votes_gop + votes_dem) END AS margin
FROM res
"""

COUNTY_WIN_SHARES_SQL = f"""
WITH {MATCHED_COUNTIES},
x AS (SELECT (votes_gop - votes_dem) / total_votes AS mg FROM res WHERE total_votes <> 0),
c AS (
  SELECT count(*) AS counties, count(*) FILTER (WHERE mg > 0) AS gop_won, count(*) FILTER (WHERE mg < 0) AS dem_won,
         count(*) FILTER (WHERE mg > 0.1) AS gop_big, count(*) FILTER (WHERE mg < -0.1) AS dem_big
  FROM x
)
SELECT counties, gop_won, dem_won, gop_big, dem_big,
       CASE WHEN counties <> 0 THEN gop_won / counties END AS gop_won_frac,
       CASE WHEN counties <> 0 THEN dem_won / counties END AS dem_won_frac,
       CASE WHEN counties <> 0 THEN gop_big / counties END AS gop_big_frac,
       CASE WHEN counties <> 0 THEN dem_big / counties END AS dem_big_frac
FROM c
"""

MATCH_RESULTS_TO_AREAS_BY_TEXT_SQL = f"""
WITH {MATCHED_COUNTIES}
SELECT r.id, a.area_code, a.area_text, r.county_name, r.state_abbr
FROM areas a JOIN res r ON contains(a.area_text, r.county_name) AND contains(a.area_text, r.state_abbr)
"""

GEOLOCATE_RESULTS_SQL = f"""
WITH {MATCHED_COUNTIES}
SELECT z.zip_code, r.id, z.longitude, z.latitude,
       CASE WHEN r.total_votes <> 0 THEN r.votes_dem / r.total_votes END AS share
FROM postal_codes z JOIN res r ON z.state = r.state_abbr AND contains(r.county_name, z.county)
WHERE z.county IS NOT NULL AND z.latitude IS NOT NULL AND z.longitude IS NOT NULL AND z.longitude > -145
"""

COUNTY_CENTROIDS_SQL = """
SELECT state,
       trim(CASE WHEN ends_with(county, ' County') THEN left(county, length(county) - 7)
                 WHEN ends_with(county, ' Parish') THEN left(county, length(county) - 7)
                 WHEN ends_with(county, ' Borough') THEN left(county, length(county) - 8)
                 ELSE county END) AS county,
       count(*) AS codes, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM postal_codes WHERE county IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

LABOUR_QUARANTINE_SQL = f"""
WITH rows AS (
  SELECT DISTINCT series_id, year, period, value, footnote_codes FROM labour_series
),
num AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value), {_NUM}) THEN CAST(trim(value) AS DOUBLE) END AS v FROM rows
),
conflicts AS (
  SELECT series_id, year, period FROM num WHERE v IS NOT NULL
  GROUP BY series_id, year, period HAVING count(DISTINCT v) > 1
)
SELECT n.series_id, n.year, n.period, n.value, n.footnote_codes,
       CASE WHEN n.v IS NULL THEN 'not_a_number' ELSE 'conflicting_values' END AS reason
FROM num n LEFT JOIN conflicts c ON n.series_id = c.series_id AND n.year = c.year AND n.period = c.period
WHERE n.v IS NULL OR c.series_id IS NOT NULL
"""

# A trimmed value as a number, null where it isn't one.
_NUMBER = "CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END"

MONTHLY_STATE_RATE_TREND_SQL = f"""
SELECT area_code, substr(series_id, 6, 2) AS state_fips, area_text, year, period, avg(DISTINCT {_NUMBER}) AS rate
FROM labour_series JOIN areas ON area_code = substr(series_id, 4, 15) AND area_type_code = 'A'
WHERE substr(series_id, 19, 2) = '03' AND period BETWEEN 'M01' AND 'M12' AND {_NUMBER} IS NOT NULL
GROUP BY ALL
"""

HIGHEST_LABOUR_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT series_id, substr(series_id, 4, 15) AS area_code, year, period, {_NUMBER} AS value
  FROM labour_series WHERE substr(series_id, 19, 2) = '04' AND {_NUMBER} IS NOT NULL
)
SELECT row_number() OVER (ORDER BY value DESC, area_code, year, period) AS rank, area_code, area_text, year, period, value
FROM v LEFT JOIN areas USING (area_code) ORDER BY 1 LIMIT 20
"""

WORST_UNEMPLOYMENT_RISES_SQL = f"""
WITH {USABLE_LABOUR_ROWS},
r AS (
  SELECT area_code, make_date(year, substr(period, 2)::INT, 1) AS m, min(v) AS rate FROM usable
  WHERE measure = '03' AND area_code IN (SELECT area_code FROM counties)
  GROUP BY 1, 2 HAVING min(v) = max(v)
),
worst AS (
  SELECT a.area_code, a.m AS start_month, a.rate AS start_rate, b.m AS peak_month, b.rate AS peak_rate
  FROM r a JOIN r b ON a.area_code = b.area_code AND a.m < b.m AND a.rate < b.rate
  QUALIFY row_number() OVER (PARTITION BY a.area_code ORDER BY round(b.rate - a.rate, 6) DESC, b.m, a.m DESC) = 1
)
SELECT area_code, (SELECT min(area_text) FROM areas s WHERE s.area_code = w.area_code AND area_type_code = 'F') AS area_text,
       start_month, start_rate, peak_month, peak_rate, peak_rate - start_rate AS rise,
       (SELECT min(m) FROM r WHERE r.area_code = w.area_code AND r.m > w.peak_month AND r.rate <= w.start_rate) AS recovered_month
FROM worst w
"""
