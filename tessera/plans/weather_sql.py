"""DuckDB reference SQL for the weather reports, over the raw tables registered as views.

Each constant states a report's answer independently of the Spark plan; the
tests run both and compare.
"""

# Valid readings: real yyyyMMdd date, value present and not -9999, no failed quality flag.
VALID_READINGS = """
valid AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d, element, obs_time, value,
         m_flag, s_flag, loaded_at
  FROM observations
  WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    AND value IS NOT NULL AND value <> -9999 AND q_flag IS NULL
)"""

# Latest delivery per reading key (station, date, element, time).
LATEST_READINGS = """
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY station_id, d, element, obs_time ORDER BY loaded_at DESC, value DESC) = 1
)"""

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

# Station catalogue: fixed-width fields; numeric latitude; smallest line per id.
STATION_CATALOGUE = f"""
parsed AS (
  SELECT line, trim(substr(line, 1, 11)) AS station_id,
         CASE WHEN regexp_full_match(trim(substr(line, 13, 8)), {_NUM}) THEN CAST(trim(substr(line, 13, 8)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(substr(line, 22, 9)), {_NUM}) THEN CAST(trim(substr(line, 22, 9)) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(trim(substr(line, 32, 6)), {_NUM}) THEN CAST(trim(substr(line, 32, 6)) AS DOUBLE) END AS elevation_raw,
         NULLIF(trim(substr(line, 39, 2)), '') AS state,
         trim(substr(line, 42, 30)) AS name
  FROM (SELECT DISTINCT line FROM station_lines)
),
cat AS (
  SELECT * FROM parsed WHERE latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line) = 1
),
catll AS (
  SELECT * FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line) = 1
),
bcat AS (
  SELECT station_id, CASE WHEN latitude < 35 THEN 'low' WHEN latitude < 42 THEN 'middle' ELSE 'high' END AS band FROM cat
)"""

INGEST_OBSERVATIONS_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}
SELECT station_id, d AS obs_date, element, obs_time, value AS tenths, m_flag, s_flag, loaded_at FROM latest
"""

STREAM_OBSERVATION_UPSERT_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}
SELECT station_id, d AS obs_date, element, obs_time, value AS tenths, loaded_at FROM latest
"""

INGEST_STATIONS_SQL = f"""
WITH {STATION_CATALOGUE}
SELECT station_id, latitude, longitude, CASE WHEN elevation_raw <> -999.9 THEN elevation_raw END AS elevation, state, name
FROM catll
"""

STATION_COUNTS_BY_STATE_SQL = f"""
WITH {STATION_CATALOGUE}
SELECT state, count(DISTINCT station_id) AS stations FROM cat WHERE state IS NOT NULL GROUP BY state
"""

SEARCH_STATION_NAMES_SQL = f"""
WITH {STATION_CATALOGUE}
SELECT station_id, state, name FROM cat WHERE contains(lower(name), 'lake')
"""

REPORTING_STATIONS_BY_STATE_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
rep AS (SELECT DISTINCT station_id, 1 AS f FROM valid WHERE year(d) = 2017)
SELECT c.state, count(*) AS stations, count(r.f) AS reporting
FROM cat c LEFT JOIN rep r ON c.station_id = r.station_id
WHERE c.state IS NOT NULL GROUP BY c.state
"""

NON_REPORTING_STATIONS_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE}
SELECT c.station_id, c.state FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.station_id = c.station_id AND year(v.d) = 2017)
"""

PAIR_HIGH_LOW_SQL = f"""
WITH {VALID_READINGS},
daily AS (
  SELECT station_id, d, max(value) FILTER (WHERE element = 'TMAX') AS hi, min(value) FILTER (WHERE element = 'TMIN') AS lo
  FROM valid GROUP BY station_id, d
)
SELECT station_id, d AS obs_date, hi::DOUBLE / 10 AS tmax_c, lo::DOUBLE / 10 AS tmin_c
FROM daily WHERE hi IS NOT NULL AND lo IS NOT NULL
"""

STATION_DAY_SERIES_SQL = f"""
WITH {VALID_READINGS}
SELECT station_id, d AS obs_date, month(d)::INT AS month, day(d)::INT AS day, dayofyear(d)::INT AS day_of_year,
       max(value)::DOUBLE / 10 AS value_c
FROM valid WHERE station_id IN ('USW000A0001') AND element = 'TMAX' AND year(d) = 2017
GROUP BY station_id, d
"""

STATION_MEAN_HIGH_MAP_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}, {STATION_CATALOGUE}
SELECT l.station_id, c.latitude, c.longitude, avg(l.value::DOUBLE / 10) AS mean_tmax_c, count(*) AS readings
FROM latest l JOIN catll c ON l.station_id = c.station_id
WHERE l.element = 'TMAX' AND year(l.d) = 2017
GROUP BY l.station_id, c.latitude, c.longitude
"""

EXTREME_OBSERVATION_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE}
SELECT v.station_id, c.name, v.d AS obs_date, v.value::DOUBLE / 10 AS value
FROM valid v LEFT JOIN cat c ON v.station_id = c.station_id
WHERE v.element = 'TMAX' AND year(v.d) = 2017
ORDER BY v.value DESC, v.station_id, v.d, v.obs_time NULLS LAST
LIMIT 1
"""

LARGEST_DAILY_RANGE_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
daily AS (
  SELECT station_id, d, max(value) FILTER (WHERE element = 'TMAX') AS hi, min(value) FILTER (WHERE element = 'TMIN') AS lo
  FROM valid WHERE year(d) = 2017 GROUP BY station_id, d
),
ranked AS (
  SELECT station_id, d, (hi - lo)::DOUBLE / 10 AS range_c,
         row_number() OVER (ORDER BY hi - lo DESC, station_id, d) AS rank
  FROM daily WHERE hi IS NOT NULL AND lo IS NOT NULL
)
SELECT r.rank::INT AS rank, r.station_id, c.name, r.d AS obs_date, r.range_c
FROM ranked r LEFT JOIN cat c ON r.station_id = c.station_id WHERE r.rank <= 10
"""

LARGEST_OVERALL_RANGE_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
per AS (
  SELECT station_id, max(value) FILTER (WHERE element = 'TMAX') AS hi, min(value) FILTER (WHERE element = 'TMIN') AS lo
  FROM valid WHERE year(d) = 2017 GROUP BY station_id
),
ranked AS (
  SELECT station_id, (hi - lo)::DOUBLE / 10 AS range_c, row_number() OVER (ORDER BY hi - lo DESC, station_id) AS rank
  FROM per WHERE hi IS NOT NULL AND lo IS NOT NULL
)
SELECT r.rank::INT AS rank, r.station_id, c.name, r.range_c
FROM ranked r LEFT JOIN cat c ON r.station_id = c.station_id WHERE r.rank <= 10
"""

STDDEV_BY_ELEMENT_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}
SELECT element, count(*) AS readings, stddev_pop(value::DOUBLE / 10) AS stddev_c
FROM latest WHERE element IN ('TMAX', 'TMIN') AND year(d) = 2017 GROUP BY element
"""

STDDEV_BY_LATITUDE_BAND_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}, {STATION_CATALOGUE}
SELECT b.band, count(*) AS readings, stddev_pop(l.value::DOUBLE / 10) AS stddev_c
FROM latest l JOIN bcat b ON l.station_id = b.station_id
WHERE l.element = 'TMAX' AND year(l.d) = 2017 GROUP BY b.band
"""

MIDPOINT_STDDEV_BY_BAND_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
daily AS (
  SELECT station_id, d, max(value) FILTER (WHERE element = 'TMAX') AS hi, min(value) FILTER (WHERE element = 'TMIN') AS lo
  FROM valid WHERE year(d) = 2017 GROUP BY station_id, d
)
SELECT b.band, count(*) AS station_days, stddev_pop((x.hi + x.lo)::DOUBLE / 20) AS stddev_c
FROM daily x JOIN bcat b ON x.station_id = b.station_id
WHERE x.hi IS NOT NULL AND x.lo IS NOT NULL GROUP BY b.band
"""

TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}, {STATION_CATALOGUE},
xs AS (
  SELECT b.band, l.value::DOUBLE / 10 AS x FROM latest l JOIN bcat b ON l.station_id = b.station_id
  WHERE l.element = 'TMAX' AND year(l.d) = 2017
),
cnt AS (
  SELECT band, CASE WHEN x = 100 THEN 64 ELSE CAST(floor((x + 30) / 2) AS INT) END AS bin, count(*) AS n
  FROM xs WHERE x >= -30 AND x <= 100 GROUP BY 1, 2
),
grid AS (SELECT b.band, r.range AS bin FROM (SELECT DISTINCT band FROM bcat) b, range(0, 65) r)
SELECT g.band, g.bin::INT AS bin, (-30 + g.bin * 2)::DOUBLE AS bin_low, (-30 + (g.bin + 1) * 2)::DOUBLE AS bin_high,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN cnt c ON g.band = c.band AND g.bin = c.bin
"""

YEARLY_MEAN_TEMPERATURE_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS}
SELECT year(d)::INT AS year, count(*) AS readings, avg(value::DOUBLE / 10) AS mean_c
FROM latest WHERE element IN ('TMAX', 'TMIN') GROUP BY 1
"""

CONSTANT_PANEL_YEARLY_MEAN_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS},
t AS (
  SELECT station_id, year(d) AS y, value FROM latest
  WHERE element IN ('TMAX', 'TMIN') AND year(d) IN (1900, 1930, 1960, 1990, 2016)
),
panel AS (SELECT station_id FROM t GROUP BY station_id HAVING count(DISTINCT y) = 5)
SELECT y::INT AS year, (SELECT count(*) FROM panel) AS panel_stations, count(*) AS readings,
       avg(value::DOUBLE / 10) AS mean_c
FROM t WHERE station_id IN (SELECT station_id FROM panel) GROUP BY y
"""

STATIONS_IN_ALL_YEARS_SQL = f"""
WITH {VALID_READINGS}
SELECT station_id, count(*) AS readings FROM valid
WHERE element IN ('TMAX', 'TMIN') AND year(d) IN (1987, 2017)
GROUP BY station_id HAVING count(DISTINCT year(d)) = 2
"""

HIGH_RAIN_CORRELATION_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
daily AS (
  SELECT station_id, d, max(value) FILTER (WHERE element = 'TMAX') AS hi, max(value) FILTER (WHERE element = 'PRCP') AS rain
  FROM valid WHERE year(d) = 2017 AND station_id IN (SELECT station_id FROM cat WHERE state = 'TX')
  GROUP BY station_id, d
),
pts AS (SELECT hi::DOUBLE AS hi, rain::DOUBLE AS rain FROM daily WHERE hi IS NOT NULL AND rain IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(hi) > 0 AND stddev_pop(rain) > 0 THEN corr(hi, rain) END AS r
FROM pts
"""

LARGEST_DAILY_INCREASE_SQL = f"""
WITH {VALID_READINGS}, {STATION_CATALOGUE},
daily AS (
  SELECT station_id, d, max(value) AS hi FROM valid
  WHERE element = 'TMAX' AND year(d) = 2017 AND station_id IN (SELECT station_id FROM cat WHERE state = 'TX')
  GROUP BY station_id, d
),
rises AS (SELECT station_id, hi - lag(hi) OVER (PARTITION BY station_id ORDER BY d) AS rise FROM daily)
SELECT station_id, count(*) AS days, greatest(max(rise), 0)::DOUBLE / 10 AS increase_c
FROM rises GROUP BY station_id HAVING count(*) >= 2
"""

MONTHLY_STATION_CLIMATE_SQL = f"""
WITH {VALID_READINGS},
daily AS (
  SELECT station_id, d, max(value) FILTER (WHERE element = 'TMAX')::DOUBLE / 10 AS hi,
         max(value) FILTER (WHERE element = 'PRCP')::DOUBLE / 10 AS rain
  FROM valid WHERE element IN ('TMAX', 'PRCP') GROUP BY station_id, d
)
SELECT station_id, year(d)::INT AS year, month(d)::INT AS month, avg(hi) AS mean_high_c, avg(rain) AS mean_rain_mm,
       list_sort(list(hi) FILTER (WHERE hi IS NOT NULL))[CAST(floor(count(hi) / 2) AS INTEGER) + 1] AS median_high_c,
       avg(CASE WHEN hi IS NOT NULL AND rain >= 1 THEN hi END) AS wet_mean_high_c
FROM daily GROUP BY 1, 2, 3
"""

OBSERVATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN NOT (regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL) THEN 'bad_date'
                 WHEN value IS NULL THEN 'null_value'
                 WHEN value = -9999 THEN 'missing_value'
                 WHEN q_flag IS NOT NULL THEN 'failed_quality_check' END AS reason
  FROM observations
) WHERE reason IS NOT NULL
"""

STATION_QUARANTINE_SQL = f"""
WITH {STATION_CATALOGUE}
SELECT line, CASE WHEN latitude IS NULL THEN 'bad_latitude' ELSE 'bad_longitude' END AS reason
FROM parsed WHERE latitude IS NULL OR longitude IS NULL
"""

# Valid readings of every year, with a real date.
_EVERY_READING = """
every_reading AS (
  SELECT station_id, element, value, strptime(obs_date, '%Y%m%d')::DATE AS obs_date FROM observations
  WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    AND value IS NOT NULL AND value <> -9999 AND q_flag IS NULL
)"""

STATION_ELEMENT_COVERAGE_SQL = f"""
WITH {_EVERY_READING}
SELECT station_id, year(obs_date)::INTEGER AS year, element, count(DISTINCT obs_date) AS days
FROM every_reading GROUP BY ALL
"""

COUNTRY_RECORDS_SQL = f"""
WITH {_EVERY_READING},
best AS (
  SELECT substr(station_id, 1, 2) AS country, * FROM every_reading WHERE element IN ('TMAX', 'PRCP')
  QUALIFY row_number() OVER (PARTITION BY substr(station_id, 1, 2), element ORDER BY value DESC, station_id, obs_date) = 1
),
names AS (
  SELECT trim(substr(line, 1, 11)) AS station_id, trim(substr(min(line), 42, 30)) AS name FROM station_lines
  WHERE TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) IS NOT NULL GROUP BY 1
)
SELECT country, element, station_id, name, obs_date, value / 10.0 AS value FROM best LEFT JOIN names USING (station_id)
"""

NAMED_STATION_REPORT_SQL = f"""
WITH {_EVERY_READING},
named AS (
  SELECT DISTINCT trim(substr(line, 1, 11)) AS station_id FROM station_lines
  WHERE TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) IS NOT NULL AND contains(lower(trim(substr(line, 42, 30))), 'lake')
),
days AS (
  SELECT station_id, obs_date, max(value) FILTER (element = 'TMAX') AS high, max(value) FILTER (element = 'PRCP') AS rain
  FROM every_reading SEMI JOIN named USING (station_id) WHERE year(obs_date) = 2017 GROUP BY ALL
),
rises AS (SELECT high - lag(high) OVER (PARTITION BY station_id ORDER BY obs_date) AS rise FROM days WHERE high IS NOT NULL)
SELECT (SELECT count(*) FROM named) AS stations, (SELECT count(DISTINCT station_id) FROM days) AS reporting,
       (SELECT CASE WHEN max(rise) IS NOT NULL THEN greatest(max(rise), 0) / 10.0 END FROM rises) AS increase_c,
       count(*) FILTER (high IS NOT NULL AND rain IS NOT NULL) AS pairs,
       CASE WHEN stddev_pop(high) FILTER (rain IS NOT NULL) > 0 AND stddev_pop(rain) FILTER (high IS NOT NULL) > 0
            THEN corr(high, rain) END AS r
FROM days
"""

STATION_WARMING_TREND_SQL = f"""
WITH {VALID_READINGS}, {LATEST_READINGS},
r AS (
  SELECT station_id, year(d)::INT AS y, value / 10.0 - avg(value / 10.0) OVER (PARTITION BY station_id, element, month(d)) AS anomaly
  FROM latest WHERE element IN ('TMAX', 'TMIN')
),
per AS (SELECT station_id, y, avg(anomaly) AS a FROM r GROUP BY station_id, y),
t AS (SELECT station_id, count(*) AS years, min(y) AS first_year, max(y) AS last_year, 10 * regr_slope(a, y) AS trend FROM per GROUP BY station_id)
SELECT station_id, years, first_year, last_year, CASE WHEN abs(trend) < 1e-9 THEN 0 ELSE trend END AS trend_c FROM t WHERE years >= 2
"""
