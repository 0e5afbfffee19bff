"""DuckDB reference SQL for the survey reports (fixed-width fields cut by position)."""

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _field(start: int, length: int) -> str:
    t = f"trim(substr(line, {start}, {length}))"
    return f"CASE WHEN regexp_full_match({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END"


# Predictor fields: (name, 1-based start, length), in layout order.
_PREDICTOR_FIELDS = [
    ("exerany2", 21, 1), ("sleptim1", 22, 2), ("smoke100", 24, 1), ("alcday5", 25, 3), ("educa", 28, 1),
    ("sex", 29, 1), ("marital", 30, 1), ("employ1", 31, 1), ("income2", 32, 2), ("children", 34, 2),
    ("weight2", 36, 4), ("height3", 40, 4), ("veteran3", 44, 1), ("renthom1", 45, 1),
]
_PREDICTORS = ", ".join(f"{_field(s, n)} AS {name}" for name, s, n in _PREDICTOR_FIELDS)

# Kept survey records: valid targets, 88 days read as 0.
VALID_SURVEY = f"""
raw AS (
  SELECT CAST(trim(substr(line, 1, 10)) AS BIGINT) AS seqno, {_field(13, 1)} AS genhlth, {_field(14, 2)} AS physhlth,
         {_field(16, 2)} AS menthlth, {_field(18, 2)} AS poorhlth, {_PREDICTORS}
  FROM survey_lines
),
kept AS (
  SELECT seqno, genhlth,
         CASE WHEN physhlth = 88 THEN 0.0 ELSE physhlth END AS physhlth,
         CASE WHEN menthlth = 88 THEN 0.0 ELSE menthlth END AS menthlth,
         CASE WHEN poorhlth = 88 THEN 0.0 ELSE poorhlth END AS poorhlth,
         {", ".join(n for n, _, _ in _PREDICTOR_FIELDS)}
  FROM raw
  WHERE genhlth < 6 AND (physhlth < 31 OR physhlth = 88) AND (menthlth < 31 OR menthlth = 88)
    AND (poorhlth < 31 OR poorhlth = 88)
)"""

INGEST_SURVEY_SQL = f"""
WITH {VALID_SURVEY}
SELECT * FROM kept
"""

SURVEY_DESCRIBE_SQL = f"""
WITH {VALID_SURVEY}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM kept"""
    for c in ("genhlth", "physhlth", "menthlth", "poorhlth")
)

_NORM = " + ".join(f"{n} * {n}" for n, _, _ in _PREDICTOR_FIELDS)
NORMALIZE_SURVEY_ROWS_SQL = f"""
WITH {VALID_SURVEY},
c AS (SELECT *, sqrt({_NORM}) AS nrm FROM kept WHERE {" AND ".join(f"{n} IS NOT NULL" for n, _, _ in _PREDICTOR_FIELDS)})
SELECT seqno, {", ".join(f"CASE WHEN nrm > 0 THEN {n} / nrm ELSE 0.0 END AS {n}_n" for n, _, _ in _PREDICTOR_FIELDS)}
FROM c
"""

_TARGETS = ("genhlth", "physhlth", "menthlth", "poorhlth")
STRONGEST_CORRELATE_SQL = f"""
WITH {VALID_SURVEY},
pairs AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{t}' AS target, '{p}' AS predictor, {i} AS pos,
         CASE WHEN count({p}) >= 2 AND stddev_pop({t}) FILTER (WHERE {p} IS NOT NULL) > 0 AND stddev_pop({p}) > 0
              THEN corr({t}, {p}) END AS r
  FROM kept"""
    for t in _TARGETS
    for i, (p, _, _) in enumerate(_PREDICTOR_FIELDS)
) + """
)
SELECT target, predictor, r FROM pairs WHERE r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target ORDER BY abs(r) DESC, pos) = 1
"""

SURVEY_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT line, {_field(13, 1)} AS genhlth, {_field(14, 2)} AS physhlth, {_field(16, 2)} AS menthlth, {_field(18, 2)} AS poorhlth
  FROM survey_lines
)
SELECT line, 'invalid_target_code' AS reason FROM t
WHERE NOT coalesce(genhlth < 6 AND (physhlth < 31 OR physhlth = 88) AND (menthlth < 31 OR menthlth = 88)
                   AND (poorhlth < 31 OR poorhlth = 88), false)
"""


SURVEY_CODE_FREQUENCIES_SQL = """
WITH layout(field, start, length) AS (VALUES
  ('STATE', 11, 2), ('GENHLTH', 13, 1), ('PHYSHLTH', 14, 2), ('MENTHLTH', 16, 2), ('POORHLTH', 18, 2), ('HLTHPLN1', 20, 1),
  ('EXERANY2', 21, 1), ('SLEPTIM1', 22, 2), ('SMOKE100', 24, 1), ('ALCDAY5', 25, 3), ('EDUCA', 28, 1), ('SEX', 29, 1),
  ('MARITAL', 30, 1), ('EMPLOY1', 31, 1), ('INCOME2', 32, 2), ('CHILDREN', 34, 2), ('WEIGHT2', 36, 4), ('HEIGHT3', 40, 4),
  ('VETERAN3', 44, 1), ('RENTHOM1', 45, 1))
SELECT field, nullif(trim(substr(line, start, length)), '') AS code, count(*) AS records,
       count(*) / (SELECT count(*) FROM survey_lines)::DOUBLE AS share
FROM survey_lines, layout GROUP BY 1, 2
"""
