"""DuckDB reference SQL for the wage reports."""

TOP_INDUSTRIES_BY_WAGES_SQL = r"""
WITH t AS (
  SELECT industry_code, sum(CASE WHEN regexp_full_match(trim(total_qtrly_wages), '-?[0-9]+([.][0-9]+)?')
                                 THEN CAST(trim(total_qtrly_wages) AS DOUBLE) END) AS total_wages
  FROM (SELECT DISTINCT * FROM quarterly_wages)
  WHERE regexp_full_match(industry_code, '[0-9]+') AND TRY_CAST(industry_code AS BIGINT) > 99999
  GROUP BY industry_code
)
SELECT row_number() OVER (ORDER BY total_wages DESC, industry_code) AS rank, industry_code, total_wages
FROM t WHERE total_wages IS NOT NULL ORDER BY 1 LIMIT 5
"""
