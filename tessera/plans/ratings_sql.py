"""DuckDB reference SQL for the rating reports (a whole-file window states the header rule)."""

# Accepted ratings: nearest header above in the same file; user,rating[,date] with rating 1-5.
PARSED_RATINGS = r"""
hdr AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(line), '[0-9]+:') THEN TRY_CAST(split_part(trim(line), ':', 1) AS BIGINT) END AS h
  FROM rating_lines
),
filled AS (
  SELECT *, last_value(h IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
  FROM hdr
),
fields AS (
  SELECT file_name, line_no, item_id,
         TRY_CAST(regexp_extract(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$', 2) AS INTEGER) AS rating,
         trim(regexp_extract(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$', 4)) AS dt
  FROM filled
  WHERE h IS NULL AND item_id IS NOT NULL AND regexp_matches(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$')
),
ratings AS (
  SELECT file_name, line_no, item_id, user_id, rating,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS rated_on
  FROM fields WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""

INGEST_RATINGS_SQL = f"""
WITH {PARSED_RATINGS}
SELECT file_name, line_no, item_id, user_id, rating, rated_on FROM ratings
"""

RATING_SUMMARY_SQL = f"""
WITH {PARSED_RATINGS}
SELECT 'item_id' AS "column", count(item_id) AS count, avg(item_id::DOUBLE) AS mean, stddev_samp(item_id::DOUBLE) AS stddev,
       min(item_id)::DOUBLE AS min, max(item_id)::DOUBLE AS max FROM ratings
UNION ALL
SELECT 'user_id', count(user_id), avg(user_id::DOUBLE), stddev_samp(user_id::DOUBLE), min(user_id)::DOUBLE, max(user_id)::DOUBLE FROM ratings
UNION ALL
SELECT 'rating', count(rating), avg(rating::DOUBLE), stddev_samp(rating::DOUBLE), min(rating)::DOUBLE, max(rating)::DOUBLE FROM ratings
"""

MOST_RATED_ITEMS_SQL = f"""
WITH {PARSED_RATINGS},
per AS (SELECT item_id, count(*) AS ratings, avg(rating::DOUBLE) AS mean_rating FROM ratings GROUP BY item_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY ratings DESC, item_id) AS rank FROM per)
SELECT rank::INT AS rank, item_id, ratings, mean_rating FROM ranked WHERE rank <= 10
"""

RATINGS_QUARANTINE_SQL = r"""
WITH hdr AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(line), '[0-9]+:') THEN TRY_CAST(split_part(trim(line), ':', 1) AS BIGINT) END AS h
  FROM rating_lines
),
filled AS (
  SELECT *, last_value(h IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
  FROM hdr
),
checked AS (
  SELECT *, regexp_matches(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$') AS shaped,
         TRY_CAST(regexp_extract(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(trim(line), '^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$', 2) AS INTEGER) AS rating
  FROM filled
)
SELECT file_name, line_no, line,
       CASE WHEN item_id IS NULL THEN 'before_first_header' ELSE 'malformed_line' END AS reason
FROM checked
WHERE h IS NULL AND (item_id IS NULL OR NOT (shaped AND user_id IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false)))
"""

TOP_RATED_ITEM_POLARITY_SQL = f"""
WITH {PARSED_RATINGS},
per AS (
  SELECT item_id, count(*) AS ratings, avg(rating::DOUBLE) AS mean_rating, avg((rating = 1)::INT) AS share_1, avg((rating = 5)::INT) AS share_5,
         var_pop(rating) / 4 AS polarity
  FROM ratings GROUP BY item_id HAVING count(*) >= 10
)
SELECT row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, item_id)::INT AS rank, * FROM per QUALIFY rank <= 10
"""

ITEMS_LIKED_TOGETHER_SQL = f"""
WITH {PARSED_RATINGS},
liked AS (SELECT user_id, item_id FROM ratings GROUP BY ALL HAVING avg(rating::DOUBLE) >= 4),
fans AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
),
scored AS (
  SELECT p.*, shared / (f.n + o.n - shared) AS similarity
  FROM pairs p JOIN fans f ON f.item_id = p.item_id JOIN fans o ON o.item_id = p.other_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, shared DESC, other_item_id)::INT AS rank,
       other_item_id, shared, similarity
FROM scored QUALIFY rank <= 10
"""
