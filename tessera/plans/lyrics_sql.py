"""DuckDB reference SQL for the lyrics reports."""

# Accepted songs once per index with their tokens.
SONG_TOKENS = r"""
songs1 AS (SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY "index") = 1),
acc AS (
  SELECT "index", song, artist, genre, year,
         list_filter(regexp_split_to_array(lower(coalesce(lyrics, '')), '[ ,.!?;"\n\r]+'), lambda x: x <> '') AS tokens
  FROM songs1 WHERE trim(genre) <> '' AND NOT regexp_matches(trim(genre), '^[0-9]')
),
inf AS (SELECT * FROM acc WHERE genre NOT IN ('Not Available', 'Other'))"""

INGEST_LYRICS_SQL = f"""
WITH {SONG_TOKENS}
SELECT "index", song,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]{{1,9}}') THEN CAST(trim(year) AS INTEGER) END AS year,
       artist, genre, tokens, len(tokens)::INTEGER AS n_tokens
FROM acc
"""

PRONOUN_RATE_BY_GENRE_SQL = f"""
WITH {SONG_TOKENS},
s AS (
  SELECT genre, len(list_filter(tokens, lambda x: x IN ('i', 'you', 'he', 'she', 'it', 'we', 'they', 'me', 'him', 'her', 'us', 'them'))) AS hits
  FROM inf
)
SELECT genre, sum(hits)::BIGINT AS hits, count(*) AS songs, sum(hits)::DOUBLE / count(*) AS rate FROM s GROUP BY genre
"""

MEAN_WORD_LENGTH_BY_GENRE_SQL = f"""
WITH {SONG_TOKENS},
s AS (
  SELECT genre, coalesce(list_avg(list_transform(list_filter(tokens, lambda x: length(x) >= 2), lambda x: length(x)))::DOUBLE, 0.0) AS m
  FROM inf
)
SELECT genre, sum(m) AS sum_means, count(*) AS songs, avg(m) AS mean_length FROM s GROUP BY genre
"""

GENRE_VOCABULARY_SIZE_SQL = f"""
WITH {SONG_TOKENS},
w AS (SELECT genre, unnest(tokens) AS w FROM acc)
SELECT a.genre, coalesce(v.n, 0) AS distinct_words, a.tokens
FROM (SELECT genre, sum(len(tokens))::BIGINT AS tokens FROM acc GROUP BY genre) a
LEFT JOIN (SELECT genre, count(DISTINCT w) AS n FROM w GROUP BY genre) v ON a.genre = v.genre
"""

MODAL_TOKEN_SQL = f"""
WITH {SONG_TOKENS},
w AS (SELECT "index", unnest(tokens) AS token FROM acc),
c AS (SELECT "index", token, count(*) AS count FROM w GROUP BY 1, 2)
SELECT "index", token, count FROM c
QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY count DESC, token) = 1
"""

TOP_WORD_PER_GENRE_SQL = f"""
WITH {SONG_TOKENS},
w AS (SELECT genre, unnest(tokens) AS word FROM inf),
c AS (
  SELECT genre, word, count(*) AS count FROM w
  WHERE word NOT IN ('the', 'a', 'an', 'and', 'or', 'to', 'of', 'in', 'on', 'i', 'you', 'me', 'my', 'it', 'is', 'be',
                     'so', 'that', 'i''m', 'it''s', 'don''t')
  GROUP BY 1, 2
)
SELECT genre, word, count FROM c QUALIFY count = max(count) OVER (PARTITION BY genre)
"""

_KEYWORDS = ["love", "baby", "night", "heart", "money", "street", "truck", "whiskey", "blood", "death", "fire",
             "road", "dance", "party"]

KEYWORD_FEATURES_SQL = f"""
WITH {SONG_TOKENS}
SELECT "index", genre, {", ".join(f"len(list_filter(tokens, lambda x: x = '{k}'))::BIGINT AS kw_{k}" for k in _KEYWORDS)}
FROM acc
"""

KEYWORD_TOTALS_BY_GENRE_SQL = f"""
WITH {SONG_TOKENS},
kw AS (SELECT unnest([{", ".join(f"'{k}'" for k in _KEYWORDS)}]) AS keyword),
g AS (SELECT genre, count(*) AS songs FROM inf GROUP BY genre),
h AS (
  SELECT i.genre, kw.keyword, sum(len(list_filter(i.tokens, lambda x: x = kw.keyword)))::BIGINT AS hits
  FROM inf i, kw GROUP BY 1, 2
)
SELECT g.genre, h.keyword, g.songs, h.hits FROM g JOIN h ON g.genre = h.genre
"""

LYRICS_QUARANTINE_SQL = """
WITH songs1 AS (SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY "index") = 1)
SELECT *, 'malformed_genre' AS reason FROM songs1
WHERE NOT coalesce(trim(genre) <> '' AND NOT regexp_matches(trim(genre), '^[0-9]'), false)
"""

LYRIC_REPETITIVENESS_BY_GENRE_SQL = f"""
WITH {SONG_TOKENS}
SELECT genre, count(*) AS songs, avg(1 - len(list_distinct(tokens)) / len(tokens)::DOUBLE) AS repetitiveness
FROM inf WHERE len(tokens) > 0 GROUP BY genre
"""

GENRE_MARKER_PHRASES_SQL = f"""
WITH {SONG_TOKENS},
phrases AS (
  SELECT DISTINCT "index", genre, unnest(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS phrase FROM inf
),
sizes AS (SELECT genre, count(*) AS songs, (SELECT count(*) FROM inf) - count(*) AS others FROM inf GROUP BY genre),
found AS (SELECT genre, phrase, count(*) AS n, sum(count(*)) OVER (PARTITION BY phrase) - count(*) AS elsewhere FROM phrases GROUP BY genre, phrase),
shares AS (
  SELECT genre, phrase, n / songs::DOUBLE AS share_in, CASE WHEN others = 0 THEN 0 ELSE elsewhere / others::DOUBLE END AS share_out
  FROM found JOIN sizes USING (genre)
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(share_in - share_out, 9) DESC, phrase) AS rank,
       phrase, share_in, share_out, share_in - share_out AS lead
FROM shares QUALIFY rank <= 10
"""
