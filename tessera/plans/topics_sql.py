"""DuckDB reference SQL for the descriptor reports (descriptors cut from the XML text by pattern)."""

# Descriptor occurrences: UI, decoded name and major flag of every DescriptorName element.
DESCRIPTOR_ROWS = """
els AS (
  SELECT pmid, unnest(regexp_extract_all(record_xml, '<DescriptorName[^>]*>[^<]*</DescriptorName>')) AS el
  FROM citations
),
occ AS (
  SELECT pmid, regexp_extract(el, 'UI="([^"]*)"', 1) AS ui,
         replace(replace(replace(replace(replace(regexp_extract(el, '>([^<]*)<', 1),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS name,
         regexp_extract(el, 'MajorTopicYN="([^"]*)"', 1) = 'Y' AS major
  FROM els
),
topics AS (SELECT pmid, ui, min(name) AS name, bool_or(major) AS major FROM occ GROUP BY pmid, ui)"""

INGEST_CITATION_TOPICS_SQL = f"""
WITH {DESCRIPTOR_ROWS}
SELECT pmid, ui, name, major FROM topics
"""

TOPIC_VERTICES_SQL = f"""
WITH {DESCRIPTOR_ROWS}
SELECT ui, min(name) AS name, bool_or(major) AS major, count(DISTINCT pmid) AS articles FROM topics GROUP BY ui
"""

COOCCURRENCE_EDGES_SQL = f"""
WITH {DESCRIPTOR_ROWS}
SELECT a.ui AS src, b.ui AS dst, count(*) AS weight
FROM topics a JOIN topics b ON a.pmid = b.pmid AND a.ui <> b.ui
GROUP BY 1, 2
"""

MAJOR_TOPIC_GRAPH_COUNTS_SQL = f"""
WITH {DESCRIPTOR_ROWS},
mj AS (SELECT pmid, ui FROM topics WHERE major),
e AS (SELECT a.ui AS src, b.ui AS dst, count(*) AS w FROM mj a JOIN mj b ON a.pmid = b.pmid AND a.ui <> b.ui GROUP BY 1, 2)
SELECT (SELECT count(DISTINCT ui) FROM mj) AS vertices, (SELECT count(*) FROM e) AS edges,
       (SELECT coalesce(sum(w), 0) FROM e)::BIGINT AS total_weight
"""

_MAJOR_GRAPH = f"""
{DESCRIPTOR_ROWS},
mj AS (SELECT pmid, ui FROM topics WHERE major),
v AS (SELECT DISTINCT ui FROM mj),
e AS (SELECT DISTINCT a.ui AS src, b.ui AS dst FROM mj a JOIN mj b ON a.pmid = b.pmid AND a.ui <> b.ui),
reach(ui, other) AS (
  SELECT ui, ui FROM v
  UNION
  SELECT r.ui, e.dst FROM reach r JOIN e ON r.other = e.src
),
labels AS (SELECT ui, min(other) AS component FROM reach GROUP BY ui)"""

TOPIC_COMPONENTS_SQL = f"""
WITH RECURSIVE {_MAJOR_GRAPH}
SELECT ui, component FROM labels
"""

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {_MAJOR_GRAPH}
SELECT component, count(*) AS size FROM labels GROUP BY component
"""

HIDDEN_TOPIC_LINKS_SQL = f"""
WITH {DESCRIPTOR_ROWS},
mj AS (SELECT pmid, ui FROM topics WHERE major),
e AS (SELECT DISTINCT a.ui AS src, b.ui AS dst FROM mj a JOIN mj b ON a.pmid = b.pmid AND a.ui <> b.ui),
s AS (SELECT x.src AS ui, y.dst AS other_ui, count(*) AS shared FROM e x JOIN e y ON x.dst = y.src AND x.src <> y.dst GROUP BY 1, 2),
best AS (
  SELECT *, row_number() OVER (PARTITION BY ui ORDER BY shared DESC, other_ui) AS rank
  FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = s.ui AND e.dst = s.other_ui)
),
names AS (SELECT ui, min(name) AS name FROM topics GROUP BY ui)
SELECT b.ui, b.rank::INT AS rank, n.name, b.other_ui, o.name AS other_name, b.shared
FROM best b JOIN names n ON n.ui = b.ui JOIN names o ON o.ui = b.other_ui WHERE b.rank <= 5
"""
