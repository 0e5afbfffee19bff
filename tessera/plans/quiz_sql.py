"""DuckDB reference SQL for the course, quiz and answer reports."""

COURSE_WITH_MOST_QUIZZES_SQL = """
WITH c AS (SELECT courseid, count(*) AS quizzes FROM (SELECT DISTINCT courseid, quizid FROM quiz_links) GROUP BY courseid)
SELECT c.courseid, (SELECT min(course_code) FROM quiz_links l WHERE l.courseid = c.courseid) AS course_code, c.quizzes
FROM c ORDER BY quizzes DESC, courseid LIMIT 1
"""

COURSE_WITH_MOST_QUESTIONS_SQL = """
WITH q AS (SELECT DISTINCT quizid, question_kind, question_id FROM quiz_links WHERE question_kind IS NOT NULL),
cq AS (SELECT DISTINCT courseid, quizid FROM quiz_links),
c AS (SELECT cq.courseid, count(*) AS questions FROM cq JOIN q ON cq.quizid = q.quizid GROUP BY cq.courseid)
SELECT c.courseid, (SELECT min(course_code) FROM quiz_links l WHERE l.courseid = c.courseid) AS course_code, c.questions
FROM c ORDER BY questions DESC, courseid LIMIT 1
"""

CORRECT_RATE_SQL = """
SELECT 'function' AS kind, count(*) AS answers, count(*) FILTER (WHERE correct = 1) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct = 1))::DOUBLE / count(*) END AS rate
FROM quiz_answers WHERE question_kind = 'function' AND correct IS NOT NULL
"""

COURSES_USING_KIND_SQL = """
SELECT 'lambda' AS kind, count(DISTINCT courseid) AS courses FROM quiz_links
WHERE quizid IN (SELECT quizid FROM quiz_links WHERE question_kind = 'lambda')
"""

TOP_USER_BY_CORRECT_SQL = """
SELECT userid, count(*) FILTER (WHERE correct = 1) AS correct, count(*) AS answers
FROM quiz_answers GROUP BY userid ORDER BY correct DESC, userid LIMIT 1
"""

MOST_COMMON_SPEC_TYPE_SQL = """
SELECT spec_type, count(*) AS questions
FROM (SELECT DISTINCT question_id, spec_type FROM quiz_links WHERE question_kind = 'function' AND spec_type IS NOT NULL)
GROUP BY spec_type ORDER BY questions DESC, spec_type LIMIT 1
"""

SHARE_OF_QUIZZES_WITH_CODE_SQL = """
WITH q AS (
  SELECT quizid, bool_or(coalesce(question_kind IN ('function', 'lambda', 'expression'), false)) AS has_code
  FROM quiz_links GROUP BY quizid
)
SELECT count(*) AS quizzes, count(*) FILTER (WHERE has_code) AS with_code,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE has_code))::DOUBLE / count(*) END AS share
FROM q
"""

CHOICE_QUESTIONS_PER_QUIZ_SQL = """
WITH b AS (SELECT count(DISTINCT question_id) AS choice_questions FROM quiz_links WHERE question_kind = 'choice'),
q AS (SELECT count(DISTINCT quizid) AS quizzes FROM quiz_links)
SELECT choice_questions, quizzes, CASE WHEN quizzes > 0 THEN choice_questions::DOUBLE / quizzes END AS ratio FROM b, q
"""

CODE_QUESTIONS_PER_QUIZ_SQL = """
WITH c AS (
  SELECT count(*) AS code_links FROM (
    SELECT DISTINCT quizid, question_kind, question_id FROM quiz_links
    WHERE question_kind IN ('function', 'lambda', 'expression'))
),
q AS (SELECT count(DISTINCT quizid) AS quizzes FROM quiz_links)
SELECT code_links, quizzes, CASE WHEN quizzes > 0 THEN code_links::DOUBLE / quizzes END AS ratio FROM c, q
"""

TOP_ANSWERS_PER_MEMBER_SQL = """
WITH cq AS (SELECT DISTINCT courseid, quizid FROM quiz_links),
a AS (SELECT quizid, count(*) AS answers FROM quiz_answers GROUP BY quizid),
mem AS (
  SELECT cq.courseid, count(DISTINCT qa.userid) AS members
  FROM cq JOIN quiz_answers qa ON cq.quizid = qa.quizid GROUP BY cq.courseid
)
SELECT cq.courseid, cq.quizid, a.answers, mem.members, a.answers::DOUBLE / mem.members AS ratio
FROM cq JOIN a ON cq.quizid = a.quizid JOIN mem ON cq.courseid = mem.courseid
ORDER BY ratio DESC, cq.courseid, cq.quizid LIMIT 1
"""

QUESTION_DIFFICULTY_SQL = """
WITH judged AS (
  SELECT question_kind, question_id, userid, correct,
         row_number() OVER (PARTITION BY question_kind, question_id, userid ORDER BY submitted_at, answer_id) AS nth
  FROM quiz_answers WHERE correct IS NOT NULL
),
u AS (SELECT question_kind, question_id, userid, min(nth) FILTER (WHERE correct = 1) AS solved_at FROM judged GROUP BY ALL)
SELECT question_kind, question_id, count(*) AS users, count(solved_at) AS solvers, count(solved_at) / count(*) AS solved_share,
       count(*) FILTER (WHERE solved_at = 1) / count(*) AS first_try_share, avg(solved_at) AS mean_attempts
FROM u GROUP BY question_kind, question_id
"""
