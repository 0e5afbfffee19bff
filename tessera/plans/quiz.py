"""Course, quiz and answer reports.

``quiz_links`` holds one row per (course, quiz, question) link (a quiz without
questions has one row with null question fields); a quiz may belong to two
courses and a question may serve several quizzes. ``quiz_answers`` holds one
row per submitted answer. Every report is one plan ending in a top-1 or a
one-row aggregate; ties go to the smallest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio
from tessera.sources.tables import read_table

CODE_KINDS = ["function", "lambda", "expression"]


def _links(spark, data_dir):
    return read_table(spark, data_dir, "quiz_links")


def _answers(spark, data_dir):
    return read_table(spark, data_dir, "quiz_answers")


def _course_codes(links: DataFrame) -> DataFrame:
    return links.groupBy("courseid").agg(F.min("course_code").alias("course_code"))


def _top_course(counts: DataFrame, links: DataFrame, count_col: str) -> DataFrame:
    best = counts.orderBy(F.col(count_col).desc(), F.col("courseid").asc()).limit(1)
    return best.join(_course_codes(links), "courseid", "left").select("courseid", "course_code", count_col)


def course_with_most_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course linked to the most distinct quizzes, with its code and the count."""
    links = _links(spark, data_dir)
    counts = links.select("courseid", "quizid").distinct().groupBy("courseid").agg(F.count("*").alias("quizzes"))
    return _top_course(counts, links, "quizzes")


def _course_quiz(links: DataFrame) -> DataFrame:
    return links.select("courseid", "quizid").distinct()


def _question_links(links: DataFrame, kinds=None) -> DataFrame:
    q = links.filter(F.col("question_kind").isNotNull())
    if kinds is not None:
        q = q.filter(F.col("question_kind").isin(list(kinds)))
    return q.select("quizid", "question_kind", "question_id").distinct()


def course_with_most_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course credited with the most question links over all of its quizzes.

    Question links are counted per quiz first, so the join to courses carries
    one row per (course, quiz), not one per question.
    """
    links = _links(spark, data_dir)
    per_quiz = _question_links(links).groupBy("quizid").agg(F.count("*").alias("n"))
    counts = (
        _course_quiz(links)
        .join(per_quiz, "quizid")
        .groupBy("courseid")
        .agg(F.sum("n").alias("questions"))
    )
    return _top_course(counts, links, "questions")


def correct_rate(spark: SparkSession, data_dir: str, kind: str = "function") -> DataFrame:
    """Share of answers of one question kind that are correct (null-correct answers left out)."""
    a = _answers(spark, data_dir).filter((F.col("question_kind") == kind) & F.col("correct").isNotNull())
    one = a.agg(F.count("*").alias("answers"), F.count_if(F.col("correct") == 1).alias("correct"))
    return one.select(
        F.lit(kind).alias("kind"), "answers", "correct", safe_ratio("correct", "answers").alias("rate")
    )


def courses_using_kind(spark: SparkSession, data_dir: str, kind: str = "lambda") -> DataFrame:
    """Distinct courses having a quiz that holds a question of ``kind``."""
    links = _links(spark, data_dir)
    quizzes = links.filter(F.col("question_kind") == kind).select("quizid").distinct()
    courses = _course_quiz(links).join(quizzes, "quizid", "left_semi")
    return courses.agg(F.count_distinct("courseid").alias("courses")).select(F.lit(kind).alias("kind"), "courses")


def top_user_by_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most correct answers, with their total answers."""
    a = _answers(spark, data_dir)
    per = a.groupBy("userid").agg(
        F.count_if(F.col("correct") == 1).alias("correct"), F.count("*").alias("answers")
    )
    return per.orderBy(F.col("correct").desc(), F.col("userid").asc()).limit(1).select("userid", "correct", "answers")


def most_common_spec_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common specification type among function questions (each question once)."""
    links = _links(spark, data_dir).filter(
        (F.col("question_kind") == "function") & F.col("spec_type").isNotNull()
    )
    specs = links.select("question_id", "spec_type").distinct()
    counts = specs.groupBy("spec_type").agg(F.count("*").alias("questions"))
    return counts.orderBy(F.col("questions").desc(), F.col("spec_type").asc()).limit(1)


def share_of_quizzes_with_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quizzes, quizzes with a coding question, and their ratio."""
    links = _links(spark, data_dir)
    per_quiz = links.groupBy("quizid").agg(
        F.max(F.col("question_kind").isin(CODE_KINDS).cast("int")).alias("has_code")
    )
    one = per_quiz.agg(F.count("*").alias("quizzes"), F.count_if(F.col("has_code") == 1).alias("with_code"))
    return one.select("quizzes", "with_code", safe_ratio("with_code", "quizzes").alias("share"))


def choice_questions_per_quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the multiple-choice question bank divided by the number of quizzes."""
    links = _links(spark, data_dir)
    one = links.agg(
        F.count_distinct(F.when(F.col("question_kind") == "choice", F.col("question_id"))).alias("choice_questions"),
        F.count_distinct("quizid").alias("quizzes"),
    )
    return one.select("choice_questions", "quizzes", safe_ratio("choice_questions", "quizzes").alias("ratio"))


def code_questions_per_quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coding-question links divided by the number of quizzes."""
    links = _links(spark, data_dir)
    is_code = F.col("question_kind").isin(CODE_KINDS)
    link = F.when(is_code, F.struct("quizid", "question_kind", "question_id"))
    one = links.agg(F.count_distinct(link).alias("code_links"), F.count_distinct("quizid").alias("quizzes"))
    return one.select("code_links", "quizzes", safe_ratio("code_links", "quizzes").alias("ratio"))


def top_answers_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (course, quiz) with the most answers per member of the course.

    Answers and answering users are reduced per quiz and per (quiz, user) before
    any join, so the answer table (the large one, skewed by user activity) is
    never joined row by row to the course links.
    """
    links = _links(spark, data_dir)
    cq = _course_quiz(links)
    answers = _answers(spark, data_dir)
    per_quiz = answers.groupBy("quizid").agg(F.count("*").alias("answers"))
    quiz_users = answers.select("quizid", "userid").distinct()
    members = cq.join(quiz_users, "quizid").select("courseid", "userid").distinct().groupBy("courseid").agg(
        F.count("*").alias("members")
    )
    ratio = cq.join(per_quiz, "quizid").join(members, "courseid").withColumn(
        "ratio", safe_ratio("answers", "members")
    )
    return ratio.orderBy(F.col("ratio").desc(), F.col("courseid"), F.col("quizid")).limit(1).select(
        "courseid", "quizid", "answers", "members", "ratio"
    )


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: users who try it, users who solve it, and after how many answers.

    Every user counts once, however often they answer; answers that were never judged
    are left out.
    """
    question = ["question_kind", "question_id"]
    tries = Window.partitionBy(*question, "userid").orderBy("submitted_at", "answer_id")
    judged = _answers(spark, data_dir).filter(F.col("correct").isNotNull()).withColumn("nth", F.row_number().over(tries))
    per_user = judged.groupBy(*question, "userid").agg(F.min(F.when(F.col("correct") == 1, F.col("nth"))).alias("solved_at"))
    return per_user.groupBy(*question).agg(F.count("*").alias("users"), F.count("solved_at").alias("solvers"),
                                           F.count_if(F.col("solved_at") == 1).alias("at_once"), F.avg("solved_at").alias("mean_attempts")).select(
        *question, "users", "solvers", safe_ratio("solvers", "users").alias("solved_share"),
        safe_ratio("at_once", "users").alias("first_try_share"), "mean_attempts")
