"""Block-structured rating files.

A line ``N:`` opens item N; the ``user,rating[,yyyy-MM-dd]`` lines after it
belong to it until the next header. Lines carry their file name and 1-based
line number, but a DataFrame has no order, so the header is carried forward in
two levels: within fixed-size chunks of line numbers (a window per chunk, so no
task ever holds a whole file), and across chunks through a small table of each
chunk's last header. The result does not depend on how files were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER_PATTERN = r"^[0-9]+:$"
RATING_PATTERN = r"^([0-9]+)\s*,\s*([0-9]+)\s*(,([^,]*))?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_rating_files(spark: SparkSession, paths) -> DataFrame:
    """Reads text files into (file_name, line_no, line) with 1-based line numbers per file.

    A split reads its part of a file in order, so line ids
    (``monotonically_increasing_id``) are consecutive within a (file, split).
    Each line's number is its offset in the split plus the lines of the file's
    earlier splits, taken from a small per-split table; no task ever holds a
    whole file.
    """
    df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = df.groupBy("file_path", "block").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = df.join(splits, ["file_path", "block"])
    line_no = (F.col("before") + F.col("pos") - F.col("first") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def assign_items(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Adds ``header_item`` (on header lines) and ``item_id`` (the nearest header above)."""
    t = F.trim(F.col("line"))
    header = F.expr("try_cast(substring_index(trim(line), ':', 1) AS bigint)")
    df = lines.select(
        "file_name",
        "line_no",
        "line",
        F.when(t.rlike(HEADER_PATTERN), header).alias("header_item"),
        F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).alias("chunk"),
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn("item_in_chunk", F.last("header_item", ignorenulls=True).over(in_chunk))
    last_header = F.max(F.when(F.col("header_item").isNotNull(), F.struct("line_no", "header_item")))
    chunks = df.groupBy("file_name", "chunk").agg(last_header["header_item"].alias("last_item"))
    before = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        "file_name", "chunk", F.last("last_item", ignorenulls=True).over(before).alias("carry_item")
    )
    joined = df.join(carry, ["file_name", "chunk"], "left")
    return joined.select(
        "file_name",
        "line_no",
        "line",
        "header_item",
        F.coalesce("item_in_chunk", "carry_item").alias("item_id"),
    )


def _parsed(lines: DataFrame, chunk_lines: int) -> DataFrame:
    df = assign_items(lines, chunk_lines)
    t = F.trim(F.col("line"))
    m = t.rlike(RATING_PATTERN)
    rating = F.regexp_extract(t, RATING_PATTERN, 2)
    date_txt = F.trim(F.regexp_extract(t, RATING_PATTERN, 4))
    user_id = F.when(m, F.regexp_extract(t, RATING_PATTERN, 1).try_cast("bigint"))
    rating_v = F.when(m, rating.try_cast("int"))
    ok_date = date_txt.rlike(DATE_PATTERN)
    rated_on = F.when(m & ok_date, F.try_to_date(date_txt, "yyyy-MM-dd"))
    is_rating = m & user_id.isNotNull() & rating_v.between(1, 5)
    reason = (
        F.when(F.col("header_item").isNotNull(), F.lit(None))
        .when(F.col("item_id").isNull(), F.lit("before_first_header"))
        .when(~is_rating, F.lit("malformed_line"))
    )
    return df.select(
        "file_name",
        "line_no",
        "line",
        "header_item",
        "item_id",
        user_id.alias("user_id"),
        rating_v.alias("rating"),
        rated_on.alias("rated_on"),
        reason.alias("reason"),
    )


def parse_ratings(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """One row per accepted rating line: file, line, item, user, rating and date."""
    p = _parsed(lines, chunk_lines)
    return p.filter(F.col("header_item").isNull() & F.col("reason").isNull()).select(
        "file_name", "line_no", "item_id", "user_id", "rating", "rated_on"
    )


def rejected_rating_lines(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Quarantine: malformed lines and lines before any header, with file and line number."""
    p = _parsed(lines, chunk_lines)
    return p.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
