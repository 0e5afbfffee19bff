"""Daily weather readings: schema, validation, quarantine and latest-delivery dedupe.

A reading is identified by (station_id, obs_date, element, obs_time); the same
reading may be delivered again later with another value, and the latest
``loaded_at`` wins (then the larger value). Validation rejects impossible dates,
missing values and readings that failed a quality check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import is_yyyymmdd

RAW_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

READING_KEY = ["station_id", "obs_date", "element", "obs_time"]
MISSING_VALUE = -9999


def read_raw_observations(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Schema-checked read of raw deliveries (parquet, or headerless CSV)."""
    reader = spark.read.schema(RAW_SCHEMA)
    if fmt == "csv":
        return (
            reader.option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(paths)
        )
    return reader.format(fmt).load(paths)


def rejection_reason(df: DataFrame) -> Column:
    """Why a raw row is rejected, or null when it is valid."""
    return (
        F.when(~is_yyyymmdd(F.col("obs_date")), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value") == MISSING_VALUE, F.lit("missing_value"))
        .when(F.col("q_flag").isNotNull(), F.lit("failed_quality_check"))
    )


def _year_filter(years) -> Column | None:
    if years is None:
        return None
    ys = [str(int(y)) for y in ([years] if isinstance(years, int) else years)]
    cond = None
    for y in ys:
        c = F.col("obs_date").startswith(y)
        cond = c if cond is None else (cond | c)
    return cond


def valid_readings(
    raw: DataFrame,
    years: int | Iterable[int] | None = None,
    elements: Iterable[str] | None = None,
) -> DataFrame:
    """Valid rows with ``obs_date`` as a date.

    Year and element filters are written on the raw columns first (prefix and
    IN), so Parquet can skip row groups before any parsing.
    """
    df = raw
    if elements is not None:
        df = df.filter(F.col("element").isin(list(elements)))
    yf = _year_filter(years)
    if yf is not None:
        df = df.filter(yf)
    df = df.filter(
        is_yyyymmdd(F.col("obs_date"))
        & F.col("value").isNotNull()
        & (F.col("value") != MISSING_VALUE)
        & F.col("q_flag").isNull()
    )
    return df.withColumn("obs_date", F.to_date(F.col("obs_date"), "yyyyMMdd"))


def latest_readings(valid: DataFrame, key: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per reading key: latest ``loaded_at``, then larger value.

    A null obs_time is one key value (grouping treats nulls as equal). Reading
    keys are nearly all distinct (repeats are rare), so a map-side partial
    aggregation would sort every row only to shrink it a little; the rows are
    hash-partitioned by key first and sorted once after the shuffle. No key is
    hot: a busy station spreads over its days, elements and times. Only
    ``loaded_at``, ``value`` and the ``carry`` columns are kept, so reports that
    need just the value read no other column.
    """
    key = key or READING_KEY
    carried = ["loaded_at", "value", *carry]
    win = F.max(F.struct(*[F.col(c) for c in carried])).alias("w")
    spread = valid.repartition(*[F.col(k) for k in key])
    return spread.groupBy(*key).agg(win).select(*key, *[F.col("w")[c].alias(c) for c in carried])


def clean_observations(raw: DataFrame) -> DataFrame:
    """The clean readings table: valid, one row per reading key."""
    latest = latest_readings(valid_readings(raw), carry=("m_flag", "s_flag"))
    return latest.select(
        "station_id",
        "obs_date",
        "element",
        "obs_time",
        F.col("value").cast("int").alias("tenths"),
        "m_flag",
        "s_flag",
        "loaded_at",
    )


def rejected_observations(raw: DataFrame) -> DataFrame:
    """Quarantine: every rejected raw row with its reason."""
    return raw.withColumn("reason", rejection_reason(raw)).filter(F.col("reason").isNotNull())


def write_observations(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the clean table (partitioned by year) and the quarantine.

    Both writes overwrite their target, so a rerun after a stop yields the same
    tables. Rows are rebalanced on the year before writing, so AQE splits a
    large year over several tasks instead of one. Returns the two paths.
    """
    clean_path = f"{out_dir.rstrip('/')}/readings"
    reject_path = f"{out_dir.rstrip('/')}/rejected"
    clean = clean_observations(raw).withColumn("year", F.year("obs_date"))
    # rebalance, not repartition: a year's rows go to several well-sized tasks
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(clean_path)
    rejected_observations(raw).write.mode("overwrite").parquet(reject_path)
    return {"readings": clean_path, "rejected": reject_path}
