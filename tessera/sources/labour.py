"""Monthly local labour statistics and the area catalogue.

A series id carries its meaning by position (1-based): area code 4-18, state
FIPS 6-7 and measure 19-20 (03 unemployment rate, 04 unemployed, 05 employed,
06 labour force). Values arrive as text; ``-`` marks a value that is not
available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import parse_decimal

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("footnote_codes", T.StringType()),
    ]
)
AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_type_code", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_text", T.StringType()),
    ]
)

RATE = "03"
UNEMPLOYED = "04"
EMPLOYED = "05"
LABOUR_FORCE = "06"
COUNTY = "F"
MONTHS = [f"M{m:02d}" for m in range(1, 13)]


def read_series_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """A tab-separated series file with a header, bound to the explicit schema."""
    return (
        spark.read.schema(SERIES_SCHEMA)
        .option("header", "true")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def decode_series(df: DataFrame) -> DataFrame:
    """Adds area_code, state_fips, measure and the numeric value (null if unusable)."""
    return df.withColumns(
        {
            "area_code": F.substring("series_id", 4, 15),
            "state_fips": F.substring("series_id", 6, 2),
            "measure": F.substring("series_id", 19, 2),
            "value_num": parse_decimal("value"),
        }
    )


def usable_rows(series: DataFrame, monthly_only: bool = True) -> DataFrame:
    """Exact repeats once, numeric values only, and (by default) months M01-M12."""
    df = series
    if monthly_only:
        df = df.filter(F.col("period").isin(MONTHS))
    df = df.dropDuplicates(["series_id", "year", "period", "value", "footnote_codes"])
    return decode_series(df).filter(F.col("value_num").isNotNull())


def county_codes(areas: DataFrame, state_fips: str | None = None) -> DataFrame:
    """Area codes of counties (type F), optionally of one state."""
    df = areas.filter(F.col("area_type_code") == COUNTY)
    if state_fips is not None:
        df = df.filter(F.substring("area_code", 3, 2) == state_fips)
    return df.select("area_code").distinct()


def typed_series(series: DataFrame) -> DataFrame:
    """The typed series table: one row per (series_id, year, period).

    Rows whose trimmed value is not a number, and keys that carry two different
    numeric values, are left out (see ``rejected_series``).
    """
    accepted = decode_series(series.distinct()).filter(F.col("value_num").isNotNull())
    key = ["series_id", "year", "period"]
    per_key = accepted.groupBy(*key).agg(
        F.min("value_num").alias("lo"),
        F.max("value_num").alias("hi"),
        F.min("footnote_codes").alias("footnote_codes"),
    )
    return per_key.filter(F.col("lo") == F.col("hi")).select(
        "series_id",
        F.substring("series_id", 4, 15).alias("area_code"),
        F.substring("series_id", 6, 2).alias("state_fips"),
        F.substring("series_id", 19, 2).alias("measure"),
        "year",
        "period",
        F.col("lo").alias("value"),
        "footnote_codes",
    )


def rejected_series(series: DataFrame) -> DataFrame:
    """Quarantine: non-numeric values and every row of a key with conflicting values."""
    rows = decode_series(series.distinct())
    key = ["series_id", "year", "period"]
    conflicts = (
        rows.filter(F.col("value_num").isNotNull())
        .groupBy(*key)
        .agg(F.count_distinct("value_num").alias("n"))
        .filter(F.col("n") > 1)
        .select(*key, F.lit(True).alias("conflict"))
    )
    tagged = rows.join(conflicts, key, "left")
    reason = F.when(F.col("value_num").isNull(), F.lit("not_a_number")).when(
        F.col("conflict"), F.lit("conflicting_values")
    )
    return tagged.select(*series.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())
