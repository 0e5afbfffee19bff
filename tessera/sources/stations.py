"""The fixed-width station catalogue.

Layout (1-based): id 1-11, latitude 13-20, longitude 22-30, elevation 32-37,
state 39-40, name 42-71. Short lines are allowed: missing positions are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import fixed_field, parse_decimal

# Field layout of the catalogue: (name, 1-based start, length).
STATION_LAYOUT = [
    ("station_id", 1, 11),
    ("latitude", 13, 8),
    ("longitude", 22, 9),
    ("elevation", 32, 6),
    ("state", 39, 2),
    ("name", 42, 30),
]
UNKNOWN_ELEVATION = -999.9


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads a catalogue text file into one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_station_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines split into typed fields (nulls where unparsable); repeated lines once unless ``distinct`` is off."""
    f = {name: fixed_field("line", start, length) for name, start, length in STATION_LAYOUT}
    elev = parse_decimal(f["elevation"])
    source = lines.select("line").distinct() if distinct else lines.select("line")
    return source.select(
        "line",
        f["station_id"].alias("station_id"),
        parse_decimal(f["latitude"]).alias("latitude"),
        parse_decimal(f["longitude"]).alias("longitude"),
        F.when(elev != F.lit(UNKNOWN_ELEVATION), elev).alias("elevation"),
        F.when(f["state"] != "", f["state"]).alias("state"),
        f["name"].alias("name"),
    )


def station_catalogue(lines: DataFrame, require_longitude: bool = False) -> DataFrame:
    """One row per station id from lines with numeric coordinates.

    Lines with a non-numeric latitude (and, when asked, longitude) are left out;
    of several accepted lines for one id, the smallest line wins.
    """
    # the smallest line per id ignores repeated lines anyway: one aggregation, no separate distinct
    parsed = parse_station_lines(lines, distinct=False).filter(F.col("latitude").isNotNull())
    if require_longitude:
        parsed = parsed.filter(F.col("longitude").isNotNull())
    cols = ["station_id", "latitude", "longitude", "elevation", "state", "name"]
    best = F.min(F.struct(F.col("line"), *[F.col(c) for c in cols[1:]])).alias("b")
    return parsed.groupBy("station_id").agg(best).select(
        "station_id", *[F.col("b")[c].alias(c) for c in cols[1:]]
    )


def rejected_station_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines whose latitude or longitude is not a number."""
    parsed = parse_station_lines(lines)
    reason = (
        F.when(F.col("latitude").isNull(), F.lit("bad_latitude"))
        .when(F.col("longitude").isNull(), F.lit("bad_longitude"))
    )
    return parsed.select("line", reason.alias("reason")).filter(F.col("reason").isNotNull())
