"""Daily weather files: comma-separated, with a title and a line of column names before the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.delimited import read_with_preamble, strict_number

#: The files' columns, in order, with their types.
DAILY_COLUMNS = {"day": "int", "doy": "int", "month": "int", "station_id": "string", "year": "int",
                 "precip": "double", "tave": "double", "tmax": "double", "tmin": "double"}


def read_daily_weather(spark: SparkSession, paths, skip: int = 2) -> DataFrame:
    """One typed row per record; the first ``skip`` lines of every file are left out, whatever they hold."""
    fields = {name: F.get("fields", F.lit(i)) for i, name in enumerate(DAILY_COLUMNS)}
    typed = {name: strict_number(fields[name]) if kind == "double" else fields[name].try_cast(kind) for name, kind in DAILY_COLUMNS.items()}
    order = ("station_id", "year", "month", "day", "doy", "precip", "tave", "tmax", "tmin")
    return read_with_preamble(spark, paths, skip).select(*[typed[name].alias(name) for name in order])
