"""Loading the stored input tables and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Writes ``df`` as Parquet, replacing what was there, so a rerun after a failure gives the same table.

    With ``partition_by``, the rows are rebalanced on those columns first: AQE
    groups rows of one partition value together but splits a large value into
    several tasks of the advisory size (and merges small ones), so each folder
    gets a few well-sized files and no single task writes a whole year or genre.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def write_with_quarantine(accepted: DataFrame, rejected: DataFrame, out_dir: str, name: str,
                          partition_by: Sequence[str] | None = None) -> dict[str, str]:
    """Writes a table and its quarantine side by side under ``out_dir``."""
    base = out_dir.rstrip("/")
    return {
        name: write_table(accepted, f"{base}/{name}", partition_by),
        "rejected": write_table(rejected, f"{base}/rejected"),
    }
