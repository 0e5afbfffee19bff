"""Quarterly county wages by industry: typed rows and the rows that can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGES = ["qtrly_estabs", "total_qtrly_wages", "taxable_qtrly_wages", "qtrly_contributions", "avg_wkly_wage"]
FIGURES = ["total_qtrly_wages", "taxable_qtrly_wages", *[f"oty_{c}_{kind}" for c in CHANGES for kind in ("chg", "pct_chg")]]
KEY = ["area_fips", "own_code", "industry_code", "qtr"]


def figure(name: str) -> Column:
    """A figure as a double: optional minus, digits, optionally a point with digits; else null."""
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"\A-?[0-9]+([.][0-9]+)?\z"), text.cast("double"))


def _reason() -> Column:
    quarter = F.coalesce(F.col("qtr").isin("1", "2", "3", "4"), F.lit(False))
    return F.when(figure("total_qtrly_wages").isNull(), "no_total_wages").when(~quarter, "bad_quarter")


def wage_table(wages: DataFrame) -> DataFrame:
    """One typed row per area, ownership, industry and quarter; codes stay text."""
    usable = wages.filter(_reason().isNull()).dropDuplicates(KEY)
    return usable.select(*KEY[:3], F.col("qtr").cast("int").alias("qtr"), *[figure(f).alias(f) for f in FIGURES])


def rejected_wages(wages: DataFrame) -> DataFrame:
    """Quarantine: rows without total wages or with an impossible quarter, and why."""
    return wages.withColumn("reason", _reason()).filter("reason is not null").distinct()
