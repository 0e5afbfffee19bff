"""Reports on quarterly county wages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import top_k, unique_key_join
from tessera.sources.labour import usable_rows
from tessera.sources.tables import read_table, write_with_quarantine
from tessera.sources.wages import FIGURES, KEY, figure, rejected_wages, wage_table


def ingest_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed wages table."""
    return wage_table(read_table(spark, data_dir, "quarterly_wages"))


def wages_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage rows that the load rejects, with the reason."""
    return rejected_wages(read_table(spark, data_dir, "quarterly_wages"))


def write_wages(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the wages table and its quarantine; returns their paths."""
    return write_with_quarantine(ingest_wages(spark, data_dir), wages_quarantine(spark, data_dir), out_dir, "wages")


def top_industries_by_wages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k six-digit industries with the largest wages over all areas, ownerships and quarters."""
    wages = read_table(spark, data_dir, "quarterly_wages")
    detailed = wages.filter(F.col("industry_code").rlike(r"\A0*[1-9][0-9]{5,}\z")).dropDuplicates(KEY)
    totals = detailed.groupBy("industry_code").agg(F.sum(figure("total_qtrly_wages")).alias("total_wages"))
    return top_k(totals.filter("total_wages is not null"), [F.desc("total_wages"), F.asc("industry_code")], k)


def county_wage_features(spark: SparkSession, data_dir: str, year: int = 2015, own_code: str = "2",
                         industry_code: str = "10", qtr: str = "1") -> DataFrame:
    """Labour force, unemployment rate and wage figures of the counties that have all of them.

    Counties meet their election result by name, and the result's area number leads
    to the wages. A county with several partners in either match is left out.
    """
    areas = read_table(spark, data_dir, "areas").filter("area_type_code = 'F'").select("area_code", "area_text").distinct()
    results = read_table(spark, data_dir, "election_results").dropDuplicates(["id"]).select(
        "id", F.concat("county_name", F.lit(", "), "state_abbr").alias("title"), "combined_fips")
    wages = read_table(spark, data_dir, "quarterly_wages").filter(
        (F.col("own_code") == own_code) & (F.col("industry_code") == industry_code) & (F.col("qtr") == qtr)).dropDuplicates(KEY)
    named = unique_key_join(areas, F.col("area_text"), results, F.col("title")).select("area_code", "id")
    paid = unique_key_join(results.select("id", "combined_fips"), F.col("combined_fips"),
                           wages, F.expr("try_cast(area_fips as bigint)")).select("id", *[figure(f).alias(f) for f in FIGURES])

    def mean_of(measure: str):
        return F.avg(F.when(F.col("measure") == measure, F.col("value_num")))

    series = read_table(spark, data_dir, "labour_series").filter(
        (F.col("year") == year) & F.substring("series_id", 19, 2).isin("03", "06"))
    labour = usable_rows(series).groupBy("area_code").agg(mean_of("06").alias("labor"), mean_of("03").alias("unemploy"))
    return labour.join(named, "area_code").join(paid, "id").select("area_code", "labor", "unemploy", *FIGURES).dropna()
