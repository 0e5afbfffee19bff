"""Weather reports over daily readings and the station catalogue.

Common rules: a valid reading has an eight-digit real date, a value that is
neither null nor the -9999 sentinel, and no failed quality flag. Values are in
tenths (degrees C or mm) and are divided by 10 in results. Where a report counts
readings, re-deliveries of one reading collapse to the latest ``loaded_at``
(then the larger value); where it takes a daily maximum or minimum, every valid
delivery takes part.

Scale notes: year and element filters are written on raw columns so Parquet
skips row groups; daily and per-station figures are partial aggregations (a
station that reports many times a day collapses map-side); the catalogue side
of joins is broadcast only when Spark's size estimate allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_list, pearson
from tessera.operators.relational import top_k
from tessera.operators.stats import histogram
from tessera.sources.observations import (
    clean_observations,
    latest_readings,
    rejected_observations,
    valid_readings,
)
from tessera.sources.stations import parse_station_lines, rejected_station_lines, station_catalogue
from tessera.sources.tables import read_table, write_with_quarantine

DEFAULT_SERIES_STATIONS = ("USW000A0001",)
BAND_EDGES = (35.0, 42.0)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _catalogue(spark: SparkSession, data_dir: str, require_longitude: bool = False) -> DataFrame:
    return station_catalogue(read_table(spark, data_dir, "station_lines"), require_longitude)


def _band(lat, edges: Sequence[float] = BAND_EDGES):
    lo, hi = edges
    return F.when(lat < lo, F.lit("low")).when(lat < hi, F.lit("middle")).when(lat.isNotNull(), F.lit("high"))


def _daily(valid: DataFrame, exprs: dict) -> DataFrame:
    """Per station-day figures (e.g. {'high': max of TMAX}) in one aggregation."""
    return valid.groupBy("station_id", "obs_date").agg(*[e.alias(n) for n, e in exprs.items()])


def _max_of(element: str):
    return F.max(F.when(F.col("element") == element, F.col("value")))


def _min_of(element: str):
    return F.min(F.when(F.col("element") == element, F.col("value")))


# ---------------------------------------------------------------- ingest


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings table: valid rows, one per reading key, latest delivery wins.

    Writing it (partitioned by year, with a quarantine of rejected rows) is
    ``tessera.sources.observations.write_observations``.
    """
    return clean_observations(_obs(spark, data_dir))


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings rejected by validation, each with the first failing reason."""
    return rejected_observations(_obs(spark, data_dir))


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue lines whose latitude or longitude is not a number."""
    return rejected_station_lines(read_table(spark, data_dir, "station_lines"))


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station table: one row per id from lines with numeric coordinates."""
    return station_catalogue(read_table(spark, data_dir, "station_lines"), require_longitude=True)


# ---------------------------------------------------------------- catalogue


def station_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct catalogue stations per (non-blank) state."""
    cat = _catalogue(spark, data_dir)
    return (
        cat.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count_distinct("station_id").alias("stations"))
    )


def search_station_names(spark: SparkSession, data_dir: str, text: str = "lake") -> DataFrame:
    """Stations whose name contains ``text``, ignoring case (the text is taken literally)."""
    cat = _catalogue(spark, data_dir)
    hit = F.lower(F.col("name")).contains(F.lower(F.lit(text)))
    return cat.filter(hit).select("station_id", "state", "name")


def _reporting_ids(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    # distinct first: partial aggregation shrinks the readings to one row per station
    return valid_readings(_obs(spark, data_dir), years=year).select("station_id").distinct()


def reporting_stations_by_state(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Per state: catalogue stations and how many of them reported a valid reading in ``year``."""
    cat = _catalogue(spark, data_dir).filter(F.col("state").isNotNull())
    rep = _reporting_ids(spark, data_dir, year).withColumn("reported", F.lit(1))
    return (
        cat.join(rep, "station_id", "left")
        .groupBy("state")
        .agg(F.count("*").alias("stations"), F.count("reported").alias("reporting"))
    )


def non_reporting_stations(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Catalogue stations without any valid reading in ``year`` (an anti-join)."""
    cat = _catalogue(spark, data_dir)
    rep = _reporting_ids(spark, data_dir, year)
    return cat.join(rep, "station_id", "left_anti").select("station_id", "state")


# ---------------------------------------------------------------- daily figures


def pair_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's highest TMAX and lowest TMIN side by side (degrees C)."""
    v = valid_readings(_obs(spark, data_dir), elements=["TMAX", "TMIN"])
    d = _daily(v, {"hi": _max_of("TMAX"), "lo": _min_of("TMIN")})
    return d.filter(F.col("hi").isNotNull() & F.col("lo").isNotNull()).select(
        "station_id", "obs_date", (F.col("hi") / 10.0).alias("tmax_c"), (F.col("lo") / 10.0).alias("tmin_c")
    )


def station_day_series(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[str] = DEFAULT_SERIES_STATIONS,
    element: str = "TMAX",
    year: int = 2017,
) -> DataFrame:
    """Daily series of one element for chosen stations, with true calendar parts."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=[element]).filter(
        F.col("station_id").isin(as_list(station_ids))
    )
    d = _daily(v, {"v": F.max("value")})
    return d.select(
        "station_id",
        "obs_date",
        F.month("obs_date").alias("month"),
        F.dayofmonth("obs_date").alias("day"),
        F.dayofyear("obs_date").alias("day_of_year"),
        (F.col("v") / 10.0).alias("value_c"),
    )


def station_mean_high_map(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Mean high per catalogued station with its coordinates, for a map."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX"])
    latest = latest_readings(v)
    per = latest.groupBy("station_id").agg(
        F.avg(F.col("value") / 10.0).alias("mean_tmax_c"), F.count("*").alias("readings")
    )
    cat = _catalogue(spark, data_dir, require_longitude=True)
    return per.join(cat, "station_id").select("station_id", "latitude", "longitude", "mean_tmax_c", "readings")


def extreme_observation(
    spark: SparkSession,
    data_dir: str,
    element: str = "TMAX",
    state: str | None = None,
    year: int = 2017,
) -> DataFrame:
    """The record reading of an element (optionally within one state) with its station name.

    The top reading is found first (a per-partition top-1, no full sort); only
    that row is joined to the catalogue for the name. With a state, the readings
    are first restricted to that state's catalogue stations by a semi-join.
    """
    v = valid_readings(_obs(spark, data_dir), years=year, elements=[element])
    cat = _catalogue(spark, data_dir).select("station_id", "name", "state")
    if state is not None:
        v = v.join(cat.filter(F.col("state") == state).select("station_id"), "station_id", "left_semi")
    best = v.orderBy(
        F.col("value").desc(), F.col("station_id").asc(), F.col("obs_date").asc(), F.col("obs_time").asc_nulls_last()
    ).limit(1)
    named = best.join(cat.select("station_id", "name"), "station_id", "left")
    return named.select("station_id", "name", "obs_date", (F.col("value") / 10.0).alias("value"))


def largest_daily_range(spark: SparkSession, data_dir: str, k: int = 10, year: int = 2017) -> DataFrame:
    """The k station-days with the largest high minus low, with station names."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX", "TMIN"])
    d = _daily(v, {"hi": _max_of("TMAX"), "lo": _min_of("TMIN")}).filter(
        F.col("hi").isNotNull() & F.col("lo").isNotNull()
    )
    d = d.select("station_id", "obs_date", ((F.col("hi") - F.col("lo")) / 10.0).alias("range_c"))
    top = top_k(d, [F.col("range_c").desc(), F.col("station_id"), F.col("obs_date")], k)
    names = _catalogue(spark, data_dir).select("station_id", "name")
    return top.join(names, "station_id", "left").select("rank", "station_id", "name", "obs_date", "range_c")


def largest_overall_range(spark: SparkSession, data_dir: str, k: int = 10, year: int = 2017) -> DataFrame:
    """The k stations with the largest gap between any high and any low in ``year``.

    Max minus min per station, never a pairing of every high with every low.
    """
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX", "TMIN"])
    per = v.groupBy("station_id").agg(_max_of("TMAX").alias("hi"), _min_of("TMIN").alias("lo"))
    per = per.filter(F.col("hi").isNotNull() & F.col("lo").isNotNull()).select(
        "station_id", ((F.col("hi") - F.col("lo")) / 10.0).alias("range_c")
    )
    top = top_k(per, [F.col("range_c").desc(), F.col("station_id")], k)
    names = _catalogue(spark, data_dir).select("station_id", "name")
    return top.join(names, "station_id", "left").select("rank", "station_id", "name", "range_c")


# ---------------------------------------------------------------- dispersion


def stddev_by_element(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Population standard deviation of highs and of lows (one row per element)."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX", "TMIN"])
    latest = latest_readings(v)
    return latest.groupBy("element").agg(
        F.count("*").alias("readings"), F.stddev_pop(F.col("value") / 10.0).alias("stddev_c")
    )


def _banded_catalogue(spark: SparkSession, data_dir: str, edges: Sequence[float]) -> DataFrame:
    return _catalogue(spark, data_dir).select("station_id", _band(F.col("latitude"), edges).alias("band"))


def stddev_by_latitude_band(
    spark: SparkSession, data_dir: str, year: int = 2017, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Population standard deviation of highs per half-open latitude band."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX"])
    latest = latest_readings(v)
    banded = latest.join(_banded_catalogue(spark, data_dir, edges), "station_id")
    return banded.groupBy("band").agg(
        F.count("*").alias("readings"), F.stddev_pop(F.col("value") / 10.0).alias("stddev_c")
    )


def midpoint_stddev_by_band(
    spark: SparkSession, data_dir: str, year: int = 2017, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Population standard deviation of the daily (high + low) / 2 per latitude band."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX", "TMIN"])
    d = _daily(v, {"hi": _max_of("TMAX"), "lo": _min_of("TMIN")}).filter(
        F.col("hi").isNotNull() & F.col("lo").isNotNull()
    )
    banded = d.join(_banded_catalogue(spark, data_dir, edges), "station_id")
    mid = (F.col("hi") + F.col("lo")) / 20.0
    return banded.groupBy("band").agg(F.count("*").alias("station_days"), F.stddev_pop(mid).alias("stddev_c"))


def temperature_histogram(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    lo: float = -30.0,
    hi: float = 100.0,
    step: float = 2.0,
    edges: Sequence[float] = BAND_EDGES,
) -> DataFrame:
    """Equal-width histogram of highs per latitude band, every bin present."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX"])
    latest = latest_readings(v)
    bands = _banded_catalogue(spark, data_dir, edges)
    banded = latest.join(bands, "station_id")
    h = histogram(banded, F.col("value") / 10.0, lo, hi, step, bands.select("band"), ["band"])
    return h.select(
        "band",
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(step)).cast("double").alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(step)).cast("double").alias("bin_high"),
        "count",
    )


# ---------------------------------------------------------------- long-run trends


def _temperature_readings(spark: SparkSession, data_dir: str, years: Iterable[int] | None) -> DataFrame:
    v = valid_readings(_obs(spark, data_dir), years=years, elements=["TMAX", "TMIN"])
    return latest_readings(v).withColumn("year", F.year("obs_date"))


def yearly_mean_temperature(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """Pooled mean of highs and lows per year (all years present by default)."""
    t = _temperature_readings(spark, data_dir, years)
    return t.groupBy("year").agg(F.count("*").alias("readings"), F.avg(F.col("value") / 10.0).alias("mean_c"))


DEFAULT_PANEL_YEARS = (1900, 1930, 1960, 1990, 2016)


def _present_in_all(df: DataFrame, key: str, period: str, periods: Sequence[int]) -> DataFrame:
    periods = as_list(periods)
    n = len(set(periods))
    return (
        df.filter(F.col(period).isin(as_list(periods)))
        .select(key, period)
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("_n"))
        .filter(F.col("_n") == n)
        .select(key)
    )


def constant_panel_yearly_mean(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_PANEL_YEARS
) -> DataFrame:
    """Yearly pooled mean over only the stations with a temperature reading in every chosen year."""
    # repeats do not change where a station reports, so the panel needs no deduplication
    valid = valid_readings(_obs(spark, data_dir), years=years, elements=["TMAX", "TMIN"])
    panel = _present_in_all(valid.withColumn("year", F.year("obs_date")), "station_id", "year", years)
    kept = _temperature_readings(spark, data_dir, years).join(panel, "station_id", "left_semi")
    per_station = kept.groupBy("year", "station_id").agg(F.count("*").alias("n"), F.sum("value").alias("tenths"))
    # every station of the panel reports in every year, so each year counts the whole panel
    return per_station.groupBy("year").agg(
        F.count("*").alias("panel_stations"), F.sum("n").alias("readings"), (F.sum("tenths") / F.sum("n") / 10.0).alias("mean_c"))


def stations_in_all_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (1987, 2017)
) -> DataFrame:
    """Stations with a valid temperature reading in every listed year, with their reading count."""
    v = valid_readings(_obs(spark, data_dir), years=years, elements=["TMAX", "TMIN"]).withColumn(
        "year", F.year("obs_date")
    )
    years = as_list(years)
    n = len(set(years))
    per = v.groupBy("station_id").agg(
        F.count("*").alias("readings"), F.count_distinct("year").alias("_years")
    )
    return per.filter(F.col("_years") == n).select("station_id", "readings")


# ---------------------------------------------------------------- one state


def _state_stations(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    return _catalogue(spark, data_dir).filter(F.col("state") == state).select("station_id")


def high_rain_correlation(spark: SparkSession, data_dir: str, state: str = "TX", year: int = 2017) -> DataFrame:
    """Pearson r of daily high and daily rainfall over one state's station-days having both."""
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX", "PRCP"])
    v = v.join(_state_stations(spark, data_dir, state), "station_id", "left_semi")
    d = _daily(v, {"hi": _max_of("TMAX"), "rain": _max_of("PRCP")}).filter(
        F.col("hi").isNotNull() & F.col("rain").isNotNull()
    )
    return d.agg(F.count("*").alias("pairs"), pearson("hi", "rain").alias("r"))


def largest_daily_increase(spark: SparkSession, data_dir: str, state: str = "TX", year: int = 2017) -> DataFrame:
    """Per station of a state: the largest rise of the daily high between consecutive reported days.

    The window runs over daily highs (one row per station-day), so a station's
    partition is bounded by the days in the year, however many readings it sends.
    """
    v = valid_readings(_obs(spark, data_dir), years=year, elements=["TMAX"])
    v = v.join(_state_stations(spark, data_dir, state), "station_id", "left_semi")
    d = _daily(v, {"hi": F.max("value")})
    w = Window.partitionBy("station_id").orderBy("obs_date")
    rises = d.withColumn("rise", F.col("hi") - F.lag("hi").over(w))
    per = rises.groupBy("station_id").agg(F.count("*").alias("days"), F.max("rise").alias("best"))
    return per.filter(F.col("days") >= 2).select(
        "station_id", "days", (F.greatest(F.col("best"), F.lit(0)) / 10.0).alias("increase_c")
    )


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: mean high, mean rain, upper median high, mean high on wet days."""
    v = valid_readings(_obs(spark, data_dir), elements=["TMAX", "PRCP"])
    d = _daily(v, {"hi": _max_of("TMAX"), "rain": _max_of("PRCP")})
    d = d.select(
        "station_id",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        (F.col("hi") / 10.0).alias("hi"),
        (F.col("rain") / 10.0).alias("rain"),
    )
    wet = F.when(F.col("hi").isNotNull() & (F.col("rain") >= 1.0), F.col("hi"))
    # upper median: element floor(n/2) of the ascending sort = lower median of the descending sort
    return d.groupBy("station_id", "year", "month").agg(
        F.avg("hi").alias("mean_high_c"),
        F.avg("rain").alias("mean_rain_mm"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hi DESC)").alias("median_high_c"),
        F.avg(wet).alias("wet_mean_high_c"),
    )


def write_stations(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed station table and the quarantine of unparsable lines."""
    return write_with_quarantine(ingest_stations(spark, data_dir), station_quarantine(spark, data_dir), out_dir, "stations")


def station_element_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year and element, the number of days with a valid reading.

    The days of a year are marked as bits in six numbers, so a task holds one short row
    per station, year and element instead of one per day.
    """
    days = valid_readings(_obs(spark, data_dir)).select(
        "station_id", F.year("obs_date").alias("year"), "element", (F.dayofyear("obs_date") - 1).alias("day"))
    bit = F.expr("shiftleft(1L, day % 61)")
    marked = [F.bit_or(F.when(F.floor(F.col("day") / 61) == i, bit).otherwise(F.lit(0))) for i in range(6)]
    # by key first: sparse stations have few days in a year, and a table of them before the shuffle would hold nearly every row
    spread = days.repartition("station_id", "year", "element")
    return spread.groupBy("station_id", "year", "element").agg(reduce(add, map(F.bit_count, marked)).cast("bigint").alias("days"))


def country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the highest temperature and the wettest day on record, with date and station.

    Ties go to the smallest station id, then the earliest date. Stations outside the
    catalogue count too; their name is null.
    """
    valid = valid_readings(_obs(spark, data_dir), elements=["TMAX", "PRCP"])
    first = F.min(F.struct((-F.col("value").cast("long")).alias("v"), "station_id", "obs_date")).alias("r")
    records = valid.groupBy(F.substring("station_id", 1, 2).alias("country"), "element").agg(first).select("country", "element", "r.*")
    return records.join(_catalogue(spark, data_dir).select("station_id", "name"), "station_id", "left").select(
        "country", "element", "station_id", "name", "obs_date", (-F.col("v") / 10.0).alias("value"))


def named_station_report(spark: SparkSession, data_dir: str, text: str = "lake", year: int = 2017) -> DataFrame:
    """One row on the stations whose name contains ``text``.

    How many exist and report in the year, the largest rise of the daily high between
    reported days, and the correlation of daily high and rainfall.
    """
    lines = parse_station_lines(read_table(spark, data_dir, "station_lines"), distinct=False)
    stations = lines.filter(F.col("latitude").isNotNull() & F.lower("name").contains(text.lower())).select("station_id").distinct()

    def largest(element: str):
        return F.max(F.when(F.col("element") == element, F.col("value").cast("long")))

    days = (valid_readings(_obs(spark, data_dir), years=year).join(stations, "station_id", "left_semi")
            .groupBy("station_id", "obs_date").agg(largest("TMAX").alias("high"), largest("PRCP").alias("rain")))
    by_day = Window.partitionBy("station_id").orderBy("obs_date")
    before = F.last("high", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    rows = stations.join(days, "station_id", "left").select(
        "high", "rain", "obs_date", (F.row_number().over(by_day) == 1).alias("first"), (F.col("high") - before).alias("rise"))
    return rows.agg(
        F.count_if("first").alias("stations"),
        F.count_if(F.col("first") & F.col("obs_date").isNotNull()).alias("reporting"),
        F.when(F.max("rise").isNotNull(), F.greatest(F.max("rise"), F.lit(0)) / 10.0).alias("increase_c"),
        F.count_if(F.col("high").isNotNull() & F.col("rain").isNotNull()).alias("pairs"),
        pearson("high", "rain").alias("r"),
    )


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the trend of its temperature in degrees per decade, from years of anomalies.

    A reading's anomaly is its distance from the station's own mean of that element and
    calendar month, so neither the seasons nor gaps in the record bend the line. Readings
    are summed by month first; all later steps share one partitioning by station.
    """
    readings = _temperature_readings(spark, data_dir, None).withColumn("month", F.month("obs_date"))
    monthly = readings.groupBy("station_id", "element", "year", "month").agg(F.count("*").alias("n"), F.sum("value").alias("tenths")).repartition("station_id")
    season = Window.partitionBy("station_id", "element", "month")
    above = F.col("tenths") - F.col("n") * F.sum("tenths").over(season) / F.sum("n").over(season)
    yearly = monthly.withColumn("above", above).groupBy("station_id", "year").agg((F.sum("above") / F.sum("n") / 10).alias("anomaly"))
    trends = yearly.groupBy("station_id").agg(
        F.count("*").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (10 * F.regr_slope("anomaly", F.col("year").cast("double"))).alias("trend"))
    flat = F.abs("trend") < 1e-9
    return trends.filter("years >= 2").select("station_id", "years", "first_year", "last_year", F.when(flat, 0.0).otherwise(F.col("trend")).alias("trend_c"))
