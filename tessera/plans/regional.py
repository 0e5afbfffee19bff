"""Regional reports: local labour statistics, county election results and postal places.

Shared rules: labour rows are used once per exact repeat, with a trimmed value
that is a plain decimal number; monthly reports use periods M01-M12 (M13, the
annual average, is left out). A county is an area of type F; an election result
belongs to a county when the area title equals ``county_name + ', ' + state_abbr``
and that match is one-to-one. Election rows repeated with one id are copies.

Counties, areas and postal codes are bounded by geography; the labour rows grow
with time. Joins therefore put the labour side through partial aggregation
first and join the small per-county results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_list, pearson, safe_ratio, strip_suffixes
from tessera.operators.models import best_kmeans, squared_distance_to_centre
from tessera.operators.relational import containment_join, top_k, unique_key_join
from tessera.operators.stats import bin_index
from tessera.sources.labour import (
    COUNTY,
    LABOUR_FORCE,
    MONTHS,
    RATE,
    county_codes,
    decode_series,
    rejected_series,
    typed_series,
    usable_rows,
)
from tessera.session import WorkTables
from tessera.sources.tables import read_table, write_with_quarantine

COUNTY_SUFFIXES = (" County", " Parish", " Borough")


def _series(spark, data_dir):
    return read_table(spark, data_dir, "labour_series")


def _areas(spark, data_dir):
    return read_table(spark, data_dir, "areas")


def _results(spark, data_dir):
    return read_table(spark, data_dir, "election_results").dropDuplicates(["id"])


def _postal(spark, data_dir):
    return read_table(spark, data_dir, "postal_codes")


# ---------------------------------------------------------------- labour series


def ingest_labour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed series table, one row per (series_id, year, period), M13 included.

    Non-numeric values and keys with conflicting values go to quarantine
    (``tessera.sources.labour.rejected_series``).
    """
    return typed_series(_series(spark, data_dir))


def labour_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected by the series ingest, with the reason."""
    return rejected_series(_series(spark, data_dir))


def series_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unemployment-rate series per state, and the distinct (series, year, period) rows behind them."""
    s = _series(spark, data_dir).filter(F.substring("series_id", 19, 2) == RATE)
    triples = s.select("series_id", "year", "period").distinct()
    return triples.groupBy(F.substring("series_id", 6, 2).alias("state_fips")).agg(
        F.count_distinct("series_id").alias("series"), F.count("*").alias("rows")
    )


def _county_rows(spark, data_dir, state_fips=None, measures=(RATE,), year=None, periods=None) -> DataFrame:
    rows = usable_rows(_series(spark, data_dir))
    rows = rows.filter(F.col("measure").isin(list(measures)))
    if year is not None:
        rows = rows.filter(F.col("year") == year)
    if periods is not None:
        rows = rows.filter(F.col("period").isin(list(periods)))
    if state_fips is not None:
        rows = rows.filter(F.col("state_fips") == state_fips)
    return rows.join(county_codes(_areas(spark, data_dir), state_fips), "area_code", "left_semi")


def mean_rate_by_period(spark: SparkSession, data_dir: str, state_fips: str = "48") -> DataFrame:
    """Per (year, month): number of county rate series of one state and their plain mean rate."""
    r = _county_rows(spark, data_dir, state_fips)
    return r.groupBy("year", "period").agg(
        F.count_distinct("series_id").alias("counties"), F.avg("value_num").alias("mean_rate")
    )


def weighted_state_rate(spark: SparkSession, data_dir: str, state_fips: str = "48") -> DataFrame:
    """Labour-force-weighted rate of one state's counties, pooled over all years.

    Per (area, month of year) the mean rate r and mean labour force w; the
    result is sum(w*r) / sum(w), beside the plain mean of all county rate rows.
    """
    rows = _county_rows(spark, data_dir, state_fips, measures=(RATE, LABOUR_FORCE))
    is_r, is_w = F.col("measure") == RATE, F.col("measure") == LABOUR_FORCE
    per = rows.groupBy("area_code", "period").agg(
        F.sum(F.when(is_r, F.col("value_num"))).alias("r_sum"),
        F.count(F.when(is_r, F.col("value_num"))).alias("r_n"),
        F.avg(F.when(is_r, F.col("value_num"))).alias("r"),
        F.avg(F.when(is_w, F.col("value_num"))).alias("w"),
    )
    both = F.col("r").isNotNull() & F.col("w").isNotNull()
    one = per.agg(
        F.sum(F.when(both, F.col("w") * F.col("r"))).alias("numerator"),
        F.sum(F.when(both, F.col("w"))).alias("denominator"),
        (F.sum("r_sum") / F.sum("r_n")).alias("plain_mean"),
    )
    return one.select(
        "numerator", "denominator", safe_ratio("numerator", "denominator").alias("weighted_rate"), "plain_mean"
    )


def peak_rate_large_areas(
    spark: SparkSession, data_dir: str, min_size: float = 10000, state_fips: str | None = None, k: int = 10
) -> DataFrame:
    """Top k monthly county rates among counties whose labour force ever exceeded ``min_size``."""
    rows = _county_rows(spark, data_dir, None, measures=(RATE, LABOUR_FORCE))
    large = (
        rows.filter((F.col("measure") == LABOUR_FORCE) & (F.col("value_num") > min_size))
        .select("area_code")
        .distinct()
    )
    rates = rows.filter(F.col("measure") == RATE)
    if state_fips is not None:
        rates = rates.filter(F.col("state_fips") == state_fips)
    rates = rates.join(large, "area_code", "left_semi").select(
        "area_code", "year", "period", F.col("value_num").alias("rate")
    )
    top = top_k(rates, [F.col("rate").desc(), F.col("area_code"), F.col("year"), F.col("period")], k)
    names = _areas(spark, data_dir).select("area_code", "area_text")
    return top.join(names, "area_code", "left").select("rank", "area_code", "area_text", "year", "period", "rate")


def rate_histogram_grid(
    spark: SparkSession,
    data_dir: str,
    year: int = 2016,
    periods: Sequence[str] = ("M01", "M02", "M03", "M04", "M05", "M06"),
    area_types: Sequence[str] = ("A", "B", "F"),
    lo: float = 0.0,
    hi: float = 50.0,
    step: float = 1.0,
) -> DataFrame:
    """Rate histograms for several months and area types: every (month, type, bin) present.

    All histograms come from one aggregation keyed by (period, type, bin).
    """
    rows = usable_rows(_series(spark, data_dir)).filter(
        (F.col("measure") == RATE) & (F.col("year") == year) & F.col("period").isin(as_list(periods))
    )
    typed = rows.join(
        _areas(spark, data_dir).filter(F.col("area_type_code").isin(as_list(area_types))).select(
            "area_code", "area_type_code"
        ),
        "area_code",
    )
    n = int(round((hi - lo) / step))
    counts = (
        typed.select("period", "area_type_code", bin_index(F.col("value_num"), lo, hi, step).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("period", "area_type_code", "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(p) for p in as_list(periods)])).alias("period")
    ).select(
        "period", F.explode(F.array(*[F.lit(t) for t in as_list(area_types)])).alias("area_type_code")
    ).select("period", "area_type_code", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
    return grid.join(counts, ["period", "area_type_code", "bin"], "left").select(
        "period", "area_type_code", "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


# ---------------------------------------------------------------- counties and elections


def _matched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one pairs of county areas and election results by exact title."""
    areas = _areas(spark, data_dir).filter(F.col("area_type_code") == "F").select("area_code", "area_text")
    res = _results(spark, data_dir)
    title = F.concat(F.col("county_name"), F.lit(", "), F.col("state_abbr"))
    return unique_key_join(areas, F.col("area_text"), res, title).drop("_k")


def _month_measures(spark, data_dir, year, period) -> DataFrame:
    rows = _county_rows(spark, data_dir, None, measures=(RATE, LABOUR_FORCE), year=year, periods=[period])
    return rows.groupBy("area_code").agg(
        F.avg(F.when(F.col("measure") == RATE, F.col("value_num"))).alias("rate"),
        F.avg(F.when(F.col("measure") == LABOUR_FORCE, F.col("value_num"))).alias("labour_force"),
    )


def rate_vote_correlation(spark: SparkSession, data_dir: str, year: int = 2016, period: str = "M11") -> DataFrame:
    """Points (county rate, Republican share) of one month and their Pearson r on every row."""
    m = _month_measures(spark, data_dir, year, period).filter(F.col("rate").isNotNull())
    pts = m.join(_matched_counties(spark, data_dir), "area_code").select(
        "area_code", "rate", safe_ratio("votes_gop", "total_votes").alias("share")
    )
    with WorkTables(spark, "rate-votes") as work:  # the join runs once, for the points and for r
        pts = work.keep(pts, "points", result=True)
    r = pts.agg(pearson("rate", "share").alias("r")).first()["r"]
    return pts.select("area_code", "rate", "share", F.lit(r).cast("double").alias("r"))


def turnout_table(spark: SparkSession, data_dir: str, year: int = 2016, period: str = "M11") -> DataFrame:
    """Per county: votes over labour force, beside the month's rate and the Republican share."""
    m = _month_measures(spark, data_dir, year, period).filter(
        F.col("rate").isNotNull() & F.col("labour_force").isNotNull()
    )
    return m.join(_matched_counties(spark, data_dir), "area_code").select(
        "area_code",
        safe_ratio("total_votes", "labour_force").alias("turnout"),
        "rate",
        safe_ratio("votes_gop", "total_votes").alias("share"),
    )


def _county_table(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """County features plus the matched result's name and state."""
    rows = _county_rows(spark, data_dir, None, measures=(RATE, LABOUR_FORCE), year=year)
    per = rows.groupBy("area_code").agg(
        F.avg(F.when(F.col("measure") == LABOUR_FORCE, F.col("value_num"))).alias("mean_labour_force"),
        F.avg(F.when(F.col("measure") == RATE, F.col("value_num"))).alias("mean_rate"),
    ).filter(F.col("mean_labour_force").isNotNull() & F.col("mean_rate").isNotNull())
    return per.join(_matched_counties(spark, data_dir), "area_code").select(
        "area_code",
        "mean_labour_force",
        "mean_rate",
        "total_votes",
        safe_ratio("votes_gop", "total_votes").alias("share_gop"),
        "county_name",
        "state_abbr",
    )


def county_features(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Per county: the year's mean labour force and mean rate, joined to its election result."""
    return _county_table(spark, data_dir, year).select(
        "area_code", "mean_labour_force", "mean_rate", "total_votes", "share_gop"
    )


FEATURES = ["mean_labour_force", "mean_rate", "share_gop"]


def cluster_counties(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 7, year: int = 2016, runs: int = 3
):
    """k-means over standardised county features; clusters numbered by ascending mean share_gop.

    Returns (assigned DataFrame, total cost). The assignment is a written table, so
    nothing stays cached; the features of the few thousand counties are, during the fits.
    """
    with WorkTables(spark, "county-clusters") as work:
        feats = work.keep(_county_table(spark, data_dir, year).dropna(subset=FEATURES), "features")
        return _cluster(work, feats, k, seed, runs)


def _cluster(work: WorkTables, feats: DataFrame, k: int, seed: int, runs: int):
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    z = feats.withColumns(
        {
            f"z_{c}": (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)
            for c in FEATURES
        }
    )
    z = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features").transform(z).cache()
    model, cost = best_kmeans(z, "features", k, seed, runs=runs)
    pred = model.transform(z).withColumn("sq_distance", squared_distance_to_centre(model))
    order = pred.groupBy("prediction").agg(F.avg("share_gop").alias("ms")).collect()
    ranked = sorted(order, key=lambda r: (r["ms"] if r["ms"] is not None else float("inf"), r["prediction"]))
    mapping = {r["prediction"]: i for i, r in enumerate(ranked)}
    remap = None
    for old, new in mapping.items():
        remap = F.when(F.col("prediction") == old, F.lit(new)) if remap is None else remap.when(F.col("prediction") == old, F.lit(new))
    assigned = work.keep(pred.withColumn("cluster", remap.cast("int")).drop("features", "prediction"), "assigned", result=True)
    z.unpersist()
    return assigned, cost


def county_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 7) -> DataFrame:
    """Cluster of each county (numbered by mean Republican share) and its squared distance to the centre."""
    assigned, _ = cluster_counties(spark, data_dir, k, seed)
    return assigned.select("area_code", "cluster", "sq_distance")


def kmeans_cost_summary(assigned: DataFrame) -> DataFrame:
    """Total cost (sum of squared distances) and sqrt(cost / n) of an assignment."""
    return assigned.agg(
        F.count("*").alias("points"),
        F.sum("sq_distance").alias("cost"),
    ).withColumn("rms_distance", F.sqrt(F.col("cost") / F.col("points")))


def county_kmeans_summary(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 5), seed: int = 7
) -> DataFrame:
    """Per k: counties clustered, total k-means cost and sqrt(cost / n) on the standardised features.

    The clusterings for different k are independent jobs and run concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(k):
        assigned, cost = cluster_counties(spark, data_dir, k, seed)
        n = assigned.count()
        return (int(k), n, cost, (cost / n) ** 0.5 if n else None)

    ks = as_list(ks)
    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        rows = list(pool.map(one, ks))
    return spark.createDataFrame(rows, "k int, points bigint, cost double, rms_distance double")


def county_cluster_profile(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 7) -> DataFrame:
    """Per cluster: size, mean and sample deviation of rate and share, and shares above 0.5 and 0.3."""
    assigned, _ = cluster_counties(spark, data_dir, k, seed)
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("counties"),
        F.avg("mean_rate").alias("mean_rate"),
        F.stddev_samp("mean_rate").alias("sd_rate"),
        F.avg("share_gop").alias("mean_share"),
        F.stddev_samp("share_gop").alias("sd_share"),
        F.avg(F.when(F.col("share_gop") > 0.5, 1.0).otherwise(0.0)).alias("share_above_half"),
        F.avg(F.when(F.col("share_gop") > 0.3, 1.0).otherwise(0.0)).alias("share_above_0_3"),
    )


def cluster_agreement(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Per located county: whether its two-way cluster agrees with the party that won it."""
    assigned, _ = cluster_counties(spark, data_dir, 2, seed)
    places = _postal(spark, data_dir).filter(
        F.col("county").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    centroids = places.groupBy(
        F.col("state").alias("state_abbr"), strip_suffixes("county", COUNTY_SUFFIXES).alias("_county")
    ).agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    located = assigned.withColumn("_county", strip_suffixes("county_name", COUNTY_SUFFIXES)).join(
        centroids, ["state_abbr", "_county"]
    )
    agree = (F.col("share_gop") >= 0.5) == (F.col("cluster") == 1)
    return located.select("area_code", "latitude", "longitude", F.coalesce(agree, F.lit(False)).cast("int").alias("agree"))


def vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per result: each party's share of all votes and the two-party margin."""
    r = _results(spark, data_dir)
    return r.select(
        "id",
        "combined_fips",
        "state_abbr",
        "county_name",
        safe_ratio("votes_dem", "total_votes").alias("share_dem"),
        safe_ratio("votes_gop", "total_votes").alias("share_gop"),
        safe_ratio(F.col("votes_gop") - F.col("votes_dem"), F.col("votes_gop") + F.col("votes_dem")).alias("margin"),
    )


def county_win_shares(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Counties won by each party, overall and by more than ``threshold``, as counts and fractions."""
    r = _results(spark, data_dir).filter(F.col("total_votes") != 0)
    m = (F.col("votes_gop") - F.col("votes_dem")) / F.col("total_votes")
    one = r.agg(
        F.count("*").alias("counties"),
        F.count_if(m > 0).alias("gop_won"),
        F.count_if(m < 0).alias("dem_won"),
        F.count_if(m > threshold).alias("gop_big"),
        F.count_if(m < -threshold).alias("dem_big"),
    )
    return one.select(
        "counties",
        "gop_won",
        "dem_won",
        "gop_big",
        "dem_big",
        *[safe_ratio(c, "counties").alias(f"{c}_frac") for c in ("gop_won", "dem_won", "gop_big", "dem_big")],
    )


def match_results_to_areas_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (result, area) whose area title contains the county name and the state code.

    Containment is matched through the substrings of each title (an equi-join),
    not a nested loop over all pairs. Titles find the state codes in them first, so the
    many counties of one name meet only the titles with their own state.
    """
    areas = _areas(spark, data_dir).select("area_code", "area_text")
    res = _results(spark, data_dir).select("id", "county_name", "state_abbr")
    by_state = containment_join(areas, "area_text", res.select("state_abbr").distinct(), "state_abbr")
    return containment_join(by_state, "area_text", res, "county_name", keys=["state_abbr"]).select(
        "id", "area_code", "area_text", "county_name", "state_abbr"
    )


def geolocate_results(spark: SparkSession, data_dir: str, min_longitude: float = -145.0) -> DataFrame:
    """Each result's Democratic share at the coordinates of its postal codes.

    A postal code matches when its state equals the result's and its county
    name occurs inside the result's county name. Distinct postal (state, county)
    pairs are matched first through substrings of the county names; the postal
    codes are then joined on the matched (state, county).
    """
    zips = _postal(spark, data_dir).filter(
        F.col("county").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("longitude") > min_longitude)
    )
    places = zips.select(F.col("state").alias("state_abbr"), "county").distinct()
    res = _results(spark, data_dir).select("id", "state_abbr", "county_name", "votes_dem", "total_votes")
    matched = containment_join(res, "county_name", places, "county", keys=["state_abbr"])
    return matched.join(
        zips.withColumnRenamed("state", "state_abbr"), ["state_abbr", "county"]
    ).select(
        "zip_code", "id", "longitude", "latitude", safe_ratio("votes_dem", "total_votes").alias("share")
    )


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean coordinate per (state, county) with the county name stripped of its suffix."""
    z = _postal(spark, data_dir).filter(
        F.col("county").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return z.groupBy("state", strip_suffixes("county", COUNTY_SUFFIXES).alias("county")).agg(
        F.count("*").alias("codes"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def write_labour_series(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed series table (partitioned by measure) and its quarantine."""
    return write_with_quarantine(
        ingest_labour_series(spark, data_dir), labour_quarantine(spark, data_dir), out_dir, "series", ["measure"]
    )


def monthly_state_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's published unemployment rate, month by month, from its own series."""
    states = read_table(spark, data_dir, "areas").filter("area_type_code = 'A'").select("area_code", "area_text").distinct()
    rates = usable_rows(read_table(spark, data_dir, "labour_series").filter(F.substring("series_id", 19, 2) == "03"))
    published = rates.join(states, "area_code").select("area_code", "state_fips", "area_text", "year", "period", "value_num").distinct()
    return published.groupBy("area_code", "state_fips", "area_text", "year", "period").agg(F.avg("value_num").alias("rate"))


def highest_labour_values(spark: SparkSession, data_dir: str, measure: str = "04", state_fips: str | None = None, k: int = 20) -> DataFrame:
    """The k highest published values of a labour measure, of all area types and periods, with the area's name."""
    series = read_table(spark, data_dir, "labour_series").filter(F.substring("series_id", 19, 2) == measure)
    if state_fips is not None:
        series = series.filter(F.substring("series_id", 6, 2) == state_fips)
    values = usable_rows(series, monthly_only=False).select("series_id", "area_code", "year", "period", F.col("value_num").alias("value")).distinct()
    top = top_k(values, [F.desc("value"), F.asc("area_code"), F.asc("year"), F.asc("period"), F.asc("series_id")], k)
    names = read_table(spark, data_dir, "areas").select("area_code", "area_text").dropDuplicates(["area_code"])
    return top.join(names, "area_code", "left").select("rank", "area_code", "area_text", "year", "period", "value")


def worst_unemployment_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the largest rise of the monthly rate over any earlier month, and when the rate was back.

    A month with different rates is left out. Of equal rises (to 6 decimals) the one with
    the earliest peak counts, from the latest month it can start in. A county has one row
    per month by then, so its months fit one window.
    """
    is_rate = (F.substring("series_id", 19, 2) == RATE) & F.col("period").isin(MONTHS)
    month = F.make_date("year", F.substring("period", 2, 2).cast("int"), F.lit(1))
    rates = decode_series(_series(spark, data_dir).filter(is_rate)).filter("value_num is not null").withColumn("month", month)
    rates = rates.groupBy("area_code", "month").agg(F.min("value_num").alias("rate"), F.max("value_num").alias("most")).filter("rate = most")
    titles = _areas(spark, data_dir).filter(F.col("area_type_code") == COUNTY).groupBy("area_code").agg(F.min("area_text").alias("area_text"))
    county = Window.partitionBy("area_code")
    earlier = county.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    later_first = lambda c: (-F.unix_date(c)).alias("age")
    lowest = F.min(F.struct(F.round("rate", 6).alias("level"), later_first("month"), "rate", "month")).over(earlier)
    rise = F.when(F.col("rate") > F.col("low.rate"), F.struct(
        F.round(F.col("rate") - F.col("low.rate"), 6).alias("size"), later_first("month"), "month", "rate", F.col("low").alias("start")))
    worst = rates.join(titles, "area_code").withColumn("low", lowest).withColumn("worst", F.max(rise).over(county)).filter("worst is not null")
    back = (F.col("month") > F.col("worst.month")) & (F.col("rate") <= F.col("worst.start.rate"))
    return worst.groupBy("area_code").agg(F.first("area_text").alias("area_text"), F.first("worst").alias("worst"), F.min(F.when(back, F.col("month"))).alias("recovered_month")).select(
        "area_code", "area_text", F.col("worst.start.month").alias("start_month"), F.col("worst.start.rate").alias("start_rate"),
        F.col("worst.month").alias("peak_month"), F.col("worst.rate").alias("peak_rate"),
        (F.col("worst.rate") - F.col("worst.start.rate")).alias("rise"), "recovered_month")
