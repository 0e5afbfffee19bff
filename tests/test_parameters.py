"""Reports with non-default parameters, checked against each other or against their definitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import quiz, regional, topics, weather


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_graph_parameters_agree(spark, sf):
    major = topics.cooccurrence_edges(spark, sf, major_only=True)
    counts = topics.major_topic_graph_counts(spark, sf).first()
    agg = major.agg(F.count("*").alias("e"), F.sum("weight").alias("w")).first()
    assert (agg["e"], agg["w"] or 0) == (counts["edges"], counts["total_weight"])
    every = topics.topic_components(spark, sf, major_only=False)
    assert every.count() == topics.topic_vertices(spark, sf).count()
    sizes = topics.component_sizes(spark, sf, major_only=False)
    assert sizes.agg(F.sum("size")).first()[0] == every.count()
    low = topics.top_ranked_topics(spark, sf, k=5, ascending=True).orderBy("rank_no").collect()
    ranks = [r["rank"] for r in low]
    assert ranks == sorted(ranks) and len(low) == 5


def test_weather_parameters(spark, sf):
    tx = weather.extreme_observation(spark, sf, element="PRCP", state="TX").first()
    cat = weather.ingest_stations(spark, sf)
    assert cat.filter((F.col("station_id") == tx["station_id"]) & (F.col("state") == "TX")).count() == 1
    series = weather.station_day_series(spark, sf, station_ids=("USW000A0001",), element="PRCP", year=2016)
    assert series.filter(F.year("obs_date") != 2016).count() == 0
    years = weather.yearly_mean_temperature(spark, sf, years=[1990, 2016])
    assert {r["year"] for r in years.collect()} <= {1990, 2016}
    top3 = weather.largest_daily_range(spark, sf, k=3)
    assert [r["rank"] for r in top3.orderBy("rank").collect()] == [1, 2, 3]


def test_labour_and_quiz_parameters(spark, sf):
    peak = regional.peak_rate_large_areas(spark, sf, state_fips="48", k=3)
    assert all(r["area_code"][2:4] == "48" for r in peak.collect())
    assert quiz.correct_rate(spark, sf, kind="nonexistent").first()["rate"] is None
    assert quiz.courses_using_kind(spark, sf, kind="choice").first()["kind"] == "choice"
