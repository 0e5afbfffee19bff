"""Held-out quality of the model reports on the sf0.1 tables, and k-means cost against repeated runs."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from tessera.plans import regional, survey


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_trees_find_the_planted_health_signal(spark, sf01):
    scores = {(r["model"], r["task"]): r["score"] for r in survey.compare_health_classifiers(spark, sf01).collect()}
    assert scores[("random_forest", "binary")] >= 0.70
    assert scores[("gradient_boosted_trees", "binary")] >= 0.70
    assert {m for m, _ in scores} == {
        "random_forest", "gradient_boosted_trees", "linear_svm", "one_vs_rest", "neural_network", "naive_bayes"
    }


def _best_of_ten(df, k):
    return min(KMeans(k=k, seed=s, maxIter=50).fit(df).summary.trainingCost for s in range(10))


def test_county_kmeans_cost_and_numbering(spark, sf01):
    assigned, cost = regional.cluster_counties(spark, sf01, k=3)
    summary = regional.kmeans_cost_summary(assigned).first()
    assert abs(summary["cost"] - cost) <= 1e-6 * max(1.0, cost)
    z = assigned.select(F.array("z_mean_labour_force", "z_mean_rate", "z_share_gop").alias("a"))
    from pyspark.ml.functions import array_to_vector

    best = _best_of_ten(z.select(array_to_vector("a").alias("features")).cache(), 3)
    assert cost <= 1.05 * best
    means = [r["m"] for r in assigned.groupBy("cluster").agg(F.avg("share_gop").alias("m")).orderBy("cluster").collect()]
    assert means == sorted(means)
