"""Operators against brute-force versions on small rows built here (all invented)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.graph import NotConvergedError, connected_components, cooccurrence_pairs, pagerank
from tessera.operators.relational import containment_join, top_k, unique_key_join
from tessera.operators.stats import correlation_matrix, describe_columns, histogram


def test_containment_join_matches_nested_loop(spark):
    hay = [(1, "Salt Lake County, UT"), (2, "Lake County, CA"), (3, "Lakewood City, CO"), (4, "Ake"), (5, "")]
    needles = [("a", "Lake County"), ("b", "Lake"), ("c", "ake"), ("d", "Salt Lake County, UT"), ("e", "zzz"), ("f", "Lake")]
    h = spark.createDataFrame(hay, "hid int, text string")
    n = spark.createDataFrame(needles, "nid string, name string")
    got = sorted((r["hid"], r["nid"]) for r in containment_join(h, "text", n, "name").collect())
    want = sorted((hid, nid) for hid, t in hay for nid, s in needles if s in t)
    assert got == want


def test_unique_key_join_drops_ambiguous_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y"), (4, "z")], "l int, k string")
    right = spark.createDataFrame([("x", 10), ("y", 20), ("z", 30), ("z", 31)], "k string, r int")
    got = unique_key_join(left, F.col("k"), right.withColumnRenamed("k", "k2"), F.col("k2")).select("l", "r").collect()
    assert [(r["l"], r["r"]) for r in got] == [(1, 10)]


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, v int")
    got = top_k(df, [F.col("v").desc(), F.col("k")], 3).collect()
    assert [(r["rank"], r["k"]) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_histogram_edges(spark):
    df = spark.createDataFrame([("g", -30.0), ("g", 100.0), ("g", 99.9), ("g", 100.1), ("g", -31.0), ("h", 0.0)], "g string, x double")
    groups = spark.createDataFrame([("g",), ("h",), ("empty",)], "g string")
    h = {(r["g"], r["bin"]): r["count"] for r in histogram(df, F.col("x"), -30, 100, 2, groups, ["g"]).collect()}
    assert len(h) == 3 * 65
    assert h[("g", 0)] == 1 and h[("g", 64)] == 2 and sum(v for (g, _), v in h.items() if g == "g") == 3
    assert h[("h", 15)] == 1 and sum(v for (g, _), v in h.items() if g == "empty") == 0


def test_describe_columns(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (5, 6.0)], "a int, b double")
    got = {r["column"]: r for r in describe_columns(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 3 and got["a"]["mean"] == 3.0 and got["a"]["stddev"] == 2.0
    assert got["b"]["count"] == 2 and got["b"]["min"] == 2.0 and got["b"]["max"] == 6.0


def test_correlation_matrix_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    m = {(r["a"], r["b"]): r["r"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None and m[("a", "c")] is None
    assert abs(m[("a", "b")] - m[("b", "a")]) < 1e-15 and m[("a", "b")] > 0.99


def _union_find(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comps.values() for v in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    vertices = [f"v{i:03d}" for i in range(120)]
    pairs = set()
    for _ in range(90):
        a, b = rng.sample(vertices, 2)
        pairs.add((min(a, b), max(a, b)))
    # a long path, so labels must travel far
    path = [f"p{i:03d}" for i in range(40)]
    pairs |= {(path[i], path[i + 1]) for i in range(39)}
    vertices += path + ["lonely"]
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    pdf = spark.createDataFrame(sorted(pairs), "a string, b string")
    got = {r["id"]: r["component"] for r in connected_components(vdf, pdf).collect()}
    assert got == _union_find(vertices, pairs)


def test_connected_components_refuses_unconverged(spark):
    path = [f"p{i:02d}" for i in range(30)]
    vdf = spark.createDataFrame([(v,) for v in path], "id string")
    pdf = spark.createDataFrame([(path[i], path[i + 1]) for i in range(29)], "a string, b string")
    try:
        connected_components(vdf, pdf, max_rounds=1)
    except NotConvergedError:
        return
    raise AssertionError("expected NotConvergedError")


def test_pagerank_triangle_and_power_iteration(spark):
    tri = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    e = [(s, d, 1) for s, d in [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("a", "c"), ("c", "a")]]
    got = {r["id"]: r["rank"] for r in pagerank(tri, spark.createDataFrame(e, "src string, dst string, weight bigint")).collect()}
    assert all(abs(v - 1.0) < 1e-9 for v in got.values())

    edges = [("a", "b", 3), ("b", "a", 3), ("b", "c", 1), ("c", "b", 1), ("c", "d", 2), ("d", "c", 2)]
    verts = ["a", "b", "c", "d", "iso"]
    out_w = {}
    for s, _, w in edges:
        out_w[s] = out_w.get(s, 0) + w
    r = {v: 1.0 for v in verts}
    for _ in range(500):
        nr = {v: 0.15 for v in verts}
        for s, d, w in edges:
            nr[d] += 0.85 * r[s] * w / out_w[s]
        r = nr
    total = sum(r.values())
    want = {v: x * len(verts) / total for v, x in r.items()}
    vdf = spark.createDataFrame([(v,) for v in verts], "id string")
    got = {x["id"]: x["rank"] for x in pagerank(vdf, spark.createDataFrame(edges, "src string, dst string, weight bigint")).collect()}
    assert all(abs(got[v] - want[v]) < 1e-4 for v in verts)


def test_connected_components_few_rounds_on_a_long_chain(spark):
    rng = random.Random(2)
    ids = [f"v{i:05d}" for i in range(1000)]
    order = ids[:]
    rng.shuffle(order)
    vdf = spark.createDataFrame([(v,) for v in ids], "id string")
    pdf = spark.createDataFrame([(order[i], order[i + 1]) for i in range(999)], "a string, b string")
    got = connected_components(vdf, pdf, max_rounds=20).collect()
    assert {r["component"] for r in got} == {"v00000"} and len(got) == 1000


def test_hubs_are_dealt_into_parts(spark, monkeypatch):
    """Components and ranks don't depend on how a hub's edges are dealt, and no part holds much more than its share."""
    ids = [f"v{i:04d}" for i in range(600)]
    pairs = [("v0300", v) for v in ids[:500] if v != "v0300"] + [("v0501", "v0502")]
    vertices = spark.createDataFrame([(v,) for v in ids], "id string")
    edges = spark.createDataFrame([e for a, b in pairs for e in ((a, b, 1), (b, a, 1))], "src string, dst string, weight bigint")
    want = {r.id: r.rank for r in pagerank(vertices, edges).collect()}
    labels = {v: "v0000" if v < "v0500" else "v0501" if v == "v0502" else v for v in ids}
    find = graph.find_hubs
    monkeypatch.setattr(graph, "find_hubs", lambda edges, key: find(edges, key, per_part=50))
    assert {r.id: r.component for r in connected_components(vertices, spark.createDataFrame(pairs, "a string, b string")).collect()} == labels
    assert {r.id: r.rank for r in pagerank(vertices, edges).collect()} == pytest.approx(want)
    hubs = graph.find_hubs(edges, "src")
    assert [tuple(r) for r in hubs.collect()] == [("v0300", 10)]
    sizes = [r["count"] for r in graph._dealt(edges, "src", "dst", hubs).filter("src = 'v0300'").groupBy("part").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 100


def test_large_baskets_are_paired_in_blocks(spark):
    rng = random.Random(11)
    held = {(b, rng.randrange(n)) for b, n in ((1, 90), (2, 5), (3, 40)) for _ in range(n)}
    baskets = spark.createDataFrame(sorted(held), "basket int, item int")
    want = {}
    for b1, x in held:
        for b2, y in held:
            if b1 == b2 and x < y:
                want[x, y] = want.get((x, y), 0) + 1
    for per_block in (500, 7):
        assert {(r.a, r.b): r.weight for r in cooccurrence_pairs(baskets, "basket", "item", per_block).collect()} == want
