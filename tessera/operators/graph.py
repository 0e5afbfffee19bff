"""Graph jobs on DataFrames: co-occurrence edges, connected components, PageRank.

Vertices are ``(id)`` rows and edges ``(src, dst[, weight])`` rows. The
iterative jobs run a few joins and aggregations per round, read a single
convergence number back to the driver, and cut the lineage by writing each round's state as
a Parquet table under the session's shared checkpoint folder, so a lost
executor never replays earlier rounds. Written tables are computed once (an
eager ``checkpoint()`` of an uncached plan computes it twice) and carry file
sizes, so Spark can broadcast a small label or rank table in the next round.
Each kind of state uses two slots in turn, so only the current and the
previous state exist on disk, and none is left when the job ends.

A vertex with very many edges (a hub) doesn't gather them in one task: its edges are
dealt into parts, and what is to be joined to them goes to every part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import WorkTables


class NotConvergedError(RuntimeError):
    """An iterative job reached its round limit before converging."""


#: Items of one basket that are paired with each other in one piece.
ITEMS_PER_BLOCK = 500


def cooccurrence_pairs(baskets: DataFrame, basket: str, item: str, per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Undirected pairs (a < b) with weight = number of baskets holding both.

    ``baskets`` must hold each (basket, item) once. A large basket is cut into blocks, and
    every two of its blocks are joined on their own, so its pairs spread over tasks. Pair
    counts are reduced before the shuffle, so a pair present in most baskets collapses.
    """
    rows = baskets.select(F.col(basket).alias("_b"), F.col(item).alias("item"))
    large = rows.groupBy("_b").agg(F.count("*").alias("n")).filter(F.col("n") > per_block)
    blocks = F.coalesce(F.ceil(F.col("n") / per_block).cast("int"), F.lit(1))
    dealt = rows.join(large, "_b", "left").select("_b", "item", blocks.alias("blocks")).withColumn("own", F.pmod(F.hash("item"), F.col("blocks")))
    left = dealt.select("_b", F.col("item").alias("a"), F.col("own").alias("i"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("j"))
    right = dealt.select("_b", F.col("item").alias("b"), F.col("own").alias("j"), F.explode(F.expr("sequence(0, own)")).alias("i"))
    pairs = left.join(right, ["_b", "i", "j"]).filter("i < j or a < b")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("weight"))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight) in both directions from undirected pairs."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
            )
        ).alias("e"),
        "weight",
    ).select("e.src", "e.dst", "weight")


def strongest_partners(edges: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k edges of every ``src`` in ``order``, with their rank; each task keeps only k per vertex before the shuffle."""
    nth = F.row_number().over(Window.partitionBy("src").orderBy(*order))
    return edges.withColumn("rank", nth).filter(F.col("rank") <= k)


#: Edges of one vertex that may meet in one task.
EDGES_PER_PART = 50_000


def find_hubs(edges: DataFrame, key: str, per_part: int = EDGES_PER_PART) -> DataFrame | None:
    """(hub, parts) of the values of ``key`` with too many rows for one task; None if there can't be any.

    A part grows with the table where needed, so there are at most 100,000 hubs and the
    result can be broadcast.
    """
    total = edges.count()
    per_part = max(per_part, total // 100_000)
    if total <= per_part:
        return None
    sizes = edges.groupBy(F.col(key).alias("hub")).agg(F.count("*").alias("n")).filter(F.col("n") > per_part)
    return sizes.select("hub", F.ceil(F.col("n") / per_part).cast("int").alias("parts"))


def _dealt(edges: DataFrame, key: str, other: str, hubs: DataFrame | None) -> DataFrame:
    """``edges`` with the ``part`` of each row of a hub, by its other end; 0 for all others."""
    if hubs is None:
        return edges.withColumn("part", F.lit(0))
    return edges.join(F.broadcast(hubs), F.col(key) == F.col("hub"), "left").withColumn(
        "part", F.coalesce(F.pmod(F.hash(other), F.col("parts")), F.lit(0))).drop("hub", "parts")


def _for_all_parts(facts: DataFrame, key: str, hubs: DataFrame | None) -> DataFrame:
    """``facts`` about single vertices, once for every ``part`` of the vertex."""
    if hubs is None:
        return facts.withColumn("part", F.lit(0))
    return facts.join(F.broadcast(hubs), F.col(key) == F.col("hub"), "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))).drop("hub", "parts")


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, once each, without self-loops."""
    e = edges.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
    return e.filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame, work: WorkTables) -> DataFrame:
    """Each vertex links its larger neighbours to the smallest vertex of its closed neighbourhood."""
    nbrs = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = nbrs.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    # only the larger neighbours are moved, and those stand in rows whose ``lo`` is the vertex
    larger = e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    hubs = _kept_hubs(larger, work)
    out = _dealt(larger, "u", "v", hubs).join(_for_all_parts(low, "u", hubs), ["u", "part"]).select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _normalised(out)


def _small_star(e: DataFrame, work: WorkTables) -> DataFrame:
    """Each vertex links itself and its smaller neighbours to the smallest of them."""
    smaller = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    hubs = _kept_hubs(smaller, work)
    linked = _dealt(smaller, "u", "v", hubs).join(_for_all_parts(low, "u", hubs), ["u", "part"]).select(F.col("v").alias("x"), F.col("m").alias("y"))
    centres = low.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalised(linked.union(centres))


def _kept_hubs(edges: DataFrame, work: WorkTables) -> DataFrame | None:
    hubs = find_hubs(edges, "u")
    return None if hubs is None else work.keep(hubs, "hubs")


def connected_components(
    vertices: DataFrame, pairs: DataFrame, max_rounds: int = 64
) -> DataFrame:
    """Labels each vertex with the smallest id of its component.

    Alternates the large-star and small-star steps of Kiveris et al.
    (*Connected Components in MapReduce and Beyond*, SoCC 2014): both keep the
    components of the edge graph and shrink their depth, reaching a forest of
    stars around each component's smallest vertex in O(log^2 n) rounds, so long
    chains need few rounds. Each step is one aggregation and one join; the edge
    set is written after every step. Converged when every edge (hi, lo) has a
    single lo per hi and no lo is itself a hi; then a vertex's label is its
    star centre. Vertices without edges keep their own id. Raises
    ``NotConvergedError`` rather than return unconverged labels.
    """
    with WorkTables(vertices.sparkSession, "components") as work:
        ids = work.keep(vertices.select("id").distinct(), "vertices")
        edges = work.keep(_normalised(pairs.select(F.col("a").alias("x"), F.col("b").alias("y"))), "edges-init")
        for i in range(max_rounds):
            edges = work.keep(_large_star(edges, work), f"large-{i % 2}")
            edges = work.keep(_small_star(edges, work), f"small-{i % 2}")
            forked = edges.groupBy("hi").count().filter(F.col("count") > 1).limit(1).count()
            nested = edges.select(F.col("lo").alias("hi")).distinct().join(edges.select("hi"), "hi", "left_semi").limit(1).count()
            if forked == 0 and nested == 0:
                centre = edges.select(F.col("hi").alias("id"), F.col("lo").alias("c"))
                return work.keep(ids.join(centre, "id", "left").select("id", F.coalesce("c", "id").alias("component")), "labels", result=True)
    raise NotConvergedError(f"connected components did not converge in {max_rounds} rounds")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 1e-5,
    max_rounds: int = 500,
    check_every: int = 4,
) -> DataFrame:
    """Weighted PageRank, scaled so the ranks sum to the number of vertices.

    Iterates r(v) = reset + (1 - reset) * sum over edges u->v of r(u) * w(u,v) / W(u),
    with W(u) the total out-weight of u, until no rank moves by more than ``tol``;
    a vertex without in-edges keeps ``reset``. Edges are normalised once and
    checkpointed. Each round is one job: a join on ``src``, an aggregation on
    ``dst``. Every ``check_every`` rounds the ranks are written (cutting the
    lineage) and the largest change of the last round is read back; stopping a
    few rounds past the first converged round only moves the ranks closer to the
    fixed point.
    """
    with WorkTables(vertices.sparkSession, "pagerank") as work:
        # inputs are written once, so their (possibly costly) plans run once
        ids = work.keep(vertices.select("id").distinct(), "vertices")
        edges = work.keep(edges.select("src", "dst", "weight"), "input-edges")
        hubs = find_hubs(edges, "src")
        hubs = None if hubs is None else work.keep(hubs, "hubs")
        total_weight = _for_all_parts(edges.groupBy("src").agg(F.sum("weight").alias("W")), "src", hubs)
        # every vertex also gets a marker edge to itself (p = 0) that carries its
        # current rank into its own group, so one join per round yields both the
        # incoming sum and the old rank, and the plan references the ranks once
        markers = ids.select(F.col("id").alias("src"), F.lit(0).alias("part"), F.col("id").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own"))
        shares = _dealt(edges, "src", "dst", hubs).join(total_weight, ["src", "part"]).select(
            "src", "part", "dst", (F.col("weight") / F.col("W")).alias("p"), F.lit(False).alias("own"))
        norm = work.keep(shares.unionByName(markers), "edges")
        ranks = work.keep(ids.select("id", F.lit(1.0).alias("rank")), "ranks-init")
        for i in range(1, max_rounds + 1):
            sent = _for_all_parts(ranks.withColumnRenamed("id", "src"), "src", hubs)
            grouped = norm.join(sent, ["src", "part"]).groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("s"), F.max(F.when(F.col("own"), F.col("rank"))).alias("old"))
            new_rank = F.lit(reset) + F.lit(1.0 - reset) * F.col("s")
            stepped = grouped.select(F.col("dst").alias("id"), new_rank.alias("rank"), F.abs(new_rank - F.col("old")).alias("delta"))
            if i % check_every != 0 and i < max_rounds:
                ranks = stepped.select("id", "rank")
                continue
            stepped = work.keep(stepped, f"ranks-{(i // check_every) % 2}")
            delta = stepped.agg(F.max("delta").alias("d")).first()["d"]
            ranks = stepped.select("id", "rank")
            if delta is None or delta <= tol:
                total = ranks.agg(F.sum("rank").alias("t"), F.count("*").alias("n")).first()
                scale = (total["n"] / total["t"]) if total["t"] else 1.0
                return work.keep(ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank")), "result", result=True)
    raise NotConvergedError(f"PageRank did not converge in {max_rounds} rounds")
