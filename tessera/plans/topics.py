"""Subject-descriptor reports: topics of article records and their co-occurrence graph.

Vertices are descriptor UIs; two descriptors named on one article are joined by
an edge whose weight is the number of articles naming both. A record repeated
in a second file counts once (records are keyed by pmid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import both_directions, connected_components, cooccurrence_pairs, pagerank
from tessera.operators.partners import closest_partners
from tessera.operators.relational import numbered, top_k
from tessera.session import WorkTables
from tessera.sources.citations import citation_topics
from tessera.sources.tables import read_table, write_table


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_topics(read_table(spark, data_dir, "citations"))


def _baskets(topics: DataFrame, major_only: bool) -> DataFrame:
    t = topics.filter(F.col("major")) if major_only else topics
    return t.select("pmid", "ui")


def ingest_citation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (pmid, descriptor UI): smallest name, major when any occurrence is major."""
    return _topics(spark, data_dir).select("pmid", "ui", "name", "major")


def topic_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per descriptor: smallest name, ever major, number of articles."""
    t = _topics(spark, data_dir)
    return t.groupBy("ui").agg(
        F.min("name").alias("name"), F.bool_or("major").alias("major"), F.count("*").alias("articles")
    )


def cooccurrence_edges(spark: SparkSession, data_dir: str, major_only: bool = False) -> DataFrame:
    """Directed edges in both directions with weight = articles naming both descriptors."""
    pairs = cooccurrence_pairs(_baskets(_topics(spark, data_dir), major_only), "pmid", "ui")
    return both_directions(pairs)


def major_topic_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, distinct directed edges and total edge weight of the major-topic graph.

    Both counts are one-row aggregates stacked into two rows and folded into
    one, so the report is a single plan with no round trip to the driver.
    """
    baskets = _baskets(_topics(spark, data_dir), True)
    pairs = cooccurrence_pairs(baskets, "pmid", "ui")
    nothing = F.lit(None).cast("bigint")
    v = baskets.agg(F.count_distinct("ui").alias("n")).select(F.lit("v").alias("k"), "n", nothing.alias("w"))
    e = pairs.agg(F.count("*").alias("n"), F.sum("weight").cast("bigint").alias("w")).select(F.lit("e").alias("k"), "n", "w")
    stacked = v.unionByName(e)
    return stacked.agg(
        F.max(F.when(F.col("k") == "v", F.col("n"))).alias("vertices"),
        (F.lit(2) * F.max(F.when(F.col("k") == "e", F.col("n")))).cast("bigint").alias("edges"),
        (F.lit(2) * F.coalesce(F.max(F.when(F.col("k") == "e", F.col("w"))), F.lit(0))).cast("bigint").alias("total_weight"),
    )


def _graph(topics: DataFrame, major_only: bool):
    baskets = _baskets(topics, major_only)
    vertices = baskets.select(F.col("ui").alias("id")).distinct()
    pairs = cooccurrence_pairs(baskets, "pmid", "ui")
    return vertices, pairs


def topic_components(spark: SparkSession, data_dir: str, major_only: bool = True) -> DataFrame:
    """Each descriptor's connected component, labelled by its smallest UI."""
    with WorkTables(spark, "topics") as work:
        cc = connected_components(*_graph(work.keep(_topics(spark, data_dir), "topics"), major_only))
    return cc.select(F.col("id").alias("ui"), "component")


def component_sizes(spark: SparkSession, data_dir: str, major_only: bool = True) -> DataFrame:
    """Number of descriptors in each connected component."""
    comps = topic_components(spark, data_dir, major_only)
    return comps.groupBy("component").agg(F.count("*").alias("size"))


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every descriptor in the co-occurrence graph (ranks sum to the vertex count)."""
    with WorkTables(spark, "topics") as work:
        return _ranks(work.keep(_topics(spark, data_dir), "topics"))


def _ranks(topics: DataFrame) -> DataFrame:
    vertices, pairs = _graph(topics, False)
    return pagerank(vertices, both_directions(pairs)).select(F.col("id").alias("ui"), "rank")


def top_ranked_topics(spark: SparkSession, data_dir: str, k: int = 10, ascending: bool = False) -> DataFrame:
    """The k descriptors with the highest (or lowest) PageRank, with their names."""
    order = [F.col("rank").asc() if ascending else F.col("rank").desc(), F.col("ui")]
    with WorkTables(spark, "topics") as work:
        topics = work.keep(_topics(spark, data_dir), "topics")
        top = top_k(_ranks(topics), order, k, rank_col="rank_no")
        names = topics.groupBy("ui").agg(F.min("name").alias("name"))
        return work.keep(top.join(names, "ui", "left").select("rank_no", "ui", "name", "rank"), "top", result=True)


def write_citation_topics(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Writes the (pmid, descriptor) topic table."""
    return write_table(ingest_citation_topics(spark, data_dir), out_path)


def hidden_topic_links(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per major topic, the k topics never studied with it that share most partners with it.

    Two topics share a partner where both stand in its list of linked topics. Shared partners
    are counted topic by topic in blocks, so no pair of unlinked topics is shuffled but the best.
    """
    with WorkTables(spark, "hidden-links") as work:
        topics = work.keep(_topics(spark, data_dir), "topics")
        major = _baskets(topics, True)
        # numbers follow the order of the topics, so ties between them are the same
        numbers = work.keep(numbered(major, "ui", "item", work), "numbers")
        pairs = cooccurrence_pairs(major.join(numbers, "ui").select("pmid", "item"), "pmid", "item")
        linked = work.keep(both_directions(pairs).select(F.col("src").alias("basket"), F.col("dst").alias("item")), "linked")
        best = work.keep(closest_partners(linked, k, unlinked=True), "best")
        names = work.keep(topics.groupBy("ui").agg(F.min("name").alias("name")).join(numbers, "ui"), "names")
        named = best.join(names.withColumnRenamed("item", "src"), "src").join(
            names.select(F.col("item").alias("dst"), F.col("ui").alias("other_ui"), F.col("name").alias("other_name")), "dst")
        return work.keep(named.select("ui", "rank", "name", "other_ui", "other_name", "shared"), "result", result=True)
