"""Mixing sources of documents to target weights, in shards of exact composition.

Each source gets a share of all words by its weight. Its documents are dealt into
blocks; whole passes over the source and a last partial one reach its share. The
number of blocks that each output shard gets from each source is settled first: a
tree splits the sources' exact block counts in halves, each time by a draw from the
multivariate hypergeometric distribution, so every shard is what a random deal of
all blocks would give, without dealing them one by one. Then the blocks of a source
are put in a random order and cut by these counts. Everything random is a hash of
names and a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import WorkTables


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _uniform(*parts) -> Column:
    """A number from 0 to 1 that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def hypergeometric(u: Column, population: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` from ``population`` are among the ``marked``, by inversion at the uniform ``u``.

    Outcomes are tried from the most likely one outwards, up to 12 deviations away.
    """
    def pick(v: Column) -> Column:
        n_all, k_all, n = v["a"], v["k"], v["n"]
        mode = v["mode"]
        spread = F.ceil(F.sqrt(n * k_all / F.greatest(n_all, F.lit(1.0)) + 1) * 12)
        low = F.greatest(F.lit(0), (n + k_all - n_all).cast("long"), mode - spread)
        high = F.least(n.cast("long"), k_all.cast("long"), mode + spread)
        none = F.array().cast("array<bigint>")
        outcomes = F.concat(F.when(high > mode, F.sequence(mode + 1, high)).otherwise(none),
                            F.when(low < mode, F.sequence(mode - 1, low, F.lit(-1).cast("long"))).otherwise(none))

        def weigh(s: Column, k: Column) -> Column:
            above = s["up"] * (k_all - k + 1) * (n - k + 1) / (k * (n_all - k_all - n + k))
            below = s["down"] * (k + 1) * (n_all - k_all - n + k + 1) / ((k_all - k) * (n - k))
            return F.struct(F.when(k > mode, above).otherwise(s["up"]).alias("up"), F.when(k > mode, s["down"]).otherwise(below).alias("down"),
                            (s["sum"] + F.when(k > mode, above).otherwise(below)).alias("sum"), k.alias("k"))

        start = F.struct(F.lit(1.0).alias("up"), F.lit(1.0).alias("down"), F.lit(1.0).alias("sum"), mode.alias("k"))
        total = F.aggregate(outcomes, start, weigh, lambda s: s["sum"])
        return _let(total * v["u"], lambda wanted: F.aggregate(
            outcomes, start, lambda s, k: F.when(s["sum"] >= wanted, s).otherwise(weigh(s, k)), lambda s: s["k"]))

    mode = F.floor((drawn + 1) * (marked + 1) / (population + 2))
    return _let(F.struct(u.alias("u"), population.cast("double").alias("a"), marked.cast("double").alias("k"), drawn.cast("double").alias("n"),
                         mode.cast("long").alias("mode")), pick)


#: Pieces of a source that are put in random order in one task; blocks grow with the source beyond that.
MOST_BLOCKS = 100_000


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Adds ``target`` to (source, source_size): the words that each source gives to the mix.

    Sources in code point order, null last, take the ``weights`` in turn. Targets add up
    to all words; none is above ``most_repeats`` times its source, and what that cuts off
    goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * most_repeats
    rows = sources.withColumn("weight", weight).withColumn("cap", cap)
    # filled from the source that reaches its limit first: the level is the highest that any step reaches
    filled, every = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filled), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    return rows.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(every))).drop("cap", "level", "weight")


def shard_quotas(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Splits the sources' block counts (place, n) among ``2 ** levels`` shards: (shard, place, quota)."""
    nodes = draws.agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("own")).select(F.lit(0).cast("long").alias("shard"), "own")
    for level in range(levels):
        total = F.aggregate("own", F.lit(0).cast("long"), lambda s, x: s + x["n"])

        def deal(s: Column, x: Column, level: int = level) -> Column:
            count = hypergeometric(_uniform(F.lit(seed), F.lit(level), F.col("shard"), x["place"]), s["all"], x["n"], s["drawn"])
            return _let(count, lambda k: F.struct((s["all"] - x["n"]).alias("all"), (s["drawn"] - k).alias("drawn"), F.concat(s["left"], F.array(k)).alias("left")))

        start = F.struct(F.col("total").alias("all"), F.expr("total div 2").alias("drawn"), F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumn("total", total).withColumn("left", F.aggregate("own", start, lambda s, x: deal(s, x), lambda s: s["left"]))
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.transform("own", lambda x, i: F.struct(x["place"].alias("place"), F.get("left", i).alias("n"))).alias("own")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), F.transform("own", lambda x, i: F.struct(x["place"].alias("place"), (x["n"] - F.get("left", i)).alias("n"))).alias("own")))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.shard", "half.own")
    return nodes.select("shard", F.explode("own").alias("x")).select("shard", "x.place", F.col("x.n").alias("quota"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, shard_levels: int = 5, block_documents: int = 64,
                seed: int = 7, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, and ``shards``, one entry per time the mix takes it.

    Sizes count words (runs without white space). Documents are taken whole, so a source
    comes within half a document of its target.

    Null and empty texts have size 0. A null source is a source of its own. Rows without an
    id are told apart by where they were read. An empty table gives an empty result; other
    columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    work = WorkTables(documents.sparkSession, "mix")
    sized = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), size.alias("size"), F.monotonically_increasing_id().alias("__row"))
    # each table is used several times; texts are read once
    sized = work.keep(sized, "sizes", result=True)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.least(F.ceil(F.count("*") / block_documents), F.lit(MOST_BLOCKS)).alias("n_blocks"))
    sources = source_targets(totals, weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    sources = sources.withColumn("passes", passes).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = work.keep(sources, "sources", result=True)

    key = F.when(F.col("doc_id").isNull(), F.col("__row")).otherwise(F.xxhash64("doc_id"))
    block = F.pmod(F.xxhash64(key, F.lit(seed)), F.col("n_blocks"))
    placed = sized.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).withColumn("block", block)
    blocks = placed.groupBy("place", "block", "passes", "rest").agg(F.sum("size").alias("block_size"))
    shuffled = Window.partitionBy("place").orderBy(F.xxhash64("place", "block", F.lit(seed)), "block")
    before = F.sum("block_size").over(shuffled) - F.col("block_size")
    # what the last pass still takes from the block: all of it, a part, or nothing
    blocks = blocks.withColumn("part", F.greatest(F.lit(0.0), F.least(F.col("block_size").cast("double"), F.col("rest") - before)))
    drawn = F.col("passes") + (F.col("part") > 0).cast("long")
    draws = blocks.withColumn("times", drawn).filter("times > 0").select("place", "block", "part", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("time"))
    dealt = Window.partitionBy("place").orderBy(F.xxhash64("place", "block", "time", F.lit(seed + 1)), "block", "time")
    draws = work.keep(draws.withColumn("at", F.row_number().over(dealt)), "draws", result=True)
    quotas = shard_quotas(draws.groupBy("place").agg(F.count("*").alias("n")), shard_levels, seed)
    until = F.sum("quota").over(Window.partitionBy("place").orderBy("shard"))
    cuts = quotas.withColumn("until", until).groupBy("place").agg(F.array_sort(F.collect_list(F.struct("until", "shard"))).alias("cuts"))
    # the first shard whose running count of blocks reaches the draw
    shard = F.filter("cuts", lambda c: c["until"] >= F.col("at"))[0]["shard"]
    taken = (draws.join(cuts, "place").groupBy("place", "block")
             .agg(F.sort_array(F.collect_list(F.struct("time", shard.alias("shard")))).alias("draws"), F.first("part").alias("part")))

    chosen = placed.join(taken, ["place", "block"], "left")
    # only a block that is taken in part needs its documents in order
    inside = Window.partitionBy("place", "block").orderBy(F.xxhash64(key, F.lit(seed + 2)), "doc_id", "__row").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum("size").over(inside) - F.col("size") / 2
    last = (F.col("part") > 0) & (reached <= F.col("part"))
    return chosen.withColumn("last", last).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.transform(F.filter("draws", lambda d: (d["time"] <= F.col("passes")) | F.col("last")), lambda d: d["shard"]),
                   F.array().cast("array<bigint>")).alias("shards"))


def take_mix(documents: DataFrame, mixed: DataFrame, seed: int = 7, id_column: str = "doc_id", piece_documents: int = 50_000) -> DataFrame:
    """The rows of ``documents``, as often as ``mixed`` takes them, shard by shard in random order.

    ``id_column`` is the one that the mix was made with. It must tell all rows apart; where
    ids can be null or repeated, use a row number that was written with the documents.
    A shard is cut into pieces of about ``piece_documents`` rows, each in an order of its own.
    """
    pieces = max(8, documents.count() // piece_documents)
    taken = mixed.select(F.col("doc_id").alias("__id"), F.posexplode("shards").alias("__time", "__shard"))
    order = F.xxhash64("__id", "__time", F.lit(seed))
    rows = documents.join(taken, F.col(id_column) == F.col("__id")).repartition("__shard", F.pmod(order, F.lit(pieces))).sortWithinPartitions("__shard", order)
    return rows.select(*documents.columns)
