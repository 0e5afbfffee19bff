"""A Merkle manifest: one root digest for a whole dataset, and a proof per row that it belongs to it.

Rows are leaves, ordered within groups. Level by level every node is joined with its
siblings by their computed places, and the first of each run emits the parent. The roots
of the groups are the leaves of a second tree, whose root stands for the dataset. Digests
are SHA-256 over the lower-case hex text of what they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import WorkTables


def _none() -> Column:
    return F.lit(b"")


def _digest(packed: Column) -> Column:
    """Digest over the hex text of packed digests, packed again."""
    return F.unhex(F.sha2(F.lower(F.hex(packed)), 256))


def document_leaf(*columns: Column) -> Column:
    """Digest of a row: per column the number of UTF-8 bytes, ``:`` and the value as text, or ``-`` for a null."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*[part(c.cast("string")) for c in columns]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its ``proof``; equal to the manifest's root if the row is unchanged."""
    up = F.aggregate(proof, F.unhex(leaf), lambda node, level: _digest(F.concat(level["before"], node, level["after"])))
    return F.lower(F.hex(up))


def proof_digest(proof: Column) -> Column:
    """One digest over all sibling digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.lower(F.hex(F.aggregate(proof, _none(), lambda all_, level: F.concat(all_, level["before"], level["after"])))), 256)


def numbered_within(rows: DataFrame, group: str, order: list[str], work: WorkTables, slot: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the order of their group, and the group's size ``n``.

    Rows are sorted by ranges over all tasks; only one count per task and group is added
    up, so a group of any size is numbered without meeting in one task. Equal rows are told
    apart by where they were read, so they spread as well.
    """
    task, at, tie = "__task", "__at", "__tie"
    by = [F.col(c).asc_nulls_first() for c in (group, *order, tie)]
    ordered = rows.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by).drop(tie)
    kept = work.keep(ordered.withColumns({task: F.spark_partition_id(), at: F.monotonically_increasing_id()}), slot)
    sizes = kept.groupBy(F.col(group).alias("__group"), F.col(task).alias("__part")).agg(F.count("*").alias("__size"), F.min(at).alias("__low"))
    totals = "partition by __group order by __part rows between unbounded preceding"
    offsets = sizes.select("__group", "__part", (F.col("__low") - F.expr(f"sum(__size) over ({totals} and current row)") + F.col("__size")).alias("__shift"),
                           F.expr(f"sum(__size) over ({totals} and unbounded following)").alias("n"))
    offsets = work.keep(offsets, f"{slot}-offsets")
    placed = kept.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col(task) == F.col("__part")))
    return placed.withColumn("place", F.col(at) - F.col("__shift")).drop(task, at, "__group", "__part", "__shift")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the packed digests of their run ``before`` and ``after`` them."""
    slot, joined = F.col("place") % fanout, nodes
    if fanout == 2:
        wanted = [F.col("place").bitwiseXOR(F.lit(1))]
    else:
        wanted = [F.col("place") - slot + (slot + d) % fanout for d in range(1, fanout)]
    for d, place in enumerate(wanted, 1):
        others = nodes.select(F.col("tree").alias(f"tree{d}"), F.col("place").alias(f"place{d}"), F.col("node").alias(f"node{d}"))
        joined = joined.join(others, (F.col("tree") == F.col(f"tree{d}")) & (place == F.col(f"place{d}")), "left")
    # the d-th sibling stands d slots on, counted round the run
    pick = lambda taken: F.concat(_none(), *[F.when(taken(d), F.coalesce(F.col(f"node{d}"), _none())).otherwise(_none()) for d in range(1, fanout)])
    return joined.select(*nodes.columns, pick(lambda d: slot + d >= fanout).alias("before"), pick(lambda d: slot + d < fanout).alias("after"))


def _grow(leaves: DataFrame, fanout: int, work: WorkTables, name: str) -> list[DataFrame]:
    """The levels of all trees; ``leaves`` has (tree, place, n, node), and a tree ends at the level where it has one node."""
    height, widest = 0, leaves.agg(F.max("n")).first()[0] or 0
    levels = [work.keep(_with_siblings(leaves, fanout), f"{name}-0")]
    while widest > fanout**height:
        height += 1
        last = levels[-1].filter((F.col("n") > 1) & (F.col("place") % fanout == 0))
        parents = last.select("tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"),
                              _digest(F.concat("before", "node", "after")).alias("node"))
        levels.append(work.keep(_with_siblings(parents, fanout), f"{name}-{height}"))
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int, work: WorkTables, name: str) -> DataFrame:
    """The leaves with ``path``, the siblings on the way up, followed by that of their tree in ``tops`` (tree, path, subroot)."""
    step = F.array(F.struct("before", "after"))
    above, up = None, F.expr(f"if(n > 1, place div {fanout}, -1)")
    ends = tops.select(F.col("tree").alias("up_tree"), F.lit(-1).cast("long").alias("up"), F.col("path").alias("rest"), "subroot")
    for height, level in reversed(list(enumerate(levels))):
        # a tree's last node takes up the path of the tree above it, every other node that of its parent
        rest = ends if above is None else ends.unionByName(above.select(F.col("tree").alias("up_tree"), F.col("place").alias("up"), F.col("path").alias("rest"), "subroot"))
        above = level.withColumn("to", up).join(rest, (F.col("tree") == F.col("up_tree")) & (F.col("to") == F.col("up")))
        above = above.withColumn("path", F.when(F.col("n") > 1, F.concat(step, "rest")).otherwise(F.col("rest"))).drop("to", "up_tree", "up", "rest")
        if height and height % 6 == 0:
            above = work.keep(above.select("tree", "place", "path", "subroot"), f"{name}-paths-{height}")
    return above


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of all) and ``proof``, an array of (before, after) by level.

    Leaves ascend by ``order`` within their group, nulls first, then by digest; groups ascend as
    UTF-8 text, the null group first. Every ``fanout`` consecutive nodes have one parent; the
    last run of a level may be shorter, down to one node. ``leaf`` holds hex digests, such as
    those of ``document_leaf``; other columns pass through, but ``subroot``, ``root``, ``proof`` and
    names that start with ``__`` are replaced.

    Rows that repeat an order value each have a place and a proof of their own. An empty table
    gives an empty manifest. Texts of any length count with their digest only.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select(F.struct(*names).alias("row"), F.unhex(leaf).alias("node"), F.col(order).alias("key"),
                         F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")).alias("tree"))
    with WorkTables(spark, "manifest") as work:
        leaves = work.keep(numbered_within(packed, "tree", ["key", "node"], work, "ordered").drop("key"), "leaves")
        levels = _grow(leaves, fanout, work, "rows")
        ended = [level.filter("n = 1").select("tree", "node") for level in levels]
        groups = ended[0]
        for more in ended[1:]:
            groups = groups.unionByName(more)
        tops = numbered_within(groups.select(F.lit("").alias("all"), "tree", "node"), "all", ["tree"], work, "groups")
        tops = work.keep(tops.select(F.struct("tree", F.col("node").alias("subroot")).alias("row"), F.col("all").alias("tree"), "place", "n", "node"), "tops")
        upper = _grow(tops, fanout, work, "groups")
        root = upper[-1].filter("n = 1").select("node").first()
        none = F.array(F.struct(_none().alias("before"), _none().alias("after")))
        start = spark.range(1).select(F.lit("").alias("tree"), F.slice(none, 1, 0).alias("path"), _none().alias("subroot"))
        paths = _proofs(upper, start, fanout, work, "groups").select("row.tree", "path", "row.subroot")
        proofs = _proofs(levels, work.keep(paths, "paths"), fanout, work, "rows")
        return work.keep(proofs.select("row.*", F.lower(F.hex("subroot")).alias("subroot"), F.lit(root[0].hex() if root else None).cast("string").alias("root"),
                                       F.col("path").alias("proof")), "manifest", result=True)
