"""Relational building blocks: top-k, one-to-one matching and containment joins.

Joins are written as equi-joins wherever the semantics allow, so Spark can pick
a broadcast join (when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by AQE) or a
sort-merge join otherwise, and AQE can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import WorkTables


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank column first.

    ``orderBy().limit()`` is planned as a per-partition top-k and a merge of k rows
    per partition, never a full sort. The rank is numbered over those k rows only,
    so the unpartitioned window holds at most k rows. ``order`` must break ties.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in head.columns])


def numbered(values: DataFrame, column: str, number: str, work: WorkTables) -> DataFrame:
    """The distinct values of ``column`` with their place (from 0) in its order.

    Rows are numbered inside sorted partitions; only the partitions' sizes are summed in one place.
    """
    place = {"_part": F.spark_partition_id(), "_nth": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}
    rows = work.keep(values.select(column).distinct().orderBy(column).withColumns(place), f"numbered-{number}")
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    starts = rows.groupBy("_part").agg(F.count("*").alias("n")).select("_part", before.alias("_start"))
    return rows.join(starts, "_part").select(column, (F.col("_start") + F.col("_nth")).alias(number))


def unique_key_join(
    left: DataFrame, left_key: Column, right: DataFrame, right_key: Column, how: str = "inner"
) -> DataFrame:
    """Equi-join that keeps only one-to-one matches.

    A key value that occurs more than once on either side is ambiguous and is
    dropped from both sides before joining. Both sides get a ``_k`` column.
    """
    lk = left.withColumn("_k", left_key)
    rk = right.withColumn("_k", right_key)
    l1 = lk.groupBy("_k").count().filter(F.col("count") == 1).select("_k")
    r1 = rk.groupBy("_k").count().filter(F.col("count") == 1).select("_k")
    unique = l1.join(r1, "_k")
    return lk.join(unique, "_k", "left_semi").join(rk.join(unique, "_k", "left_semi"), "_k", how)


def substrings(text: Column, lengths: Sequence[int]) -> Column:
    """Array of every substring of ``text`` whose length is in ``lengths``."""
    lens = F.array(*[F.lit(int(n)) for n in sorted(set(lengths))]) if lengths else F.array().cast("array<int>")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    pieces = F.transform(
        lens,
        lambda n: F.transform(
            F.filter(starts, lambda p: p + n - 1 <= F.length(text)),
            lambda p: F.substring(text, p, n),
        ),
    )
    return F.array_distinct(F.flatten(pieces))


def containment_join(
    hay: DataFrame,
    hay_text: str,
    needles: DataFrame,
    needle_text: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pairs (hay row, needle row) where the needle text occurs inside the hay text.

    Instead of a nested loop over all pairs, every hay row emits its substrings
    of the lengths that needles actually have (a short list read from the
    needles), and those are equi-joined to the needle text, together with any
    extra equality ``keys``. The result is exact: containment holds iff some
    substring of that length equals the needle.
    """
    lengths = [
        r[0]
        for r in needles.select(F.length(needle_text).alias("n")).distinct().collect()
        if r[0] is not None and r[0] > 0
    ]
    exploded = hay.withColumn("_piece", F.explode(substrings(F.col(hay_text), lengths)))
    matched = exploded.join(needles.withColumnRenamed(needle_text, "_piece"), ["_piece", *keys])
    return matched.withColumnRenamed("_piece", needle_text)
