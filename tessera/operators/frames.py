"""General DataFrame operators used across the reports, exposed for reuse.

Each is one declarative plan: filters and projections reach the scan, and
grouped figures use partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: the number of rows matching ``predicate``."""
    return df.agg(F.count_if(predicate).alias("count"))


def search_names(df: DataFrame, col: str, text: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (taken literally), optionally ignoring case."""
    if ignore_case:
        return df.filter(F.lower(F.col(col)).contains(F.lower(F.lit(text))))
    return df.filter(F.col(col).contains(F.lit(text)))


def decode_key(df: DataFrame, col: str, parts: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Adds one column per named (1-based start, length) slice of a positional key."""
    return df.withColumns({name: F.substring(col, start, length) for name, (start, length) in parts.items()})


def keep_valid_codes(df: DataFrame, upper_bounds: Mapping[str, float]) -> DataFrame:
    """Rows whose every listed column is below its strict upper bound (nulls fail)."""
    cond = F.lit(True)
    for c, bound in upper_bounds.items():
        cond = cond & (F.col(c) < F.lit(bound))
    return df.filter(F.coalesce(cond, F.lit(False)))


def cast_and_drop_nulls(df: DataFrame, cols: Sequence[str], dtype: str = "double", subset: Sequence[str] | None = None) -> DataFrame:
    """Casts columns with ``try_cast`` (bad values become null), then drops rows with nulls in ``subset``."""
    cast = df.withColumns({c: F.col(c).try_cast(dtype) for c in cols})
    return cast.dropna(subset=list(subset) if subset is not None else list(cols))


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is not one of ``values`` (null stays)."""
    return df.filter(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def restrict_to(facts: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join: facts whose key appears in ``keys`` (keys are reduced to distinct values first)."""
    return facts.join(keys.select(*on).distinct(), list(on), "left_semi")


def without(dim: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join: dimension rows with no matching fact."""
    return dim.join(facts.select(*on).distinct(), list(on), "left_anti")


def distinct_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: exact number of distinct non-null combinations of ``cols``."""
    return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias("distinct"))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: any row, or the first in ``order`` (ties broken by all columns)."""
    if order is None:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c) for c in df.columns])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def value_counts(df: DataFrame, key: Column | str) -> DataFrame:
    """Frequency table of a column or expression, largest first, ties by value."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias("value")).agg(F.count("*").alias("count")).orderBy(F.col("count").desc(), F.col("value"))


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def mean_where(df: DataFrame, col: str, predicate: Column) -> DataFrame:
    """One row: mean of ``col`` over rows matching ``predicate``."""
    return df.agg(F.avg(F.when(predicate, F.col(col))).alias(f"mean_{col}"))


def weighted_mean(df: DataFrame, value: str, weight: str) -> DataFrame:
    """One row: sum(w * v), sum(w) and their ratio over rows with both present."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    one = df.agg(
        F.sum(F.when(both, F.col(weight) * F.col(value))).alias("numerator"),
        F.sum(F.when(both, F.col(weight))).alias("denominator"),
    )
    return one.withColumn("weighted_mean", safe_ratio("numerator", "denominator"))


def upper_median(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group, the element at 0-based position floor(n/2) of the ascending values (no interpolation)."""
    return df.groupBy(*keys).agg(
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}` DESC)").alias(f"median_{col}")
    )


def share_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: the count and the fraction of rows matching each named predicate."""
    aggs = [F.count("*").alias("rows")]
    for name, p in predicates.items():
        aggs.append(F.count_if(p).alias(name))
    one = df.agg(*aggs)
    return one.select("*", *[safe_ratio(name, "rows").alias(f"{name}_frac") for name in predicates])


def group_location(df: DataFrame, keys: Sequence[str], lat: str = "latitude", lon: str = "longitude", how: str = "mean") -> DataFrame:
    """One coordinate per group, by mean or by max, over rows with both coordinates."""
    agg = F.avg if how == "mean" else F.max
    located = df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.groupBy(*keys).agg(agg(lat).alias(lat), agg(lon).alias(lon), F.count("*").alias("points"))


def largest_increase(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """Per key: the largest rise of ``col`` between consecutive rows in ``order`` (never below 0)."""
    w = Window.partitionBy(key).orderBy(order)
    rises = df.withColumn("_rise", F.col(col) - F.lag(col).over(w))
    return rises.groupBy(key).agg(
        F.count("*").alias("rows"), F.greatest(F.max("_rise"), F.lit(0)).alias("largest_increase")
    )


def top_per_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows holding their group's maximum of ``col``, ties kept (group maximum joined back)."""
    best = df.groupBy(*keys).agg(F.max(col).alias(col))
    return df.join(best, [*keys, col])


def reporting_entities(dim: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Distinct ids present in both a catalogue subset and the facts (set intersection)."""
    return dim.select(key).intersect(facts.select(key))


def present_in_all(df: DataFrame, key: str, period: str, periods: Sequence) -> DataFrame:
    """Keys present in every one of ``periods``."""
    n = len(set(periods))
    per = df.filter(F.col(period).isin(list(periods))).select(key, period).distinct()
    return per.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") == n).select(key)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by position (column names may differ; the first frame's names are kept)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by position."""
    return union_all(*dfs).distinct()


def pair_measures(df: DataFrame, keys: Sequence[str], a: str, b: str, kind: str = "element", value: str = "value") -> DataFrame:
    """Two measures of one key side by side: the largest ``a`` and the largest ``b``; keys lacking either are left out.

    One grouped aggregation instead of a self-join, so repeated readings cannot multiply.
    """
    wide = df.groupBy(*keys).agg(
        F.max(F.when(F.col(kind) == a, F.col(value))).alias(a),
        F.max(F.when(F.col(kind) == b, F.col(value))).alias(b),
    )
    return wide.filter(F.col(a).isNotNull() & F.col(b).isNotNull())


def attach_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Adds dimension attributes by equi-join.

    No broadcast hint: Spark broadcasts the dimension only when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks it
    with run-time sizes) and sort-merges otherwise.
    """
    return facts.join(dim, list(on), how)


def top_groups_by_sum(df: DataFrame, key: Column | str, col: str, k: int) -> DataFrame:
    """The k groups with the largest total of ``col`` (ties by key), ranked 1..k."""
    from tessera.operators.relational import top_k

    kc = F.col(key) if isinstance(key, str) else key
    sums = df.groupBy(kc.alias("key")).agg(F.sum(F.col(col)).alias("total"))
    return top_k(sums, [F.col("total").desc(), F.col("key")], k)
