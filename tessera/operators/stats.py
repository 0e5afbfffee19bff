"""Statistical operators: histograms with empty bins, column summaries, correlations.

Each computes all of its figures in a single aggregation (one scan, partial
aggregation before the shuffle) and only reshapes the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import pearson


def bin_index(x: Column, lo: float, hi: float, step: float) -> Column:
    """0-based equal-width bin of x over [lo, hi]; the top edge joins the last bin.

    Values outside [lo, hi] (and nulls) give null.
    """
    n = int(round((hi - lo) / step))
    raw = F.floor((x - F.lit(lo)) / F.lit(step)).cast("int")
    inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
    return F.when(inside, F.least(raw, F.lit(n - 1)))


def histogram(
    df: DataFrame,
    value: Column,
    lo: float,
    hi: float,
    step: float,
    groups: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Counts per (group, bin) for every group row in ``groups`` and every bin, zeros included.

    The full grid is generated from ``groups`` with ``sequence`` (no join to build
    it); the counts come from one partial-then-final aggregation and are joined on.
    """
    n = int(round((hi - lo) / step))
    counts = (
        df.select(*by, bin_index(value, lo, hi, step).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy(*by, "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = groups.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
    return grid.join(counts, [*by, "bin"], "left").select(
        *by, "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def describe_columns(df: DataFrame, cols: Sequence[str], label: str = "column") -> DataFrame:
    """One row per column: count, mean, sample deviation, min and max (as doubles)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias(label),
                F.col(f"{c}__count").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


def _long_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (record, pair) with both values present: (a, b, x, y)."""
    arr = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for a, b in pairs
        ]
    )
    long = df.select(F.explode(arr).alias("p")).select("p.*")
    return long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows (a, b, r, n) of guarded Pearson correlations for the given column pairs.

    Each record is unpivoted into one row per pair, so the aggregation is a
    handful of moments grouped by pair (with partial aggregation before the
    shuffle) instead of hundreds of aggregate expressions in one projection.
    Pairs with no complete record are absent.
    """
    long = _long_pairs(df, pairs)
    return long.groupBy("a", "b").agg(pearson("x", "y").alias("r"), F.count("*").alias("n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Full symmetric Pearson matrix as (a, b, r) rows over records with all columns non-null.

    One tree aggregation (``pyspark.ml.stat.Correlation``) over a vector of the
    columns; only the k x k matrix comes back to the driver. The diagonal is
    1.0, and a constant column gives null instead of NaN.
    """
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    schema = "a string, b string, r double"
    complete = df.select(*cols).dropna()
    # the correlation makes several passes; keep the assembled vectors for them
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(complete).select("_v", *cols).cache()
    try:
        spread = vec.agg(F.count("*").alias("_n"), *[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
        if not spread["_n"]:
            return spark.createDataFrame([], schema)
        m = Correlation.corr(vec.select("_v"), "_v", "pearson").head()[0].toArray()
    finally:
        vec.unpersist()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(m[i][j])
            if not (spread[a] and spread[b]) or math.isnan(v):
                r = None
            else:
                r = 1.0 if i == j else max(-1.0, min(1.0, v))
            rows.append((a, b, r))
    return spark.createDataFrame(rows, schema)
