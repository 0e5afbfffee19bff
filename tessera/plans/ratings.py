"""Film rating reports over block-structured rating files (see ``tessera.sources.ratings``)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.partners import closest_partners
from tessera.operators.relational import numbered, top_k
from tessera.operators.stats import describe_columns
from tessera.session import WorkTables
from tessera.sources.ratings import parse_ratings, rejected_rating_lines
from tessera.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "rating_lines")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted rating line: file, line number, item, user, rating and date."""
    return parse_ratings(_lines(spark, data_dir))


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed rating lines and lines before any header, with file and line number."""
    return rejected_rating_lines(_lines(spark, data_dir))


def write_ratings(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the ratings table and its quarantine (overwriting, so reruns are idempotent)."""
    base = out_dir.rstrip("/")
    parse_ratings(lines).write.mode("overwrite").parquet(f"{base}/ratings")
    rejected_rating_lines(lines).write.mode("overwrite").parquet(f"{base}/rejected")
    return {"ratings": f"{base}/ratings", "rejected": f"{base}/rejected"}


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of item_id, user_id and rating."""
    return describe_columns(ingest_ratings(spark, data_dir), ["item_id", "user_id", "rating"])


def most_rated_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the most ratings, with their mean rating.

    Popular items are heavily skewed; the per-item count is a partial
    aggregation, so a hot item collapses map-side.
    """
    per = ingest_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    return top_k(per, [F.col("ratings").desc(), F.col("item_id")], k)


def _fit_preferences(ratings: DataFrame, mean: float, seed: int):
    """Factors of users and items for how far a rating lies from the mean."""
    als = ALS(userCol="user", itemCol="item", ratingCol="above", rank=8, maxIter=10, regParam=0.3, seed=seed)
    return als.fit(ratings.withColumn("above", F.col("rating") - mean))


def recommend_items(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """The k best items for each user among those they have not rated, by factors learnt from all ratings.

    ``test_rmse`` is the error of a model that has not seen a fifth of the ratings, on that
    fifth; ``mean_rmse`` that of always predicting the mean. Users are asked for in groups
    by how many items they rated: each group gets enough items to leave k after taking
    out the rated ones, so the rows in between stay in proportion to the ratings. Ids can be
    any 64-bit number: the factors are learnt for users and items numbered from 0.
    """
    with WorkTables(spark, "recommendations") as work:
        rated = ingest_ratings(spark, data_dir).groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
        rated = work.keep(rated.withColumn("held_out", F.pmod(F.xxhash64("user_id", "item_id", F.lit(seed)), F.lit(5)) == 0), "ratings-by-id")
        user_numbers = work.keep(numbered(rated, "user_id", "user", work), "user-numbers")
        item_numbers = work.keep(numbered(rated, "item_id", "item", work), "item-numbers")
        rated = work.keep(rated.join(user_numbers, "user_id").join(item_numbers, "item_id"), "ratings")
        means = rated.agg(F.avg("rating").alias("all"), F.avg(F.when(~F.col("held_out"), F.col("rating"))).alias("train")).first()
        errors = {"test_rmse": None, "mean_rmse": None}
        if means["train"] is not None:
            predicted = _fit_preferences(rated.filter("not held_out"), means["train"], seed).transform(rated.filter("held_out"))
            # users and items that the training rows lack are predicted at the mean
            above = F.col("rating") - means["train"]
            errors = predicted.agg(F.sqrt(F.avg((above - F.nanvl(F.col("prediction"), F.lit(0.0))) ** 2)).alias("test_rmse"),
                                   F.sqrt(F.avg(above ** 2)).alias("mean_rmse")).first().asDict()
        schema = "user long, item long, above double"
        found = spark.createDataFrame([], schema)
        if means["all"] is not None:
            model = _fit_preferences(rated, means["all"], seed)
            users = work.keep(rated.groupBy("user").agg(F.floor(F.log2(F.count("*"))).alias("size")), "users")
            groups = [row["size"] for row in users.select("size").distinct().collect()]  # one per power of two
            found = reduce(DataFrame.union, [
                model.recommendForUserSubset(users.filter(F.col("size") == size), k + 2 ** (size + 1))
                .select(F.col("user").cast("long"), F.explode("recommendations").alias("r"))
                .select("user", F.col("r.item").cast("long").alias("item"), F.col("r.rating").cast("double").alias("above"))
                for size in groups])
        order = Window.partitionBy("user").orderBy(F.desc("above"), "item")
        best = found.join(rated, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best = best.join(user_numbers, "user").join(item_numbers, "item")
        return work.keep(best.select(
            "user_id", "rank", "item_id", (F.col("above") + F.lit(means["all"]).cast("double")).alias("predicted"),
            *[F.lit(v).cast("double").alias(name) for name, v in errors.items()]), "recommendations", result=True)


def top_rated_item_polarity(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """How divided opinions are on the k items with the best mean rating: 0 if all agree, 1 if half give 1 and half 5."""
    n, total, squares = F.col("ratings"), F.col("total"), F.col("squares")
    per = ingest_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        F.count_if(F.col("rating") == 1).alias("ones"), F.count_if(F.col("rating") == 5).alias("fives")).filter(n >= min_ratings)
    best = top_k(per.withColumn("mean_rating", total / n), [F.desc("mean_rating"), F.desc("ratings"), F.col("item_id")], k)
    # whole numbers up to the last division, so that full agreement is exactly 0
    variance = (n * squares - total * total) / (n * n)
    return best.select("rank", "item_id", "ratings", "mean_rating", (F.col("ones") / n).alias("share_1"), (F.col("fives") / n).alias("share_5"), (variance / 4).alias("polarity"))


def items_liked_together(spark: SparkSession, data_dir: str, k: int = 10, min_rating: float = 4) -> DataFrame:
    """Per item, the k items most liked by the same users, by the share of all who like either.

    Users in common are counted item by item in blocks, so no pair of items is shuffled but the best.
    """
    with WorkTables(spark, "liked-together") as work:
        liked = ingest_ratings(spark, data_dir).groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
        liked = work.keep(liked.filter(F.col("rating") >= min_rating).select("user_id", "item_id"), "liked")
        # numbers follow the order of the items, so ties between them are the same
        numbers = work.keep(numbered(liked, "item_id", "item", work), "numbers")
        baskets = work.keep(liked.join(numbers, "item_id").select(F.col("user_id").alias("basket"), "item"), "baskets")
        best = work.keep(closest_partners(baskets, k, by_similarity=True), "best")
        named = best.join(numbers.withColumnRenamed("item", "src"), "src").join(
            numbers.select(F.col("item").alias("dst"), F.col("item_id").alias("other_item_id")), "dst")
        return work.keep(named.select("item_id", "rank", "other_item_id", "shared", "similarity"), "result", result=True)
