"""Health survey reports: validity filter, summaries, correlations and models.

Records are parsed from fixed-width lines by a layout. A record is kept when
GENHLTH is below 6 and each day count (PHYSHLTH, MENTHLTH, POORHLTH) is below 31
or 88 (meaning none, read as 0). The 14 predictors are kept as read, null when
blank or not a number.

Models come from ``pyspark.ml``; splits are by a hash of SEQNO and the seed, so
a record's side does not depend on partitioning. Training tables are cached
around repeated fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_list, fixed_field
from tessera.operators.models import area_under_roc, assemble, best_kmeans, class_report, hash_split, standardize
from tessera.operators.stats import correlation_matrix, correlation_pairs, describe_columns
from tessera.sources.survey import PREDICTORS, SURVEY_LAYOUT, TARGETS, rejected_survey, valid_survey
from tessera.sources.tables import read_table, write_table, write_with_quarantine


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "survey_lines")


def _valid(spark, data_dir) -> DataFrame:
    return valid_survey(_lines(spark, data_dir))


def _complete(spark, data_dir) -> DataFrame:
    return _valid(spark, data_dir).dropna(subset=PREDICTORS)


def ingest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey table of records with valid target codes."""
    return _valid(spark, data_dir)


def survey_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose target codes fail the validity rules."""
    return rejected_survey(_lines(spark, data_dir))


def survey_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the four targets."""
    return describe_columns(_valid(spark, data_dir), TARGETS)


def strongest_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the predictor with the largest |r| (sign kept; ties to the earlier predictor;
    null where no correlation is defined).

    All 56 correlations come from one aggregation; the choice is made on the
    56-row result.
    """
    pairs = [(t, p) for t in TARGETS for p in PREDICTORS]
    r = correlation_pairs(_valid(spark, data_dir), pairs)
    pos = F.array_position(F.array(*[F.lit(p) for p in PREDICTORS]), F.col("b"))
    best = r.filter(F.col("r").isNotNull()).groupBy(F.col("a").alias("target")).agg(
        F.min(F.struct((-F.abs(F.col("r"))).alias("k"), pos.alias("pos"), F.col("b"), F.col("r"))).alias("m")
    )
    targets = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
    return targets.join(best, "target", "left").select("target", F.col("m.b").alias("predictor"), F.col("m.r").alias("r"))


def survey_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the 18 survey columns over records with all of them present."""
    return correlation_matrix(_valid(spark, data_dir), [*TARGETS, *PREDICTORS])


def normalize_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete record's predictors divided by their Euclidean norm (zero vectors stay zero)."""
    df = _complete(spark, data_dir)
    norm = F.sqrt(sum((F.col(p) * F.col(p) for p in PREDICTORS), F.lit(0.0)))
    return df.select(
        "seqno",
        *[F.coalesce(F.try_divide(F.col(p), norm), F.lit(0.0)).alias(f"{p}_n") for p in PREDICTORS],
    )


def fit_linear_regression(
    df: DataFrame, target: str = "physhlth", predictors: Sequence[str] = tuple(PREDICTORS)
):
    """Ordinary least squares with intercept and no penalty (normal equations).

    Returns (model, training DataFrame with ``features``).
    """
    data = assemble(df.dropna(subset=[target, *predictors]), list(predictors))
    lr = LinearRegression(
        featuresCol="features", labelCol=target, regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True
    )
    return lr.fit(data), data


def survey_linear_regression(
    spark: SparkSession, data_dir: str, target: str = "physhlth", predictors: Sequence[str] = tuple(PREDICTORS)
) -> DataFrame:
    """Coefficients of a health target on predictors, with R squared on every row."""
    model, _ = fit_linear_regression(_valid(spark, data_dir), target, predictors)
    r2 = float(model.summary.r2)
    rows = [("intercept", float(model.intercept), r2)] + [
        (p, float(c), r2) for p, c in zip(predictors, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def survey_fitted_values(
    spark: SparkSession, data_dir: str, target: str = "physhlth", predictors: Sequence[str] = tuple(PREDICTORS)
) -> DataFrame:
    """Fitted value of every record used in the regression (seqno, actual, fitted)."""
    model, data = fit_linear_regression(_valid(spark, data_dir), target, predictors)
    return model.transform(data).select("seqno", F.col(target).alias("actual"), F.col("prediction").alias("fitted"))


def survey_cluster_assignments(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 11, runs: int = 3):
    """Per-record cluster of row-normalised predictors; returns (assignments, cost)."""
    norm = normalize_survey_rows(spark, data_dir)
    data = assemble(norm, [f"{p}_n" for p in PREDICTORS]).select("seqno", "features").cache()
    model, cost = best_kmeans(data, "features", k, seed, runs=runs)
    assigned = model.transform(data).select("seqno", F.col("prediction").alias("cluster"))
    # the result is kept (and read by callers) instead of the fitted input
    assigned = assigned.cache()
    assigned.count()
    data.unpersist()
    return assigned, cost


def survey_kmeans(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2,), seed: int = 11, runs: int = 3
) -> DataFrame:
    """Per k: points, k-means cost on row-normalised predictors, and sqrt(cost / points)."""
    rows = []
    for k in as_list(ks):
        assigned, cost = survey_cluster_assignments(spark, data_dir, k, seed, runs)
        n = assigned.count()
        rows.append((int(k), n, cost, (cost / n) ** 0.5 if n else None))
        assigned.unpersist()
    return spark.createDataFrame(rows, "k int, points bigint, cost double, rms_distance double")


def _labelled(spark, data_dir) -> DataFrame:
    df = _complete(spark, data_dir)
    df = df.withColumn("binary", (F.col("genhlth") >= 4).cast("double")).withColumn(
        "multi", (F.col("genhlth") - 1).cast("double")
    )
    return assemble(df, PREDICTORS)


def _standardise(train: DataFrame, test: DataFrame, cols: Sequence[str]):
    """Standardised predictors (training statistics only) assembled into ``features``."""
    ztr, zte = standardize(train, test, cols)
    names = [f"z_{c}" for c in cols]
    return assemble(ztr.drop("features"), names), assemble(zte.drop("features"), names)


def compare_health_classifiers(
    spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.8, parallel_fits: int = 4
) -> DataFrame:
    """Held-out scores of several classifiers for poor health (binary) and the 5-level rating.

    Binary tasks report area under ROC, multiclass tasks weighted F1. All models
    share one cached, seeded split; the fits are independent Spark jobs and are
    submitted concurrently (``parallel_fits`` at a time), so small per-iteration
    jobs of one model overlap with those of another.
    """
    data = _labelled(spark, data_dir)
    train, test = hash_split(data, "seqno", seed, train_fraction)
    train, test = train.cache(), test.cache()
    ztrain, ztest = _standardise(train, test, PREDICTORS)
    ztrain, ztest = ztrain.cache(), ztest.cache()
    n_test = test.count()
    ztrain.count()

    plans = [
        ("random_forest", "binary", lambda: RandomForestClassifier(seed=seed), False),
        ("random_forest", "multiclass", lambda: RandomForestClassifier(seed=seed), False),
        ("gradient_boosted_trees", "binary", lambda: GBTClassifier(seed=seed), False),
        ("linear_svm", "binary", lambda: LinearSVC(maxIter=100), True),
        ("one_vs_rest", "multiclass", lambda: OneVsRest(classifier=GBTClassifier(seed=seed), parallelism=5), False),
        ("neural_network", "binary", lambda: MultilayerPerceptronClassifier(layers=[len(PREDICTORS), 8, 2], seed=seed, maxIter=200), True),
        ("neural_network", "multiclass", lambda: MultilayerPerceptronClassifier(layers=[len(PREDICTORS), 8, 5], seed=seed, maxIter=200), True),
        ("naive_bayes", "binary", lambda: NaiveBayes(modelType="multinomial", smoothing=1.0), False),
        ("naive_bayes", "multiclass", lambda: NaiveBayes(modelType="multinomial", smoothing=1.0), False),
    ]

    def run(plan):
        name, task, make, scaled = plan
        tr, te = (ztrain, ztest) if scaled else (train, test)
        label = "binary" if task == "binary" else "multi"
        pred = make().setLabelCol(label).fit(tr).transform(te)
        if task == "binary":
            return (name, task, "area_under_roc", area_under_roc(pred, label), n_test)
        f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure", labelCol=label)
        return (name, task, "weighted_f1", float(f1.evaluate(pred)), n_test)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(run, plans))
    for df in (train, test, ztrain, ztest):
        df.unpersist()
    return spark.createDataFrame(results, "model string, task string, metric string, score double, test_rows bigint")


def neural_health_classifier(
    spark: SparkSession,
    data_dir: str,
    classes: int = 2,
    train_fraction: float = 0.8,
    seed: int = 42,
    hidden: Sequence[int] = (3, 3),
    max_iter: int = 300,
) -> DataFrame:
    """Feed-forward network on standardised predictors; per-class and averaged precision, recall, F1.

    L-BFGS runs one Spark job per iteration, up to ``max_iter``.
    """
    data = _labelled(spark, data_dir)
    label = "binary" if classes == 2 else "multi"
    train, test = hash_split(data, "seqno", seed, train_fraction)
    train, test = train.cache(), test.cache()
    try:
        ztrain, ztest = _standardise(train, test, PREDICTORS)
        mlp = MultilayerPerceptronClassifier(
            layers=[len(PREDICTORS), *as_list(hidden), classes], seed=seed, maxIter=max_iter, labelCol=label
        )
        pred = mlp.fit(ztrain).transform(ztest)
        return class_report(pred, label=label, classes=classes)
    finally:
        train.unpersist()
        test.unpersist()


def write_survey(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed survey table and the quarantine of records failing the validity rules."""
    return write_with_quarantine(ingest_survey(spark, data_dir), survey_quarantine(spark, data_dir), out_dir, "survey")


def write_fitted_values(spark: SparkSession, data_dir: str, out_path: str, target: str = "physhlth") -> str:
    """Writes the regression's fitted value for every record it used."""
    return write_table(survey_fitted_values(spark, data_dir, target), out_path)


def write_cluster_assignments(spark: SparkSession, data_dir: str, out_path: str, k: int = 2, seed: int = 11) -> str:
    """Writes each complete record's k-means cluster on row-normalised predictors."""
    assigned, _ = survey_cluster_assignments(spark, data_dir, k, seed)
    return write_table(assigned, out_path)


def survey_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each code occurs in every field but the record number, over all lines, valid or not."""
    code = [F.struct(F.lit(name).alias("field"), F.nullif(fixed_field("line", start, length), F.lit("")).alias("code"))
            for name, start, length in SURVEY_LAYOUT if name != "SEQNO"]
    codes = read_table(spark, data_dir, "survey_lines").select(F.explode(F.array(*code)).alias("c")).select("c.*")
    counts = codes.groupBy("field", "code").agg(F.count("*").alias("records"))
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("field")))
