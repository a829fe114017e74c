"""Binary classifiers: splits, fitting, scoring and model comparison on Spark ML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import as_array, feature_stages, fit_features
from quarry.operators.layout import cached


def keyed_split(key: str | Column, seed: int = 42, train_pct: int = 80) -> Column:
    """'train' or 'test' from a hash of the key, so membership never depends on layout.

    The MD5 digest of '<seed>:<key>' is read as an unsigned number from its
    first 8 hex digits; the row trains when that number modulo 100 is below
    `train_pct`.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)
    return F.when(bucket < F.lit(train_pct), F.lit("train")).otherwise(F.lit("test"))


def random_split(seed: int = 42, train_fraction: float = 0.8) -> Column:
    """'train' or 'test' at random, unstratified, in one pass over the rows."""
    return F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Training and test frames.

    Without `key`, an approximate random split (membership can change with
    the data layout). With `key`, the keyed hash split above, which is
    reproducible anywhere.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    pct = round(100 * weights[0] / sum(weights))
    side = keyed_split(key, seed, pct)
    return df.where(side == "train"), df.where(side == "test")


# Random forests draw their samples by partition, so the number of partitions is part of a
# model's settings. It follows the number of rows and not the cluster's size.
LEAST_TRAINING_PARTITIONS = 16
ROWS_PER_TRAINING_PARTITION = 100_000


def training_partitions(rows: int) -> int:
    """The partitions in which as many training rows are laid out by default."""
    return max(LEAST_TRAINING_PARTITIONS, -(-rows // ROWS_PER_TRAINING_PARTITION))


def training_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The rows in an order and `partitions` (by default, see above) that depend on their values alone.

    Models whose fitting draws on the layout are thus the same for the same rows, on any cluster.
    """
    partitions = partitions or training_partitions(df.count())
    place = F.xxhash64(*df.columns)
    return df.repartition(partitions, place).sortWithinPartitions(place, *df.columns)


def logistic_classifier(max_iter: int = 20, reg: float = 0.01) -> LogisticRegression:
    """Binary logistic regression: L2 penalty `reg`, an intercept, threshold 0.5."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)


def forest_classifier(trees: int = 100, seed: int = 42, depth: int = 5) -> RandomForestClassifier:
    """Random forest: Gini impurity, 32 bins, depth 5 by default."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, seed=seed, maxDepth=depth
    )


def fit_pipeline(
    train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], classifier, partitions: int | None = None
) -> PipelineModel:
    """Fit the feature stages and `classifier` on training rows only.

    The training rows are laid out by value (see `training_layout`) and kept cached while the
    stages make their passes over them, then released.
    """
    with cached(training_layout(train, partitions)) as rows:
        return Pipeline(stages=feature_stages(categorical, numeric) + [classifier]).fit(rows)


def score(model, df: DataFrame) -> DataFrame:
    """Add rawPrediction, probability and prediction."""
    return model.transform(df)


def positive_probability(col: str = "probability") -> Column:
    """Predicted chance of label 1, from a probability vector."""
    return as_array(col)[1]


def area_under(scored: DataFrame, metric: str, score_col: str = "score", label: str = "label", bins: int = 1000) -> float:
    """Area under the ROC ("areaUnderROC") or PR ("areaUnderPR") curve.

    Spark's evaluator groups the sorted scores into at most about `bins`
    points; `bins=0` uses every distinct score.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName=metric, numBins=bins
    )
    return evaluator.evaluate(scored)


def compare_models(
    train: DataFrame,
    test: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    classifiers: Mapping[str, object],
    prefer: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Fit the features once on `train`, fit every classifier on them, and score all
    on the same `test` rows.

    One row per model: exact auc_roc and auc_pr from positive-class scores, and
    `best` for the highest auc_roc (ties go to `prefer`, else to the first model).
    """
    spark = train.sparkSession
    results = []
    with cached(training_layout(train, partitions)) as rows:
        features = fit_features(rows, categorical, numeric)
        with cached(features.transform(rows).select("features", "label")) as fitted_train, cached(
            features.transform(test).select("features", "label")
        ) as fitted_test:
            for name, classifier in classifiers.items():
                model = classifier.fit(fitted_train)
                scored = model.transform(fitted_test).select(
                    positive_probability().alias("score"), F.col("label").cast("double").alias("label")
                )
                results.append(
                    (name, area_under(scored, "areaUnderROC", bins=0), area_under(scored, "areaUnderPR", bins=0))
                )
    names = [r[0] for r in results]
    preferred = prefer if prefer in names else names[0]
    top = max(r[1] for r in results)
    winner = preferred if dict((r[0], r[1]) for r in results)[preferred] == top else next(
        r[0] for r in results if r[1] == top
    )
    rows = [(n, roc, pr, n == winner) for n, roc, pr in results]
    return spark.createDataFrame(rows, "model string, auc_roc double, auc_pr double, best boolean")


def cross_validated_areas(
    train: DataFrame,
    key: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    penalties: Sequence[float],
    max_iter: int = 20,
    folds: int = 5,
    partitions: int | None = None,
) -> dict[float, float]:
    """Mean exact ROC AUC of a logistic regression for each L2 penalty, over `folds` folds.

    A hash of `key` puts each row into its fold. The rows are read and laid out once
    for all folds. Feature stages are fitted once per fold, on the rows outside it, and
    serve all penalties. Folds run side by side, as most of their jobs are too short to
    fill a cluster.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(folds)).alias("_fold")
    laid_out = training_layout(train, partitions).select(fold, *categorical, *numeric, "label")
    classifier = logistic_classifier(max_iter)
    settings = [{classifier.regParam: penalty} for penalty in penalties]

    @inheritable_thread_target(train.sparkSession)
    def areas(held_out: int) -> list[float]:
        rows = laid_out.where(F.col("_fold") != held_out)
        features = fit_features(rows, categorical, numeric)
        with cached(features.transform(rows).select("features", "label")) as fitted:
            models = classifier.fit(fitted, settings)
        tests = features.transform(laid_out.where(F.col("_fold") == held_out)).select("features", "label")
        with cached(tests) as tests:
            return [held_out_area(model.transform(tests)) for model in models]

    with cached(laid_out), ThreadPool(folds) as pool:
        by_fold = pool.map(areas, range(folds))
    return {penalty: sum(found) / folds for penalty, found in zip(penalties, zip(*by_fold))}


def held_out_area(scored: DataFrame) -> float:
    """Exact area under the ROC curve of rows that a model has scored."""
    label = F.col("label").cast("double").alias("label")
    return area_under(scored.select(positive_probability().alias("score"), label), "areaUnderROC", bins=0)


def rates_by_group(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How often predictions are right or wrong about each value of each attribute.

    One row per (attribute, group_value): num_records, actual_positive,
    predicted_positive, and the shares of positive and of negative records that
    are predicted positive, null where there are no such records.
    """
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes]))
    positive, predicted = F.col("label") == 1, F.col("prediction") == 1
    counts = (
        scored.select(groups.alias("g"), "label", "prediction")
        .groupBy("g.attribute", "g.group_value")
        .agg(
            F.count("*").alias("num_records"),
            F.count_if(positive).alias("actual_positive"),
            F.count_if(predicted).alias("predicted_positive"),
            F.count_if(positive & predicted).alias("hits"),
        )
    )
    false_alarms = F.col("predicted_positive") - F.col("hits")
    return counts.select(
        "attribute",
        "group_value",
        "num_records",
        "actual_positive",
        "predicted_positive",
        F.try_divide("hits", "actual_positive").alias("true_positive_rate"),
        F.try_divide(false_alarms, F.col("num_records") - F.col("actual_positive")).alias("false_positive_rate"),
    )
