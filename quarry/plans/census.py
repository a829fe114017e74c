"""Census-income jobs: preparation, category profiles, features, models and joins.

Every job is a function (spark, data_dir) -> DataFrame reading `census_income`
from a folder of tables. `*_SQL` constants restate a job's result in DuckDB SQL
over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.trips import binary_label, modulo_key
from quarry.operators.cleaning import class_distribution, trim_strings
from quarry.operators.features import (
    as_array,
    category_indexes,
    category_rates,
    feature_names,
    fit_features,
    numeric_profile,
)
from quarry.operators.joins import join_inner, join_inner_broadcast
from quarry.operators.layout import rebalance
from quarry.operators.models import (
    compare_models,
    cross_validated_areas,
    fit_pipeline,
    forest_classifier,
    held_out_area,
    keyed_split,
    logistic_classifier,
    positive_probability,
    random_split,
    rates_by_group,
    train_test_split,
)
from quarry.plans.duckdb_sql import pct
from quarry.sources.files import read_csv_inferred, read_table
from quarry.sources.lookups import inline_lookup
from quarry.sources.schemas import (
    CENSUS_CATEGORICAL,
    CENSUS_COLUMNS,
    CENSUS_NUMERIC,
    CENSUS_POSITIVE,
    CENSUS_TARGET,
)

SPLIT_SEED = 42


def load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_income")


def load_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_strings(load_census(spark, data_dir))


def with_label(trimmed: DataFrame) -> DataFrame:
    """Add label = 1 for exactly '>50K' after trimming, 0 otherwise, null on null."""
    return trimmed.withColumn("label", binary_label(CENSUS_TARGET, CENSUS_POSITIVE))


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(load_trimmed(spark, data_dir))


# ---------------------------------------------------------------- DuckDB stages


def _trim_sql(c: str) -> str:
    return f"trim({c}, ' ')"


_TRIMMED_SQL = "SELECT " + ", ".join(
    _trim_sql(c) + f" AS {c}" if c in CENSUS_CATEGORICAL + (CENSUS_TARGET,) else c
    for c in CENSUS_COLUMNS
) + " FROM census_income"

_LABELLED_CTE = (
    f"WITH trimmed AS ({_TRIMMED_SQL}), labelled AS ("
    "SELECT *, CAST(income = '>50K' AS INTEGER) AS label FROM trimmed)"
)

_MELTED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, label FROM labelled" for c in CENSUS_CATEGORICAL
)

_INDEX_CTE = (
    _LABELLED_CTE
    + f", melted AS ({_MELTED_SQL}), counts AS (SELECT column_name, value, count(*) AS frequency "
    "FROM melted GROUP BY ALL), idx AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY frequency DESC, value) - 1 AS INTEGER) AS value_index FROM counts)"
)


# ---------------------------------------------------------------- preparation


def census_csv_read(spark: SparkSession, csv_path: str) -> DataFrame:
    """Census records from headerless comma-separated text.

    Types are inferred from the text, columns are named by position, and the
    record id is widened to bigint. Strings keep their spaces and tabs.
    """
    df = read_csv_inferred(spark, csv_path, CENSUS_COLUMNS)
    return df.withColumn("record_id", F.col("record_id").cast("bigint"))


CENSUS_CSV_READ_SQL = "SELECT * FROM census_income"


def census_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census records with leading and trailing spaces trimmed from every string."""
    return load_trimmed(spark, data_dir)


CENSUS_TRIMMED_SQL = _TRIMMED_SQL


def census_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, trimmed income and its binary label."""
    return load_labelled(spark, data_dir).select("record_id", "income", "label")


CENSUS_LABELLED_SQL = _LABELLED_CTE + " SELECT record_id, income, label FROM labelled"


def income_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per income label and each label's share of all records."""
    return class_distribution(load_labelled(spark, data_dir), "label")


INCOME_CLASS_DISTRIBUTION_SQL = _LABELLED_CTE + f"""
SELECT label, count, {pct('count', 'total')} AS percentage
FROM (SELECT label, count(*) AS count, sum(count(*)) OVER () AS total FROM labelled GROUP BY label)
"""


def census_split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and 'train'/'test' from a hash of the id (seed 42, 80% train)."""
    return load_census(spark, data_dir).select(
        "record_id", keyed_split("record_id", SPLIT_SEED, 80).alias("split")
    )


CENSUS_SPLIT_KEYED_SQL = """
SELECT record_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM census_income
"""


def census_split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and a random 'train' (about 80%) or 'test' side, seed 42."""
    return load_census(spark, data_dir).select(
        "record_id", random_split(SPLIT_SEED, 0.8).alias("split")
    )


def census_rebalanced(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Trimmed census records spread round-robin over exactly `n` partitions."""
    return rebalance(load_trimmed(spark, data_dir), n)


CENSUS_REBALANCED_SQL = _TRIMMED_SQL


# ---------------------------------------------------------------- category profiles


def census_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every categorical column with its frequency and index."""
    return category_indexes(load_trimmed(spark, data_dir), CENSUS_CATEGORICAL).select(
        "column_name", "value", "frequency", "value_index"
    )


CENSUS_CATEGORY_INDEXES_SQL = _INDEX_CTE + " SELECT column_name, value, frequency, value_index FROM idx"


def income_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and share of high incomes for every value of every categorical column."""
    return category_rates(load_labelled(spark, data_dir), CENSUS_CATEGORICAL)


INCOME_RATE_BY_CATEGORY_SQL = _LABELLED_CTE + f"""
, melted AS ({_MELTED_SQL})
SELECT column_name, value, num_records, num_positive, {pct('num_positive', 'num_records')} AS positive_pct
FROM (SELECT column_name, value, count(*) AS num_records, count(*) FILTER (WHERE label = 1) AS num_positive
      FROM melted GROUP BY ALL)
"""


# ---------------------------------------------------------------- features


def census_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of every numeric census column."""
    return numeric_profile(load_census(spark, data_dir), CENSUS_NUMERIC)


CENSUS_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count,
       CAST(sum(CAST({c} AS HUGEINT)) AS DOUBLE) / CAST(count({c}) AS DOUBLE) AS mean,
       CASE WHEN count({c}) > 1 THEN sqrt(
         CAST(count({c}) * sum(CAST({c} AS HUGEINT) * {c}) - sum(CAST({c} AS HUGEINT)) * sum(CAST({c} AS HUGEINT)) AS DOUBLE)
         / (CAST(count({c}) AS DOUBLE) * CAST(count({c}) - 1 AS DOUBLE))) END AS stddev
FROM census_income"""
    for c in CENSUS_NUMERIC
)


def census_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator blocks of every categorical column, then the numeric columns.

    Fitted on all records, so every block has one slot per value present.
    """
    trimmed = load_trimmed(spark, data_dir)
    model = fit_features(trimmed, CENSUS_CATEGORICAL, CENSUS_NUMERIC, scaled=False)
    return model.transform(trimmed).select("record_id", as_array("features").alias("features"))


def _block_sql(i: int, c: str) -> str:
    return (
        f"list_transform(range((SELECT count(*) FROM idx WHERE column_name = '{c}')), "
        f"lambda x: CASE WHEN x = i{i}.value_index THEN 1.0 ELSE 0.0 END)"
    )


CENSUS_RAW_FEATURES_SQL = (
    _INDEX_CTE
    + " SELECT t.record_id, CAST("
    + " || ".join(_block_sql(i, c) for i, c in enumerate(CENSUS_CATEGORICAL))
    + " || ["
    + ", ".join(f"CAST(t.{c} AS DOUBLE)" for c in CENSUS_NUMERIC)
    + "] AS DOUBLE[]) AS features FROM trimmed t "
    + " ".join(
        f"LEFT JOIN idx i{i} ON i{i}.column_name = '{c}' AND i{i}.value = t.{c}"
        for i, c in enumerate(CENSUS_CATEGORICAL)
    )
)


def census_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features with every slot divided by its sample standard deviation (not centred)."""
    trimmed = load_trimmed(spark, data_dir)
    model = fit_features(trimmed, CENSUS_CATEGORICAL, CENSUS_NUMERIC, scaled=True)
    return model.transform(trimmed).select("record_id", as_array("features").alias("features"))


# ---------------------------------------------------------------- models


def keyed_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled census records split by the keyed hash of record_id (80% train)."""
    labelled = load_labelled(spark, data_dir)
    return train_test_split(labelled, (0.8, 0.2), SPLIT_SEED, key="record_id")


def _scores(spark: SparkSession, data_dir: str, classifier) -> DataFrame:
    train, test = keyed_train_test(spark, data_dir)
    model = fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, classifier)
    return model.transform(test).select(
        "record_id",
        "label",
        positive_probability().alias("probability"),
        F.col("prediction"),
    )


def income_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (20 iterations, L2 0.01) fitted on keyed training records,
    scoring the test records."""
    return _scores(spark, data_dir, logistic_classifier(20, 0.01))


def income_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, seed 42, depth 5) fitted on keyed training records,
    scoring the test records."""
    return _scores(spark, data_dir, forest_classifier(100, SPLIT_SEED))


def income_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of every feature slot of the logistic model, then the intercept.

    Columns: term_index (-1 for the intercept), term (slot name), coefficient.
    """
    train, _ = keyed_train_test(spark, data_dir)
    model = fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, logistic_classifier(20, 0.01))
    # Slot names live on the assembled vector; scaling keeps the slots but not the names.
    names = feature_names(model.transform(train), "raw_features")
    lr = model.stages[-1]
    rows = [(i, names[i] if i < len(names) else f"slot_{i}", float(v)) for i, v in enumerate(lr.coefficients)]
    rows.append((-1, "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term_index int, term string, coefficient double")


_INPUT_PARAMS = ("inputCols", "inputCol", "featuresCol")
_OUTPUT_PARAMS = ("outputCols", "outputCol", "rawPredictionCol", "probabilityCol", "predictionCol")


def _params(stage, names) -> list[str]:
    values: list[str] = []
    for name in names:
        if stage.hasParam(name) and stage.isDefined(stage.getParam(name)):
            v = stage.getOrDefault(stage.getParam(name))
            values.extend(v if isinstance(v, (list, tuple)) else [v])
    return values


def income_model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered stages of the fitted logistic income model.

    Columns: stage_index, stage (class name), input_cols, output_cols, and
    fitted (what the stage learned from the training rows, when it learns).
    """
    train, _ = keyed_train_test(spark, data_dir)
    model = fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, logistic_classifier(20, 0.01))
    rows = []
    for i, stage in enumerate(model.stages):
        rows.append(
            (i, type(stage).__name__, _params(stage, _INPUT_PARAMS), _params(stage, _OUTPUT_PARAMS), _fitted(stage))
        )
    return spark.createDataFrame(
        rows,
        "stage_index int, stage string, input_cols array<string>, output_cols array<string>, fitted string",
    )


def _fitted(stage) -> str | None:
    # A short description of what a fitted stage learned from the training rows.
    if hasattr(stage, "labelsArray"):
        labels = stage.labelsArray
        return f"{sum(len(x) for x in labels)} values over {len(labels)} columns"
    if hasattr(stage, "categorySizes"):
        sizes = stage.categorySizes
        dropped = len(sizes) if stage.getDropLast() else 0
        return f"{sum(sizes) - dropped} indicator slots"
    if hasattr(stage, "std") and hasattr(stage, "mean"):
        return f"{len(stage.std)} slots scaled"
    if hasattr(stage, "coefficients") and hasattr(stage, "intercept"):
        return f"{stage.numFeatures} coefficients and an intercept"
    return None


def compare_income_models(spark: SparkSession, csv_path: str) -> DataFrame:
    """Logistic regression against random forest on census records read from CSV.

    Records are read from headerless text (types inferred, columns named by
    position), trimmed and labelled, then split at random 80/20 (seed 42).
    Features are fitted once on the training side; both models are scored on
    the same test rows by ROC AUC and PR AUC. Logistic regression wins ties.
    """
    labelled = with_label(trim_strings(census_csv_read(spark, csv_path)))
    train, test = train_test_split(labelled, (0.8, 0.2), SPLIT_SEED)
    return compare_models(
        train,
        test,
        CENSUS_CATEGORICAL,
        CENSUS_NUMERIC,
        {
            "logistic_regression": logistic_classifier(20, 0.01),
            "random_forest": forest_classifier(100, SPLIT_SEED),
        },
        prefer="logistic_regression",
    )


def income_model_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the logistic income model is right or wrong about each sex and race,
    on the test records."""
    train, test = keyed_train_test(spark, data_dir)
    model = fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, logistic_classifier(20, 0.01))
    return rates_by_group(model.transform(test), ["sex", "race"])


PENALTIES = (0.0001, 0.001, 0.01, 0.1)


def tune_income_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Choose the L2 penalty of the logistic income model by cross-validation.

    The penalty with the highest mean area over five folds of the training records
    wins, the larger one on a tie. The model with it is fitted on all training
    records, measured on the test records, and saved at `model_path` with its
    feature stages; it replaces a model saved there before.
    """
    train, test = keyed_train_test(spark, data_dir)
    areas = cross_validated_areas(train, "record_id", CENSUS_CATEGORICAL, CENSUS_NUMERIC, PENALTIES)
    best = max(PENALTIES, key=lambda penalty: (areas[penalty], penalty))
    model = fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, logistic_classifier(20, best))
    model.write().overwrite().save(model_path)
    area = held_out_area(model.transform(test))
    rows = [(penalty, areas[penalty], penalty == best, area if penalty == best else None) for penalty in PENALTIES]
    return spark.createDataFrame(rows, "reg_param double, mean_auc_roc double, chosen boolean, test_auc_roc double")


# ---------------------------------------------------------------- lookup joins


def _age_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled(spark, data_dir).select(
        "record_id", modulo_key("age", 100).alias("id"), F.coalesce(F.col("label"), F.lit(0)).alias("label")
    )


def age_category_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census record joined to a 100-row category lookup on age % 100;
    the join strategy is left to Spark."""
    joined = join_inner(_age_probe(spark, data_dir), inline_lookup(spark, 100), "id")
    return joined.select("record_id", "id", "category", "label")


def age_category_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with the (size-checked) lookup copied whole to every task."""
    joined = join_inner_broadcast(_age_probe(spark, data_dir), inline_lookup(spark, 100), "id")
    return joined.select("record_id", "id", "category", "label")


AGE_CATEGORY_JOIN_SQL = _LABELLED_CTE + """
SELECT record_id, CAST(age % 100 AS BIGINT) AS id, 'category_' || CAST(age % 100 AS VARCHAR) AS category, label
FROM labelled WHERE age % 100 BETWEEN 0 AND 99
"""

