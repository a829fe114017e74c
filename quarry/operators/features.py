"""Feature engineering for tabular classification, on Spark ML stages.

The encoding is: each categorical column becomes an indicator block over the
values seen when fitting (most frequent value first, ties alphabetical), then
the numeric columns follow as they are; optionally every slot is divided by
its sample standard deviation without centring.

Indexers are fitted with an extra "unseen" index k (k = number of fitted
values), and the encoder drops the last slot, so a block has width k and an
unseen or null value encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.measures import percentage

INDEX_SUFFIX = "_idx"
ONE_HOT_SUFFIX = "_ohe"


def index_categories(cols: Sequence[str], suffix: str = INDEX_SUFFIX) -> StringIndexer:
    """`<col>_idx` for every column, by descending frequency; unseen and null map to k."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[c + suffix for c in cols],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def one_hot(cols: Sequence[str], suffix: str = ONE_HOT_SUFFIX) -> OneHotEncoder:
    """`<col>_ohe` indicator vectors of width k from `<col>_idx` (unseen -> all zeros)."""
    return OneHotEncoder(
        inputCols=[c + INDEX_SUFFIX for c in cols],
        outputCols=[c + suffix for c in cols],
        dropLast=True,
    )


def assemble_features(
    categorical: Sequence[str], numeric: Sequence[str], out: str = "raw_features"
) -> VectorAssembler:
    """One vector: the indicator blocks in column order, then the numeric columns."""
    return VectorAssembler(
        inputCols=[c + ONE_HOT_SUFFIX for c in categorical] + list(numeric), outputCol=out
    )


def scale_features(inp: str = "raw_features", out: str = "features") -> StandardScaler:
    """Divide every slot by its sample standard deviation; no centring; constant slots -> 0."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def feature_stages(
    categorical: Sequence[str], numeric: Sequence[str], scaled: bool = True
) -> list:
    """The four feature stages (three without scaling), in order."""
    stages = [
        index_categories(categorical),
        one_hot(categorical),
        assemble_features(categorical, numeric, "raw_features" if scaled else "features"),
    ]
    if scaled:
        stages.append(scale_features())
    return stages


def fit_features(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], scaled: bool = True
) -> PipelineModel:
    """Fit the feature stages on `df` (training rows only, when training a model)."""
    return Pipeline(stages=feature_stages(categorical, numeric, scaled)).fit(df)


def as_array(col: str | Column) -> Column:
    """An ML vector column as array<double>."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")


def melt_categories(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (record, categorical column): `extra` columns, column_name, value."""
    return df.unpivot(list(extra), list(cols), "column_name", "value")


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per categorical column, every value with its frequency and index.

    value_index 0 is the most frequent value; equal frequencies are ordered by
    value (binary string order). Values are counted map-side first, so only
    one row per distinct (column, value) is shuffled; the index window then
    runs over a column's distinct values only. A column's vocabulary therefore
    sits in one task, the same bound a fitted indexer needs, since it keeps
    every label in its model.
    """
    counts = (
        melt_categories(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("value_index", (F.row_number().over(order) - 1).cast("int"))


def feature_names(df: DataFrame, col: str) -> list[str]:
    """Slot names of a vector column, from the metadata Spark ML attaches to it."""
    attrs = df.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a.get("name", f"slot_{a['idx']}")
    return [names[i] for i in sorted(names)]


def category_rates(df: DataFrame, cols, label: str = "label") -> DataFrame:
    """Per (column_name, value): records, positives and the positive percentage."""
    counts = (
        melt_categories(df, cols, [label])
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("num_records"),
            F.count(F.when(F.col(label) == 1, F.lit(1))).alias("num_positive"),
        )
    )
    return counts.withColumn("positive_pct", percentage("num_positive", "num_records"))


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per integer column: column_name, count, mean and sample standard deviation.

    These are the statistics a scaler fits. The sums of values and of squares
    are exact (decimal integers), so the result does not depend on the order
    rows are added in; each statistic is one final division (and square root).
    Columns must hold integers.
    """
    big = "decimal(38,0)"
    melted = df.unpivot([], [c for c in cols], "column_name", "value").where(F.col("value").isNotNull())
    sums = melted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("value").cast(big)).alias("s1"),
        F.sum((F.col("value").cast(big) * F.col("value").cast(big))).alias("s2"),
    )
    n = F.col("count").cast(big)
    spread = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    return sums.select(
        "column_name",
        "count",
        (F.col("s1").cast("double") / F.col("count").cast("double")).alias("mean"),
        F.when(
            F.col("count") > 1,
            F.sqrt(spread / (F.col("count").cast("double") * (F.col("count") - 1).cast("double"))),
        ).alias("stddev"),
    )
