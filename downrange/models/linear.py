"""Ridge-regularised linear models fitted on pre-aggregated training data.

Rows with identical features are aggregated into one weighted row before fitting. With coarse
features the aggregate stays small regardless of table size, so the table is scanned once to
fit and once to score. Features are hashed, so no vocabulary is built and a null or unseen
value contributes nothing to the prediction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, alias_columns, clamp, to_column
from downrange.models.roles import train_rows
from downrange.workspace import materialize

HASHED_FEATURES = 2**14
MAX_ITERATIONS = 30
TOLERANCE = 1e-4

# L2 regularisation strength, expressed as an equivalent number of training rows.
PRIOR_STRENGTH = 3.0

_MIN_PROBABILITY = 1e-6

# Log-scale predictions are grouped into a small number of bins of this width.
_BIN_WIDTH = 0.1
_MAX_BIN = 1_000
_TRUSTED_BIN_ROWS = 30

Features = Mapping[str, Column]


def categorical_feature(value: ColumnOrName) -> Column:
    """Build a categorical feature, treating null as its own category."""
    return F.coalesce(
        F.concat(F.lit("="), to_column(value).cast("string")), F.lit("unknown")
    )


def magnitude(value: ColumnOrName, steps_per_doubling: int = 1) -> Column:
    """Build a categorical feature by binning the value on a log scale."""
    return categorical_feature(
        F.floor(steps_per_doubling * F.log2(clamp(value, 0, 1e18)))
    )


def trend_feature(year: ColumnOrName) -> Column:
    """Build a linear trend feature from the year, scaled to about -1 to 1."""
    return (clamp(year, 1950, 2100) - 2016) / 8


def with_probability(df: DataFrame, event: Column, features: Features) -> DataFrame:
    """Add ``estimate``: the event's probability by logistic regression, strictly between 0 and 1.

    The estimate is null if no row has the role ``train``.
    """
    label = event.cast("double").alias("label")
    train_df = train_rows(df).groupBy(*alias_columns(features), label).count()
    probability = clamp(
        vector_to_array("probability")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return _fit_and_score(
        LogisticRegression(family="binomial"), train_df, df, features, probability
    )


def with_mean(df: DataFrame, target: Column, features: Features) -> DataFrame:
    """Add ``estimate``: the least-squares prediction of the target; null without training rows."""
    train_df = (
        train_rows(df)
        .groupBy(*alias_columns(features))
        .agg(F.avg(target).alias("label"), F.count("*").alias("count"))
    )
    regression = LinearRegression(solver="l-bfgs")
    return _fit_and_score(regression, train_df, df, features, F.col("prediction"))


def with_median(df: DataFrame, target: str, features: Features) -> DataFrame:
    """Add ``estimate``: the predicted median of a non-negative target; null without training rows.

    Rows are binned by the prediction of a log-linear model, and each bin predicts the median
    of its training rows. Unlike a mean, this is robust to long-tailed and zero-inflated
    targets. The fewer training rows a bin has, the more its median is shrunk towards the
    linear model's prediction.
    """
    log_estimate = clamp("estimate", 0, _MAX_BIN * _BIN_WIDTH)
    bin_index = F.floor(log_estimate / _BIN_WIDTH)
    binned_df = with_mean(df, F.log1p(target), features).withColumn("band", bin_index)
    medians_df = (
        train_rows(binned_df)
        .groupBy("band")
        .agg(
            F.percentile_approx(target, 0.5, 1000).alias("median"),
            F.count("*").alias("size"),
        )
    )
    weight = F.least(F.zeroifnull("size") / _TRUSTED_BIN_ROWS, F.lit(1.0))
    blended_estimate = weight * F.zeroifnull("median") + (1 - weight) * F.expm1(
        log_estimate
    )
    return binned_df.join(F.broadcast(medians_df), "band", "left").select(
        *df.columns, blended_estimate.alias("estimate")
    )


def _fit_and_score(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    df: DataFrame,
    features: Features,
    estimate: Column,
) -> DataFrame:
    """Fit on the weighted ``train_df``, then add ``estimate`` to ``df`` from the model's output."""
    train_df = materialize(train_df)
    train_count = train_df.agg(F.sum("count")).first()[0]
    if not train_count:
        return df.withColumn("estimate", F.lit(None).cast("double"))
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    model = estimator.setParams(
        weightCol="count",
        regParam=PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(hasher.transform(train_df))
    scored_df = model.transform(
        hasher.transform(df.select("*", *alias_columns(features)))
    )
    return scored_df.select(*df.columns, estimate.alias("estimate"))
