"""Exact percentiles computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, to_column
from downrange.operators.ordered import GroupSum, RunningSum, add_window_columns
from downrange.workspace import materialize_if_needed


def compute_exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value: ColumnOrName, **quantiles: float
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and each named quantile per group.

    Null values count only in ``row_count``. Quantile p is linearly interpolated at the
    zero-based position p * (value_count - 1) of the sorted values.
    """
    histogram_df = (
        df.groupBy(*group_by, to_column(value).alias("value"))
        .count()
        .withColumn(
            "weight", F.when(F.col("value").isNull(), 0).otherwise(F.col("count"))
        )
    )
    ranked_df = add_window_columns(
        materialize_if_needed(histogram_df),
        group_by,
        ["value"],
        through=RunningSum("weight"),
        total=GroupSum("weight"),
    )
    return ranked_df.groupBy(*group_by).agg(
        F.sum("count").alias("row_count"),
        F.sum("weight").alias("value_count"),
        F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias(
            "mean"
        ),
        *(
            _interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _interpolate_percentile(quantile: float) -> Column:
    position = quantile * (F.col("total") - 1)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _value_at(index: Column) -> Column:
    running_count = F.col("through")
    return F.max(
        F.when(
            index.between(running_count - F.col("weight"), running_count - 1),
            F.col("value"),
        )
    )
