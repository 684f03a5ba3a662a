"""Deterministic splits into train, test and score sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_flight_number(df: DataFrame, has_label: Column) -> DataFrame:
    """Add a ``role`` column that holds out every fifth flight number."""
    return _with_role(df, has_label, held_out=F.col("flight_number") % 5 == 0)


def split_by_id(df: DataFrame, has_label: Column) -> DataFrame:
    """Add a ``role`` column that holds out the ids ending in 0, 1 or 2."""
    return _with_role(
        df, has_label, held_out=F.substring("id", -1, 1).isin("0", "1", "2")
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows, the only rows a model may be fitted on."""
    return df.where("role = 'train'")


def _with_role(df: DataFrame, has_label: Column, held_out: Column) -> DataFrame:
    labelled_role = F.when(held_out, "test").otherwise("train")
    return df.withColumn("role", F.when(has_label, labelled_role).otherwise("score"))
