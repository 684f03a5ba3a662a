"""Flatten feed records to the stored table schemas, before any merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import alias_columns
from downrange.functions.dates import date_parts, epoch_seconds
from downrange.jobs import job
from downrange.schemas import LAUNCH_DATES, LAUNCHES
from downrange.sources.feeds import (
    LAUNCH_RECORDS,
    PAYLOAD_RECORDS,
    ROCKET_RECORDS,
    has_launch_id,
)

# The launch record fields needed to build a ``launches`` row.
LAUNCH_FIELDS = (
    *(
        field.column
        for field in LAUNCH_RECORDS.fields
        if field.column in LAUNCHES.columns
    ),
    "date_utc",
    "date_precision",
)


def launch_rows(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project parsed launch records to ``extra_columns`` plus the ``launches`` columns."""
    derived_columns = {
        "date_key": F.col("id"),
        **date_parts("date_utc", "date_precision"),
    }
    return records_df.withColumns(derived_columns).select(
        *extra_columns, *LAUNCHES.columns
    )


def select_launch_dates(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project parsed launch records to ``extra_columns`` plus the ``launch_dates`` columns."""
    return records_df.withColumnRenamed("id", "launch_id").select(
        *extra_columns, *LAUNCH_DATES.columns
    )


def core_rows(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed launch records into one row per core, with its array index as ``pos``."""
    cores_df = records_df.select(
        *extra_columns, "id", F.posexplode("cores").alias("pos", "core")
    )
    return cores_df.select(
        *extra_columns, "pos", F.col("id").alias("launch_id"), "core.*"
    )


@job
def flatten_rockets(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each rocket record into a ``rockets`` row, keyed by ``seq``."""
    return ROCKET_RECORDS.read(spark, folder)


@job
def flatten_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each launch record into a ``launches`` row, keyed by ``seq``."""
    return launch_rows(LAUNCH_RECORDS.read(spark, folder, *LAUNCH_FIELDS), "seq")


@job
def project_launch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Project each launch record's raw date fields into a ``launch_dates`` row."""
    _, *date_fields = LAUNCH_DATES.columns
    return select_launch_dates(
        LAUNCH_RECORDS.read(spark, folder, "id", *date_fields), "seq"
    )


@job
def explode_launch_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each launch record's ``cores`` array into one child row per element.

    A null element yields a row with null attributes; a missing or empty array yields no rows.
    """
    return core_rows(LAUNCH_RECORDS.read(spark, folder, "id", "cores"), "seq")


@job
def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each payload record that has a launch id into a ``payloads`` row."""
    return PAYLOAD_RECORDS.read(spark, folder).where(has_launch_id())


@job
def date_parts_by_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return each launch record's date parts, truncated to its precision, and epoch seconds.

    A launch scheduled with quarter precision still has a full timestamp, but only the
    year is reliable. An invalid date string makes all four values null.
    """
    return LAUNCH_RECORDS.read(
        spark, folder, "id", "date_utc", "date_precision"
    ).select(
        "seq",
        F.col("id").alias("launch_id"),
        *alias_columns(date_parts("date_utc", "date_precision")),
        epoch_seconds("date_utc").alias("epoch_seconds"),
    )
