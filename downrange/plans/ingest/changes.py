"""Change detection for the launch feed: against stored rows and between consecutive records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import days_between
from downrange.jobs import job
from downrange.operators.ordered import (
    GroupSum,
    PreviousValue,
    RunningSum,
    add_window_columns,
)
from downrange.plans.ingest.merges import read_valid_launches
from downrange.schemas import LAUNCHES
from downrange.sources.feeds import LAUNCH_RECORDS
from downrange.sources.tables import read_table
from downrange.workspace import materialize_if_needed

COMPARED_FIELDS = (
    "name",
    "flight_number",
    "date_unix",
    "rocket",
    "launchpad",
    "success",
    "upcoming",
    "details",
)


@job
def launch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a load: label each incoming launch new, same or changed and list changed fields."""
    compared_struct = F.struct(*COMPARED_FIELDS)
    latest_df = (
        read_valid_launches(spark, folder, *COMPARED_FIELDS)
        .groupBy("id")
        .agg(F.max("seq").alias("seq"), F.max_by(compared_struct, "seq").alias("new"))
    )
    stored_df = read_table(spark, folder, LAUNCHES).select(
        "id", compared_struct.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    changed_field_exprs = (
        F.when(old.isNotNull() & ~F.equal_null(old[name], new[name]), name)
        for name in COMPARED_FIELDS
    )
    status = (
        F.when(old.isNull(), "new")
        .when(F.size("changed_fields") == 0, "same")
        .otherwise("changed")
    )
    return (
        latest_df.join(stored_df, "id", "left")
        .withColumn("changed_fields", F.array_compact(F.array(*changed_field_exprs)))
        .select("id", "seq", status.alias("status"), "changed_fields")
    )


@job
def launch_schedule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each launch's schedule history (SCD Type 2), with each version's slip in days.

    Includes the versions that an upsert overwrites. A record starts a new version when its
    time or precision differs from the previous record, even if it reverts to earlier values.
    """
    records_df = LAUNCH_RECORDS.read(spark, folder, "id", "date_unix", "date_precision")
    schedule = F.struct("date_unix", "date_precision")
    version_starts_df = add_window_columns(
        materialize_if_needed(records_df.where("id IS NOT NULL")),
        ["id"],
        ["seq"],
        before=PreviousValue(schedule),
    ).where(~F.equal_null("before", schedule))
    versions_df = add_window_columns(
        materialize_if_needed(version_starts_df),
        ["id"],
        ["seq"],
        descending=True,
        to_seq=PreviousValue("seq"),
        from_last=RunningSum(F.lit(1)),
        version_count=GroupSum(F.lit(1)),
    )
    return versions_df.select(
        "id",
        (F.col("version_count") - F.col("from_last") + 1).alias("version"),
        "date_unix",
        "date_precision",
        F.col("seq").alias("from_seq"),
        "to_seq",
        days_between("before.date_unix", "date_unix").alias("slip_days"),
    )
