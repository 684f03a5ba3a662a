"""Filters, joins and measures shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.ratios import percent
from downrange.operators.ordered import WindowFunction, add_window_columns
from downrange.operators.skew import salted_join
from downrange.schemas import LAUNCH_CORES, LAUNCHES
from downrange.sources.tables import read_table
from downrange.workspace import materialize_if_needed

KG_PER_POUND = 0.45359237

COMPLETED = "upcoming = 0 AND success IS NOT NULL"


def read_flown_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Read launches that are no longer upcoming."""
    return read_table(spark, folder, LAUNCHES).where("upcoming = 0")


def read_completed_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Read launches that have flown and have a known outcome."""
    return read_table(spark, folder, LAUNCHES).where(COMPLETED)


def failure_rate() -> list[Column]:
    """Return ``failures``, ``total`` and ``failure_rate_pct`` aggregates for completed launches."""
    failures = F.count_if(F.col("success") == 0)
    total = F.count("*")
    rate = percent(failures, total)
    return [
        failures.alias("failures"),
        total.alias("total"),
        rate.alias("failure_rate_pct"),
    ]


def join_launches(children: DataFrame, launches: DataFrame, *columns: str) -> DataFrame:
    """Inner join core or payload rows to their launches, adding the given launch columns."""
    parents = launches.select(F.col("id").alias("launch_id"), *columns)
    return salted_join(children, parents, "launch_id")


def join_launch_dates(
    launches: DataFrame, dates: DataFrame, *columns: str
) -> DataFrame:
    """Left join launches to their date rows, adding the given columns (null if unmatched)."""
    parents = dates.select(F.col("launch_id").alias("date_key"), *columns)
    return salted_join(launches, parents, "date_key", "left")


def core_flights(
    spark: SparkSession,
    folder: str,
    core_columns: Sequence[str] = (),
    launch_columns: Sequence[str] = (),
    *,
    flown_only: bool = False,
) -> DataFrame:
    """Return core rows with a non-null ``core_id``, joined to launches that have a timestamp.

    The result always includes ``id``, ``core_id``, ``launch_id`` and ``date_unix``.
    """
    cores = (
        read_table(spark, folder, LAUNCH_CORES)
        .where("core_id IS NOT NULL")
        .select("id", "core_id", "launch_id", *core_columns)
    )
    launches = (
        read_flown_launches(spark, folder)
        if flown_only
        else read_table(spark, folder, LAUNCHES)
    )
    dated_launches = launches.where("date_unix IS NOT NULL")
    return materialize_if_needed(
        join_launches(cores, dated_launches, "date_unix", *launch_columns)
    )


def add_core_window_columns(
    flights: DataFrame, *, descending: bool = False, **window_functions: WindowFunction
) -> DataFrame:
    """Add window columns partitioned by ``core_id`` and ordered by launch time, then row id."""
    return add_window_columns(
        flights,
        ["core_id"],
        ["date_unix", "id"],
        descending=descending,
        **window_functions,
    )
