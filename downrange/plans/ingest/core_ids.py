"""Surrogate keys for ``launch_cores``, allocated sequentially and never reused."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.files import Files
from downrange.operators.ordered import RunningSum, add_window_columns
from downrange.plans.ingest.flatten import core_rows
from downrange.schemas import LAUNCH_CORES
from downrange.sources.tables import read_or_empty

_COUNTER_FILE = "last_core_id.txt"


def read_last_core_id(spark: SparkSession, folder: str | None) -> int:
    """Return the high-water mark of the ids allocated for the tables in ``folder``.

    Rows can be deleted, so the maximum stored id may be lower. It is used as a fallback
    only for tables that this library has not loaded into yet.
    """
    files = Files(spark)
    if folder is not None and files.exists(f"{folder}/{_COUNTER_FILE}"):
        return int(files.read_text(f"{folder}/{_COUNTER_FILE}"))
    return read_or_empty(spark, folder, LAUNCH_CORES).agg(F.max("id")).first()[0] or 0


def write_last_core_id(spark: SparkSession, folder: str, last_id: int) -> None:
    """Write the id high-water mark alongside the tables for the next load."""
    Files(spark).create_text(f"{folder}/{_COUNTER_FILE}", str(last_id))


def count_cores(records_df: DataFrame) -> int:
    """Count the cores in parsed launch records, each of which consumes one id."""
    return records_df.agg(F.sum(F.size("cores"))).first()[0] or 0


def assign_core_ids(
    records_df: DataFrame, retained_df: DataFrame, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``launch_cores`` rows for ``retained_df``, with new ids and their ``seq``.

    Ids after ``last_id`` are allocated in order to all cores in ``records_df``, so launch
    records that were not retained leave gaps in the sequence.
    """
    core_counts_df = records_df.select(
        *order_by, F.size("cores").alias("core_count")
    ).where("core_count > 0")
    first_ids_df = add_window_columns(
        core_counts_df, [], order_by, through=RunningSum("core_count")
    ).select(
        "seq", (last_id + F.col("through") - F.col("core_count") + 1).alias("first_id")
    )
    return (
        core_rows(retained_df.join(first_ids_df, "seq"), "seq", "first_id")
        .withColumn("id", F.col("first_id") + F.col("pos"))
        .select(*LAUNCH_CORES.traced.columns)
    )
