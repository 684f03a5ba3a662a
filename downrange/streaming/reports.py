"""Streaming reports in which an updated record retracts its previous version's contribution.

Each job keeps the latest version of every record in state and sums the signed changelog in a
streaming aggregation. A micro-batch writes only the totals that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import days_between, parse_local_date
from downrange.functions.labels import parse_labels
from downrange.functions.ratios import percent
from downrange.jobs import job
from downrange.operators.ordered import PreviousValue, add_window_columns
from downrange.plans.facts import COMPLETED
from downrange.schemas import Table
from downrange.sources.feeds import LAUNCH_RECORDS, PAYLOAD_RECORDS, has_launch_id
from downrange.streaming.live import CATCH_UP, LiveFolder, LiveTable, Pace
from downrange.streaming.state import latest_row_changelog, build_stream_session
from downrange.workspace import new_scratch_path, materialize_if_needed

YEAR_TOTALS = LiveTable(
    Table("year_totals", {"year": "INT", "failures": "BIGINT", "total": "BIGINT"}),
    key=("year",),
)
CUSTOMER_TOTALS = LiveTable(
    Table("customer_totals", {"customer": "STRING", "payload_count": "BIGINT"}),
    key=("customer",),
)
CORE_FLIGHTS = LiveTable(
    Table(
        "core_flights",
        {"core_id": "STRING", "date_unix": "BIGINT", "flights": "BIGINT"},
    ),
    key=("core_id", "date_unix"),
)


@job
def stream_failure_rate_by_year(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain the failure rate per year, applying corrections to earlier launches."""
    raw = LAUNCH_RECORDS.stream(
        build_stream_session(spark), folder, pace.files_per_batch
    )
    records = LAUNCH_RECORDS.parse(raw, "id", "date_utc", "upcoming", "success").select(
        "id",
        "seq",
        F.year(parse_local_date("date_utc")).alias("year"),
        "upcoming",
        "success",
    )
    failure_delta = F.when(F.col("success") == 0, F.col("sign")).otherwise(0)
    totals = (
        latest_row_changelog(records.where("id IS NOT NULL"), "id", "seq")
        .where(COMPLETED)
        .groupBy("year")
        .agg(F.sum(failure_delta).alias("failures"), F.sum("sign").alias("total"))
    )
    sink = LiveFolder(spark, output or new_scratch_path(spark, "stream"))
    yearly_totals = sink.mirror(totals, YEAR_TOTALS, pace).where("total > 0")
    return yearly_totals.select(
        "year",
        "failures",
        (F.col("total") - F.col("failures")).alias("successes"),
        "total",
        percent("failures", "total").alias("failure_rate_pct"),
    )


@job
def stream_customer_counts(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain payload counts per customer, retracting the previous version of updated payloads."""
    raw = PAYLOAD_RECORDS.stream(
        build_stream_session(spark), folder, pace.files_per_batch
    )
    # A record without an id can never be updated, so use its seq as the key.
    key = F.coalesce(F.concat(F.lit("id "), "id"), F.concat(F.lit("seq "), "seq"))
    records = (
        PAYLOAD_RECORDS.parse(raw, "id", "launch_id", "customers_json")
        .where(has_launch_id())
        .select(
            key.alias("id"), "seq", parse_labels("customers_json").alias("customers")
        )
    )
    totals = (
        latest_row_changelog(records, "id", "seq")
        .select(F.explode("customers").alias("customer"), "sign")
        .groupBy("customer")
        .agg(F.sum("sign").alias("payload_count"))
    )
    sink = LiveFolder(spark, output or new_scratch_path(spark, "stream"))
    return sink.mirror(totals, CUSTOMER_TOTALS, pace).where("payload_count > 0")


@job
def stream_core_turnaround(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain flight counts and turnaround per core, handling out-of-order and updated launches.

    Flights are counted per core and second, so a heavily reused core spans many small keys and no
    micro-batch rescans its history. :func:`read_live_turnaround` computes the gaps from that table.
    """
    raw = LAUNCH_RECORDS.stream(
        build_stream_session(spark), folder, pace.files_per_batch
    )
    records = LAUNCH_RECORDS.parse(raw, "id", "date_unix", "cores").select(
        "id", "seq", "date_unix", F.col("cores.core_id").alias("core_ids")
    )
    flight_counts = (
        latest_row_changelog(records.where("id IS NOT NULL"), "id", "seq")
        .select(F.explode("core_ids").alias("core_id"), "date_unix", "sign")
        .dropna()
        .groupBy(*CORE_FLIGHTS.key)
        .agg(F.sum("sign").alias("flights"))
    )
    output = output or new_scratch_path(spark, "stream")
    LiveFolder(spark, output).mirror(flight_counts, CORE_FLIGHTS, pace)
    return read_live_turnaround(spark, output)


def read_live_turnaround(spark: SparkSession, output: str) -> DataFrame:
    """Return the current result of :func:`stream_core_turnaround`, even while it is running."""
    flight_counts = LiveFolder(spark, output).read(CORE_FLIGHTS).where("flights > 0")
    with_previous = add_window_columns(
        materialize_if_needed(flight_counts),
        ["core_id"],
        ["date_unix"],
        before=PreviousValue("date_unix"),
    )
    gap_days = F.when(F.col("flights") > 1, 0.0).otherwise(
        days_between("before", "date_unix")
    )
    span_days = days_between(F.min("date_unix"), F.max("date_unix"))
    return with_previous.groupBy("core_id").agg(
        F.sum("flights").alias("flights"),
        F.max("date_unix").alias("last_unix"),
        F.try_divide(span_days, F.sum("flights") - 1).alias("mean_gap_days"),
        F.min(gap_days).alias("min_gap_days"),
    )
