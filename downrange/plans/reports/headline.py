"""The four headline reports: failure rate, core reuse, manufacturers and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import SECONDS_PER_DAY
from downrange.functions.ratios import rounded_ratio
from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.ranking import sort_by_mentions, count_labels, top_n_with_other
from downrange.plans.facts import read_completed_launches, failure_rate, join_launches
from downrange.schemas import LAUNCH_CORES, LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table, write_tables
from downrange.workspace import new_scratch_path

RANKING_LIMIT = 25
CHART_SLICES = 8


@job
def failure_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate of completed launches by year, with a null year sorted first."""
    return (
        read_completed_launches(spark, folder)
        .groupBy("year")
        .agg(*_outcome_aggregates())
        .orderBy("year")
    )


@job
def overall_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate across all completed launches as a single row."""
    return read_completed_launches(spark, folder).agg(*_outcome_aggregates())


@job
def avg_days_between_reuses(
    spark: SparkSession, folder: str, *, unknown_cores: bool = True
) -> DataFrame:
    """Return the days between consecutive flights of the same core, averaged over all intervals.

    Rows with a null core id count as one core, or are dropped if ``unknown_cores`` is false.
    A core's intervals sum to its latest timestamp minus its earliest, so no sort is needed.
    """
    cores_df = read_table(spark, folder, LAUNCH_CORES).select("core_id", "launch_id")
    if not unknown_cores:
        cores_df = cores_df.where("core_id IS NOT NULL")
    launches_df = read_table(spark, folder, LAUNCHES).where("date_unix IS NOT NULL")
    span_seconds = F.max("date_unix").cast("decimal(20, 0)") - F.min("date_unix")
    avg_days = rounded_ratio(F.sum("span"), F.sum("gaps") * SECONDS_PER_DAY)
    return (
        join_launches(cores_df, launches_df, "date_unix")
        .groupBy("core_id")
        .agg(span_seconds.alias("span"), (F.count("*") - 1).alias("gaps"))
        .agg(avg_days.alias("average_days_between_flights"))
    )


@job
def top_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all manufacturers by number of mentions in payloads."""
    return _to_report_columns(
        sort_by_mentions(_count_mentions(spark, folder, "manufacturer")), "manufacturer"
    )


@job
def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by number of mentions in payloads."""
    return _to_report_columns(
        sort_by_mentions(_count_mentions(spark, folder, "customer")), "customer"
    )


@job
def manufacturer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return share chart data for the top eight manufacturers plus an "other" bucket."""
    return _build_share_chart(
        _count_mentions(spark, folder, "manufacturer"), "manufacturer"
    )


@job
def customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return share chart data for the top eight customers plus an "other" bucket."""
    return _build_share_chart(_count_mentions(spark, folder, "customer"), "customer")


@job
def report_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all four reports and both share chart tables, and return the headline metrics.

    Rankings are written in full; the result includes only the top 25 of each.
    """
    reports = write_reports(spark, folder, output or new_scratch_path(spark, "reports"))
    sections = {
        "failure_rate": reports["failure_rate"].select("year", "failure_rate_pct"),
        "core_reuse": reports["core_reuse"].select(
            F.lit(None), "average_days_between_flights"
        ),
        "manufacturers": _get_top_ranked(reports["manufacturers"]),
        "customers": _get_top_ranked(reports["customers"]),
    }
    return union_all(
        df.toDF("label", "value").select(
            F.lit(report_name).alias("report"),
            F.col("label").cast("string"),
            F.col("value").cast("double"),
        )
        for report_name, df in sections.items()
    )


def write_reports(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Write the six report tables, preserving their sort order, and return them keyed by name."""
    reports = {
        "failure_rate": failure_rate_by_year(spark, folder),
        "core_reuse": avg_days_between_reuses(spark, folder),
        "manufacturers": top_manufacturers(spark, folder),
        "customers": top_customers(spark, folder),
    }
    written = write_tables(reports, output)
    shares = {
        "manufacturer_share": _build_share_chart(
            _to_label_counts(written["manufacturers"]), "manufacturer"
        ),
        "customer_share": _build_share_chart(
            _to_label_counts(written["customers"]), "customer"
        ),
    }
    return written | write_tables(shares, output)


def _outcome_aggregates() -> list[Column]:
    failures, total, rate = failure_rate()
    return [failures, F.count_if(F.col("success") == 1).alias("successes"), total, rate]


def _count_mentions(spark: SparkSession, folder: str, role: str) -> DataFrame:
    return count_labels(read_table(spark, folder, PAYLOADS), f"{role}s_json")


def _build_share_chart(counts_df: DataFrame, role: str) -> DataFrame:
    return _to_report_columns(top_n_with_other(counts_df, CHART_SLICES), role)


def _get_top_ranked(ranking_df: DataFrame) -> DataFrame:
    return sort_by_mentions(_to_label_counts(ranking_df)).limit(RANKING_LIMIT)


def _to_report_columns(counts_df: DataFrame, role: str) -> DataFrame:
    return counts_df.withColumnsRenamed({"label": role, "mentions": "payload_count"})


def _to_label_counts(ranking_df: DataFrame) -> DataFrame:
    return ranking_df.toDF("label", "mentions")
