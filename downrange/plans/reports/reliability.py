"""Launch reliability reports: failure rates, failure reasons and success streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downrange.functions.dates import (
    days_between,
    is_valid_year_month,
    to_month_index,
    from_month_index,
)
from downrange.functions.json_text import as_number, elements
from downrange.functions.labels import as_label, parse_distinct_labels
from downrange.functions.ratios import percent
from downrange.jobs import job
from downrange.operators.ordered import PreviousValue, RunningSum, add_window_columns
from downrange.operators.percentiles import compute_exact_percentiles
from downrange.plans.facts import (
    read_completed_launches,
    failure_rate,
    read_flown_launches,
    join_launch_dates,
    join_launches,
)
from downrange.schemas import LAUNCH_CORES, LAUNCH_DATES, LAUNCHES, PAYLOADS, ROCKETS
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import read_table


@job
def failure_rate_by_rocket(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rocket's observed reliability with its advertised success rate."""
    rockets = read_table(spark, folder, ROCKETS).selectExpr(
        "id AS rocket", "name AS rocket_name", "success_rate_pct AS advertised_pct"
    )
    total = F.col("total")
    expected_successes_x100 = F.col("advertised_pct").cast("decimal(19, 0)") * total
    return (
        read_completed_launches(spark, folder)
        .groupBy("rocket")
        .agg(*failure_rate())
        .join(rockets, "rocket", "left")
        .select(*rockets.columns, "failures", "total", "failure_rate_pct")
        .withColumn(
            "below_advertised",
            100 * (total - F.col("failures")) < expected_successes_x100,
        )
    )


@job
def failure_rate_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure rates by year, rocket and launchpad, including all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension
    values. Its bits mark the rolled-up dimensions: 4 for year, 2 for rocket and 1 for
    launchpad. Subtotals are summed from counts pre-aggregated at the finest grain.
    """
    dimensions = ("year", "rocket", "launchpad")
    return (
        read_completed_launches(spark, folder)
        .groupBy(*dimensions)
        .agg(*failure_rate())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("failures").alias("failures"),
            F.sum("total").alias("total"),
        )
        .select("rolled_up", *dimensions, "failures", "total")
        .withColumn("failure_rate_pct", percent("failures", "total"))
    )


@job
def rolling_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled monthly launch counts and the rolling 12-month failure rate per rocket."""
    active_months = (
        read_completed_launches(spark, folder)
        .where(F.isnotnull("rocket") & is_valid_year_month("year", "month"))
        .groupBy("rocket", to_month_index("year", "month").alias("busy"))
        .agg(*failure_rate())
    )
    # There is one row per rocket and month, so the date range bounds the window partition size.
    rocket_window = Window.partitionBy("rocket")
    gap_end_month = F.coalesce(
        F.lead("busy").over(rocket_window.orderBy("busy")) - 1, "busy"
    )
    rolling_window = rocket_window.orderBy("number").rowsBetween(-11, Window.currentRow)
    is_active = F.col("number") == F.col("busy")
    total, failures = (
        F.when(is_active, F.col(name)).otherwise(0) for name in ("total", "failures")
    )
    return (
        active_months.withColumn("quiet_until", gap_end_month)
        .withColumn("number", F.explode(F.sequence("busy", "quiet_until")))
        .select(
            "rocket",
            *from_month_index("number"),
            total.alias("launch_count"),
            F.sum(total).over(rolling_window).alias("total"),
            F.sum(failures).over(rolling_window).alias("failures"),
        )
        .withColumn("failure_rate_pct", percent("failures", "total"))
    )


@job
def success_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each rocket's longest success streak (the earliest on ties) and its current streak."""
    # Each failure starts a new streak, so the running failure count serves as the streak ID.
    launches = add_window_columns(
        _read_rocket_histories(spark, folder),
        ["rocket"],
        ["date_unix", "id"],
        stretch=RunningSum(F.col("failed").cast("int")),
    )
    success_time = F.when(~F.col("failed"), F.col("date_unix"))
    streaks = launches.groupBy("rocket", "stretch").agg(
        F.count("*").alias("launches"),
        F.count(success_time).alias("streak"),
        F.min(success_time).alias("start_unix"),
        F.max(success_time).alias("end_unix"),
    )
    longest_then_earliest = F.struct("streak", -F.col("stretch"))
    return streaks.groupBy("rocket").agg(
        F.sum("launches").alias("launch_count"),
        F.max("streak").alias("longest_streak"),
        F.max_by("start_unix", longest_then_earliest).alias("streak_start_unix"),
        F.max_by("end_unix", longest_then_earliest).alias("streak_end_unix"),
        F.max_by("streak", "stretch").alias("current_streak"),
    )


@job
def return_to_flight(spark: SparkSession, folder: str) -> DataFrame:
    """For each failure, find the same rocket's first strictly later success and the gap in days."""
    # On timestamp ties, successes rank as earlier than failures, so they are never matched.
    launches = add_window_columns(
        _read_rocket_histories(spark, folder),
        ["rocket"],
        ["date_unix", "failed", "id"],
        descending=True,
        comeback=PreviousValue(F.when(~F.col("failed"), F.struct("id", "date_unix"))),
    )
    return launches.where("failed").select(
        "id",
        "rocket",
        "date_unix",
        F.col("comeback.id").alias("next_success_id"),
        days_between("date_unix", "comeback.date_unix").alias("days_to_return"),
    )


def _read_rocket_histories(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_completed_launches(spark, folder)
        .where("rocket IS NOT NULL AND date_unix IS NOT NULL")
        .select("id", "rocket", "date_unix", (F.col("success") == 0).alias("failed"))
    )


@job
def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rank failure reasons by frequency, with the mean flight time at failure for each."""
    failures = elements("failures_json", "STRUCT<reason: STRING, time: VARIANT>")
    return (
        read_table(spark, folder, LAUNCHES)
        .where(F.col("failures_json").contains("{"))
        .select("id", F.explode(failures).alias("failure"))
        .where("failure IS NOT NULL")
        .groupBy(F.nullif(as_label("failure.reason"), F.lit("")).alias("reason"))
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("id").alias("launch_count"),
            F.avg(as_number("failure.time")).alias("mean_time_s"),
        )
        .orderBy(F.desc("failure_count"), "reason")
    )


@job
def failure_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the launch failure rate and lost payload mass per customer.

    The full mass of a shared payload is attributed to each of its customers.
    """
    payloads = read_table(spark, folder, PAYLOADS).select(
        "launch_id", "customers_json", "mass_kg"
    )
    lost_mass = F.zeroifnull(F.sum(F.when(F.col("success") == 0, F.col("mass_kg"))))
    return (
        join_launches(
            repartition_for_parallelism(payloads),
            read_completed_launches(spark, folder),
            "success",
        )
        .withColumn("customer", F.explode(parse_distinct_labels("customers_json")))
        .groupBy("customer", "launch_id", "success")
        .agg(F.sum("mass_kg").alias("mass_kg"))
        .groupBy("customer")
        .agg(*failure_rate(), lost_mass.alias("lost_mass_kg"))
        .select("customer", "total", "failures", "failure_rate_pct", "lost_mass_kg")
    )


@job
def failure_rate_by_core_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure rates by each launch's maximum core flight count, to assess core wear."""
    core_ages = (
        read_table(spark, folder, LAUNCH_CORES)
        .groupBy(F.col("launch_id").alias("id"))
        .agg(F.max("flight").alias("core_flights"))
    )
    return (
        read_completed_launches(spark, folder)
        .join(core_ages, "id", "left")
        .groupBy("core_flights")
        .agg(*failure_rate())
    )


@job
def static_fire_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count launches with a prior static fire per year, with mean and median lead time in days."""
    launches = (
        read_flown_launches(spark, folder)
        .where("date_unix IS NOT NULL")
        .select("year", "date_unix", "date_key")
    )
    joined = join_launch_dates(
        launches, read_table(spark, folder, LAUNCH_DATES), "static_fire_date_unix"
    )
    static_fire_time = F.col("static_fire_date_unix")
    lead_days = F.when(
        static_fire_time <= F.col("date_unix"),
        days_between(static_fire_time, "date_unix"),
    )
    return compute_exact_percentiles(
        joined, ["year"], lead_days, median_lead_days=0.5
    ).withColumnsRenamed(
        {
            "row_count": "launch_count",
            "value_count": "tested_count",
            "mean": "mean_lead_days",
        }
    )
