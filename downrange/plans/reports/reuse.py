"""Reuse and turnaround reports for cores, launchpads and other hardware."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import SECONDS_PER_DAY, days_between, mean_gap_days
from downrange.functions.json_text import elements, string_elements
from downrange.functions.ratios import percent
from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.ordered import PreviousValue, RunningSum, add_window_columns
from downrange.operators.percentiles import compute_exact_percentiles
from downrange.plans.facts import (
    add_core_window_columns,
    core_flights,
    read_flown_launches,
    join_launches,
)
from downrange.schemas import LAUNCH_CORES, LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table
from downrange.workspace import materialize_if_needed

TURNAROUND_PERCENTILES = (25, 50, 75, 90, 99)
BUSY_PERIOD_SECONDS = 30 * SECONDS_PER_DAY


@job
def core_reuse_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return every core row with the days since that core's previous flight.

    Rows with a null ``core_id`` are treated as a single core, and null launch times sort first.
    """
    cores = read_table(spark, folder, LAUNCH_CORES).select("id", "core_id", "launch_id")
    flights = materialize_if_needed(
        join_launches(cores, read_table(spark, folder, LAUNCHES), "date_unix")
    )
    return _with_flight_gaps(flights).select(
        *cores.columns,
        "date_unix",
        "previous_unix",
        F.col("gap_days").alias("days_between"),
    )


@job
def core_service_record(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize flights, landings and turnaround times per core."""
    flights = core_flights(
        spark, folder, core_columns=["landing_success"], flown_only=True
    )
    return (
        _with_flight_gaps(flights)
        .groupBy("core_id")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("landing_success") == 1).alias("landings"),
            F.min("date_unix").alias("first_unix"),
            F.max("date_unix").alias("last_unix"),
            F.max_by("launch_id", F.struct("date_unix", "id")).alias("last_launch_id"),
            F.min("gap_days").alias("min_gap_days"),
            mean_gap_days("date_unix").alias("mean_gap_days"),
            F.max("gap_days").alias("max_gap_days"),
        )
    )


@job
def turnaround_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of core turnaround by reflight year."""
    gaps = _compute_turnarounds(spark, folder, "year")
    return (
        compute_exact_percentiles(
            gaps, ["year"], "gap_days", median_days=0.5, p90_days=0.9
        )
        .drop("row_count")
        .withColumnsRenamed({"value_count": "gap_count", "mean": "mean_days"})
    )


@job
def approx_turnaround_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles of core turnaround per rocket, with at most 0.1% rank error."""
    fractions = [pct / 100 for pct in TURNAROUND_PERCENTILES]
    estimates = F.percentile_approx("gap_days", fractions, accuracy=1000)
    percentile_map = F.map_from_arrays(F.lit(list(TURNAROUND_PERCENTILES)), "estimates")
    return (
        _compute_turnarounds(spark, folder, "rocket")
        .groupBy("rocket")
        .agg(F.count("*").alias("gap_count"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("pct", "gap_days"))
        .select("rocket", "pct", "gap_count", "gap_days")
    )


def _with_flight_gaps(flights: DataFrame) -> DataFrame:
    """Add the core's previous flight time (``previous_unix``) and the days since (``gap_days``)."""
    return add_core_window_columns(
        flights, previous_unix=PreviousValue("date_unix")
    ).withColumn("gap_days", days_between("previous_unix", "date_unix"))


def _compute_turnarounds(
    spark: SparkSession, folder: str, launch_column: str
) -> DataFrame:
    """Return ``launch_column`` and ``gap_days`` for every flight except each core's first."""
    flights = core_flights(spark, folder, launch_columns=[launch_column])
    return (
        _with_flight_gaps(flights)
        .where("previous_unix IS NOT NULL")
        .select(launch_column, "gap_days")
    )


@job
def core_reflight_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days until a landed core's next flight.

    Cores that never flew again are right-censored at the last recorded flight, because
    excluding them would bias the curve toward shorter waits.
    """
    flights = core_flights(
        spark, folder, core_columns=["landing_success"], flown_only=True
    )
    wait_days = days_between("date_unix", F.coalesce("next_unix", "horizon"))
    wait_counts = (
        add_core_window_columns(
            flights, descending=True, next_unix=PreviousValue("date_unix")
        )
        .where("landing_success = 1")
        .withColumn("horizon", flights.agg(F.max("date_unix")).scalar())
        .groupBy(F.floor(wait_days).alias("wait_days"))
        .agg(F.count("*").alias("ended"), F.count("next_unix").alias("reflown"))
    )
    risk_table = add_window_columns(
        materialize_if_needed(wait_counts),
        [],
        ["wait_days"],
        descending=True,
        at_risk=RunningSum("ended"),
    ).where("reflown > 0")

    # The hazard can reach 1 only at the longest duration, where survival drops to zero.
    hazard = F.col("reflown") / F.col("at_risk")
    log_factor = F.when(hazard < 1, F.log1p(-hazard)).otherwise(0)
    survival = F.when(hazard < 1, F.exp("log_waiting")).otherwise(0)
    return add_window_columns(
        risk_table, [], ["wait_days"], log_waiting=RunningSum(log_factor)
    ).select("wait_days", "at_risk", "reflown", survival.alias("still_waiting"))


@job
def landing_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize landing attempts by year and type. The success rate excludes unknown outcomes."""
    attempts = (
        read_table(spark, folder, LAUNCH_CORES)
        .where("landing_attempt = 1")
        .select("launch_id", "landing_type", "landing_success")
    )
    return (
        join_launches(attempts, read_flown_launches(spark, folder), "year")
        .groupBy("year", "landing_type")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("landing_success") == 1).alias("landed"),
            F.count_if(F.col("landing_success") == 0).alias("lost"),
        )
        .withColumn(
            "success_rate_pct", percent("landed", F.col("landed") + F.col("lost"))
        )
    )


@job
def hardware_reuse_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count launches per year that reused cores, payloads or fairings, or recovered fairings."""
    reused_parts = union_all(
        read_table(spark, folder, table)
        .where("reused = 1")
        .select(
            F.col("launch_id").alias("id"),
            F.lit(table is LAUNCH_CORES).alias("is_core"),
        )
        for table in (LAUNCH_CORES, PAYLOADS)
    )
    reuse_flags = reused_parts.groupBy("id").agg(
        F.bool_or("is_core").alias("reused_core"),
        F.bool_or(~F.col("is_core")).alias("reused_payload"),
    )
    attempted = F.col("fairings_recovery_attempt") == 1
    return (
        read_flown_launches(spark, folder)
        .join(reuse_flags, "id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("launch_count"),
            F.count_if("reused_core").alias("with_reused_core"),
            F.count_if("reused_payload").alias("with_reused_payload"),
            F.count_if(F.col("fairings_reused") == 1).alias("with_reused_fairings"),
            F.count_if(attempted).alias("fairing_attempts"),
            F.count_if(attempted & (F.col("fairings_recovered") == 1)).alias(
                "fairing_recoveries"
            ),
        )
    )


@job
def launchpad_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Compute turnaround times and find the busiest rolling 30-day window per launchpad."""
    # Sweep line: each launch emits a +1 event at launch time and a -1 event 30 days later.
    expires_at = F.try_add("date_unix", F.lit(BUSY_PERIOD_SECONDS))
    delta_events = F.stack(F.lit(2), "date_unix", F.lit(1), expires_at, F.lit(-1))
    deltas_by_time = (
        read_flown_launches(spark, folder)
        .where("launchpad IS NOT NULL AND date_unix IS NOT NULL")
        .select("launchpad", delta_events.alias("time", "change"))
        .where("time IS NOT NULL")
        .groupBy("launchpad", "time")
        .agg(
            F.count_if(F.col("change") == 1).alias("launches"),
            F.sum("change").alias("change"),
        )
    )
    is_launch = F.col("launches") > 0
    launch_times = add_window_columns(
        materialize_if_needed(deltas_by_time),
        ["launchpad"],
        ["time"],
        recent=RunningSum("change"),
        previous=PreviousValue(F.when(is_launch, F.col("time"))),
    ).where(is_launch)

    gap_count = F.sum("launches") - 1
    longest_gap = F.zeroifnull(F.max(days_between("previous", "time")))
    return launch_times.groupBy("launchpad").agg(
        F.sum("launches").alias("launch_count"),
        F.try_divide(days_between(F.min("time"), F.max("time")), gap_count).alias(
            "mean_gap_days"
        ),
        F.when(gap_count > 0, longest_gap).alias("max_gap_days"),
        F.max("recent").alias("peak_30_days"),
        F.min_by("time", F.struct(-F.col("recent"), "time")).alias("peak_end_unix"),
    )


@job
def listed_asset_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mission count and mean gap in days per listed ship, capsule and crew member."""

    def build_asset_group(kind: str, *id_arrays: Column) -> Column:
        ids = F.concat(*(F.coalesce(id_array, F.array()) for id_array in id_arrays))
        return F.struct(F.lit(kind).alias("kind"), F.array_distinct(ids).alias("ids"))

    crew_ids = elements("crew_json", "STRUCT<crew: STRING>")["crew"]
    asset_groups = F.array(
        build_asset_group(
            "ship",
            string_elements("ships_json"),
            string_elements("fairings_ships_json"),
        ),
        build_asset_group("capsule", string_elements("capsules_json")),
        build_asset_group("crew", F.when(F.col("crew_json").contains("{"), crew_ids)),
    )
    return (
        read_flown_launches(spark, folder)
        .select("date_unix", F.inline(asset_groups))
        .withColumn("asset_id", F.explode("ids"))
        .where("asset_id <> ''")
        .groupBy("kind", "asset_id")
        .agg(
            F.count("*").alias("missions"),
            F.min("date_unix").alias("first_unix"),
            F.max("date_unix").alias("last_unix"),
            mean_gap_days("date_unix").alias("mean_gap_days"),
        )
    )
