"""Cargo reports: launch manifests, mass to orbit, cost per kilogram and active payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downrange.functions.dates import LAST_YEAR
from downrange.jobs import job
from downrange.operators.ranking import explode_labels
from downrange.operators.skew import salted_join
from downrange.plans.facts import (
    KG_PER_POUND,
    read_completed_launches,
    join_launch_dates,
    join_launches,
)
from downrange.schemas import LAUNCH_CORES, LAUNCH_DATES, LAUNCHES, PAYLOADS, ROCKETS
from downrange.sources.tables import read_table, write_table
from downrange.workspace import new_scratch_path, materialize_if_needed


@job
def launch_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one denormalized row per launch, with its rocket, date, cores and payload totals.

    Child tables are aggregated to one row per launch before the join, so that fan-out
    from multiple cores cannot inflate the payload totals.
    """
    launches_df = read_table(spark, folder, LAUNCHES).select(
        "id", "name", "rocket", "date_key"
    )
    rockets_df = read_table(spark, folder, ROCKETS).selectExpr(
        "id AS rocket", "name AS rocket_name"
    )
    cores_df = read_table(spark, folder, LAUNCH_CORES).where("core_id IS NOT NULL")
    payloads_df = read_table(spark, folder, PAYLOADS).where("launch_id IS NOT NULL")
    customers_df = explode_labels(payloads_df, "customers_json", keep=["launch_id"])
    core_ids = F.sort_array(F.collect_list(F.struct("id", "core_id")))["core_id"]
    per_launch_dfs = (
        cores_df.groupBy("launch_id").agg(core_ids.alias("core_ids")),
        payloads_df.groupBy("launch_id").agg(
            F.count("*").alias("payload_count"),
            F.sum("mass_kg").alias("payload_mass_kg"),
        ),
        customers_df.groupBy("launch_id").agg(
            F.count_distinct("label").alias("customer_count")
        ),
    )

    joined_df = join_launch_dates(
        launches_df, read_table(spark, folder, LAUNCH_DATES), "date_utc"
    )
    joined_df = salted_join(
        joined_df, rockets_df, "rocket", "left", sized_by=launches_df
    )
    for agg_df in per_launch_dfs:
        joined_df = joined_df.join(
            agg_df.withColumnRenamed("launch_id", "id"), "id", "left"
        )
    manifest_df = joined_df.fillna(0, ["payload_count", "customer_count"]).select(
        "id",
        "name",
        "rocket_name",
        "date_utc",
        F.coalesce("core_ids", F.array()).alias("core_ids"),
        "payload_count",
        "payload_mass_kg",
        "customer_count",
    )
    return write_table(
        manifest_df, output or new_scratch_path(spark, "manifest"), "launch_manifest"
    )


@job
def mass_to_orbit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payload mass delivered to each orbit per year, with a running total.

    Falls back to ``mass_lbs``, converted to kilograms, when ``mass_kg`` is null.
    """
    mass = F.coalesce("mass_kg", F.col("mass_lbs") * KG_PER_POUND)
    payloads_df = read_table(spark, folder, PAYLOADS).select(
        "launch_id", "orbit", mass.alias("mass")
    )
    launches_df = read_completed_launches(spark, folder).where(
        "success = 1 AND year IS NOT NULL"
    )
    # The window runs after aggregation, over one row per orbit and year.
    cumulative_window = Window.partitionBy("orbit").orderBy("year")
    return (
        join_launches(payloads_df, launches_df, "year")
        .groupBy("orbit", "year")
        .agg(
            F.count("*").alias("payload_count"),
            F.count_if(F.isnull("mass")).alias("unknown_mass_count"),
            F.zeroifnull(F.sum("mass")).alias("mass_kg"),
        )
        .withColumn("cumulative_mass_kg", F.sum("mass_kg").over(cumulative_window))
    )


@job
def cost_per_kg_by_rocket(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rocket's cost per kilogram delivered, including the cost of failed launches."""
    launch_mass_df = (
        read_table(spark, folder, PAYLOADS)
        .where("mass_kg > 0")
        .groupBy(F.col("launch_id").alias("id"))
        .agg(F.sum("mass_kg").alias("mass_kg"))
    )
    rockets_df = read_table(spark, folder, ROCKETS).selectExpr(
        "id AS rocket", "name AS rocket_name", "cost_per_launch"
    )
    delivered_kg = F.zeroifnull(F.sum(F.when(F.col("success") == 1, F.col("mass_kg"))))
    total_cost = F.col("launch_count") * F.col("cost_per_launch").cast("double")
    return (
        read_completed_launches(spark, folder)
        .join(launch_mass_df, "id", "left")
        .groupBy("rocket")
        .agg(F.count("*").alias("launch_count"), delivered_kg.alias("delivered_kg"))
        .join(rockets_df, "rocket")
        .select(
            "rocket",
            "rocket_name",
            "launch_count",
            total_cost.alias("total_cost"),
            "delivered_kg",
            F.try_divide(total_cost, "delivered_kg").alias("cost_per_kg"),
        )
    )


@job
def active_payloads_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count payloads within their design life by orbit and year, up to the last launch year.

    Lifespans are rounded up to whole calendar years, starting with the launch year.
    """
    year, count = F.col("year"), F.col("count")
    lifespan = F.ceil(F.least("lifespan_years", F.lit(LAST_YEAR + 1))).cast("int")
    payloads_df = (
        read_table(spark, folder, PAYLOADS)
        .where("lifespan_years > 0")
        .select("launch_id", "orbit", lifespan.alias("life"))
    )
    successful_launches_df = read_completed_launches(spark, folder).where("success = 1")
    # Pre-aggregate payloads with the same service interval before exploding to one row per year.
    intervals_df = materialize_if_needed(
        join_launches(
            payloads_df,
            successful_launches_df.where(year.between(1, LAST_YEAR)),
            "year",
        )
        .groupBy(
            "orbit",
            year.alias("first_year"),
            (year + F.col("life") - 1).alias("final_year"),
        )
        .count()
    )
    return (
        intervals_df.withColumn(
            "horizon", intervals_df.agg(F.max("first_year")).scalar()
        )
        .withColumn(
            "year",
            F.explode(F.sequence("first_year", F.least("final_year", "horizon"))),
        )
        .groupBy("orbit", "year")
        .agg(
            F.sum(count).alias("active_count"),
            F.sum(F.when(year == F.col("first_year"), count).otherwise(0)).alias(
                "launched_count"
            ),
            F.sum(F.when(year == F.col("final_year"), count).otherwise(0)).alias(
                "retiring_count"
            ),
        )
    )
