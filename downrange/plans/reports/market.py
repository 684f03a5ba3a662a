"""Payload market reports: customers, manufacturers and yearly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downrange.functions import compute_once
from downrange.functions.labels import parse_distinct_labels
from downrange.functions.ratios import percent
from downrange.jobs import job
from downrange.operators.ranking import count_labels, explode_labels
from downrange.operators.skew import salted_join
from downrange.plans.facts import read_flown_launches, join_launches
from downrange.schemas import LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table
from downrange.workspace import materialize

MARKETS = ("manufacturers", "customers", "nationalities")
TOP_N_PER_YEAR = 5

# 2**14 HyperLogLog registers give a standard error of 0.8% on the distinct label count.
_DISTINCT_SKETCH_BITS = 14

# Tracking 2,000 labels bounds each count's error at 0.1% of all mentions. The 0.75% reporting
# threshold then includes every label with a true share of 1% or more and none below 0.5%.
_MAX_TRACKED_LABELS = 2_000
_MIN_REPORTED_SHARE = 0.0075
_SKETCH_MERGE_BUCKETS = 256


@job
def top_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers per launch year, with their share of that year's mentions."""
    counts_df = count_labels(
        _read_lists_by_year(spark, folder, "customers"), "customers", ["year"]
    )
    totals_df = (
        counts_df.groupBy("year").agg(F.sum("mentions")).toDF("total_year", "total")
    )
    # Spark applies the limit on row_number in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("mentions"), "label")
    )
    top_n_df = counts_df.withColumn("place", rank).where(
        F.col("place") <= TOP_N_PER_YEAR
    )
    return top_n_df.join(totals_df, F.equal_null("year", "total_year")).select(
        "year",
        "place",
        F.col("label").alias("customer"),
        F.col("mentions").alias("payload_count"),
        percent("mentions", "total", places=1).alias("share_pct"),
    )


@job
def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leader and Herfindahl index per year for each market in ``MARKETS``."""
    lists_df = _read_lists_by_year(spark, folder, *MARKETS).unpivot(
        "year", MARKETS, "market", "names"
    )
    mentions = F.col("mentions")
    return (
        count_labels(lists_df, "names", ["market", "year"])
        .groupBy("market", "year")
        .agg(
            F.count("*").alias("label_count"),
            F.sum(mentions).alias("mentions"),
            F.min_by("label", F.struct(-mentions, "label")).alias("leader"),
            (F.max(mentions) / F.sum(mentions)).alias("leader_share"),
            (F.sum(mentions**2) / F.sum(mentions) ** 2).alias("herfindahl"),
        )
    )


def read_payload_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ``customers`` and ``manufacturers`` of payloads that list both.

    Payloads with identical JSON lists are grouped into one row, with the count in ``copies``.
    """
    parsed_lists = F.struct(
        parse_distinct_labels("customers_json").alias("customers"),
        parse_distinct_labels("manufacturers_json").alias("manufacturers"),
    )
    return (
        read_table(spark, folder, PAYLOADS)
        .groupBy("customers_json", "manufacturers_json")
        .agg(F.count("*").alias("copies"))
        .select("copies", compute_once(parsed_lists).alias("lists"))
        .select("copies", "lists.*")
        .where("size(customers) > 0 AND size(manufacturers) > 0")
    )


@job
def customer_manufacturer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payload count, confidence and lift of each customer-manufacturer pair.

    Confidence is the share of a customer's payloads that list the manufacturer. Lift is
    confidence divided by that manufacturer's share of all payloads that list both roles.
    """
    # A null appended to each array acts as a subtotal key, so one aggregation also gives totals.
    counts_df = materialize(
        read_payload_parties(spark, folder)
        .withColumn("customer", F.explode(F.array_append("customers", None)))
        .withColumn("manufacturer", F.explode(F.array_append("manufacturers", None)))
        .groupBy("customer", "manufacturer")
        .agg(F.sum("copies").alias("payload_count"))
    )
    joined_df = pairs_df = counts_df.dropna()
    for role, other_role in (
        ("customer", "manufacturer"),
        ("manufacturer", "customer"),
    ):
        subtotals_df = counts_df.where(F.isnull(other_role)).select(
            role, "payload_count"
        )
        joined_df = salted_join(
            joined_df, subtotals_df.toDF(role, f"{role}_total"), role, sized_by=pairs_df
        )
    grand_total_df = counts_df.where(
        "customer IS NULL AND manufacturer IS NULL"
    ).select("payload_count")
    confidence = F.col("payload_count") / F.col("customer_total")
    lift = confidence * grand_total_df.scalar() / F.col("manufacturer_total")
    return joined_df.select(
        *pairs_df.columns, confidence.alias("confidence"), lift.alias("lift")
    )


@job
def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly customer retention, with cohorts defined by first launch year."""
    payloads_df = read_table(spark, folder, PAYLOADS).select(
        "launch_id", "customers_json"
    )
    launches_df = read_flown_launches(spark, folder).where("year IS NOT NULL")
    lists_df = (
        join_launches(payloads_df, launches_df, "year").drop("launch_id").distinct()
    )
    # Each collected set and window partition holds at most one entry per year.
    cohort_window = Window.partitionBy("cohort_year").orderBy("years_since")
    return (
        explode_labels(lists_df, "customers_json", keep=["year"])
        .groupBy("label")
        .agg(F.collect_set("year").alias("years"))
        .select(
            F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")
        )
        .groupBy(
            "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


@job
def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per launch year and overall, using mergeable HLL sketches."""
    sketch = F.hll_sketch_agg("label", _DISTINCT_SKETCH_BITS)
    return (
        explode_labels(
            _read_lists_by_year(spark, folder, "customers"), "customers", keep=["year"]
        )
        .groupBy("year")
        .agg(F.count("*").alias("labels"), sketch.alias("sketch"))
        .rollup("year")
        .agg(
            (F.grouping("year") == 1).alias("all_years"),
            F.sum("labels").alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select("all_years", "year", "mentions", "customer_estimate")
    )


@job
def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers with about 1% of all mentions or more, without counting the long tail.

    Only fixed-size top-k sketches are shuffled, and they are merged in a two-level aggregation.
    """
    max_tracked = F.lit(_MAX_TRACKED_LABELS)
    partial_sketch = F.call_function("approx_top_k_accumulate", "label", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "part", max_tracked)
    return (
        explode_labels(read_table(spark, folder, PAYLOADS), "customers_json")
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(F.count("*").alias("labels"), partial_sketch.alias("part"))
        # Group by a constant so that the result is empty when there are no sketches to merge.
        .groupBy(F.lit(True))
        .agg(F.sum("labels").alias("mentions"), merged_sketch.alias("sketch"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", max_tracked)),
            "mentions",
        )
        .toDF("customer", "estimated_count", "mentions")
        .where(F.col("estimated_count") >= _MIN_REPORTED_SHARE * F.col("mentions"))
    )


def _read_lists_by_year(spark: SparkSession, folder: str, *markets: str) -> DataFrame:
    """Join payloads to their launch ``year``, aliasing each JSON list column to its market."""
    list_cols = (F.col(f"{market}_json").alias(market) for market in markets)
    payloads_df = read_table(spark, folder, PAYLOADS).select("launch_id", *list_cols)
    return join_launches(payloads_df, read_table(spark, folder, LAUNCHES), "year")
