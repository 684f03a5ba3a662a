"""Prediction jobs for launches and cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import (
    days_between,
    is_valid_year_month,
    to_month_index,
    from_month_index,
)
from downrange.jobs import job
from downrange.models.linear import (
    categorical_feature,
    magnitude,
    trend_feature,
    with_median,
    with_probability,
)
from downrange.models.roles import split_by_flight_number
from downrange.operators.ordered import PreviousValue
from downrange.plans.facts import (
    COMPLETED,
    add_core_window_columns,
    core_flights,
    read_flown_launches,
    join_launches,
)
from downrange.schemas import LAUNCH_CORES, LAUNCHES
from downrange.sources.tables import read_table
from downrange.workspace import materialize_if_needed

FORECAST_MONTHS = 12
_SECONDS_PER_YEAR = 31_556_952


@job
def predict_launch_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Train a failure model on completed launches and score all launches, including upcoming ones.

    Only features known before lift-off are used: rocket, pad, date and launch window.
    """
    launches = split_by_flight_number(
        read_table(spark, folder, LAUNCHES), F.expr(COMPLETED)
    )
    features = {
        "vehicle": categorical_feature("rocket"),
        "pad": categorical_feature("launchpad"),
        "window_length": magnitude("launch_window"),
        "era": trend_feature(
            F.coalesce("year", 1970 + F.floor(F.col("date_unix") / _SECONDS_PER_YEAR))
        ),
    }
    scored = with_probability(launches, F.col("success") == 0, features)
    return scored.select("id", "role", F.col("estimate").alias("failure_probability"))


@job
def predict_landing_success(spark: SparkSession, folder: str) -> DataFrame:
    """Train a booster landing model and predict the success probability of every attempt."""
    cores = (
        read_table(spark, folder, LAUNCH_CORES)
        .where("landing_attempt = 1")
        .drop("core_id")
    )
    launches = read_table(spark, folder, LAUNCHES)
    attempts = join_launches(cores, launches, "flight_number", "rocket", "year").drop(
        "launch_id"
    )
    features = {
        **_core_features(),
        "has_gridfins": categorical_feature("gridfins"),
        "has_legs": categorical_feature("legs"),
        "is_reused": categorical_feature("reused"),
    }
    label = F.col("landing_success")
    dataset = split_by_flight_number(materialize_if_needed(attempts), label.isNotNull())
    scored = with_probability(dataset, label == 1, features)
    return scored.select("id", "role", F.col("estimate").alias("landing_probability"))


@job
def predict_core_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the number of days until each landed core's next flight.

    Turnarounds have a long tail, so the model predicts a median time rather than the mean.
    """
    flights = core_flights(
        spark,
        folder,
        core_columns=["flight", "landing_success", "landing_type", "landpad"],
        launch_columns=["flight_number", "rocket", "year"],
    )
    landings = (
        add_core_window_columns(
            flights, descending=True, next_unix=PreviousValue("date_unix")
        )
        .where("landing_success = 1")
        .withColumn("actual_days", days_between("date_unix", "next_unix"))
        .drop("core_id", "launch_id")
    )
    dataset = split_by_flight_number(
        materialize_if_needed(landings), F.isnotnull("actual_days")
    )
    scored = with_median(dataset, "actual_days", _core_features())
    return scored.select(
        "id", "role", "actual_days", F.col("estimate").alias("predicted_days")
    )


def _core_features() -> dict[str, Column]:
    return {
        "experience": magnitude("flight", steps_per_doubling=2),
        "landing": categorical_feature("landing_type"),
        "landing_site": categorical_feature("landpad"),
        "vehicle": categorical_feature("rocket"),
        "era": trend_feature("year"),
    }


@job
def forecast_launch_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each launchpad's monthly launches a year ahead with a least-squares linear trend.

    All pads are fitted over the same date range, from the first to the last month with any launch.
    Months without launches add nothing to the regression sums, so no rows are generated for them.
    """
    month_index = to_month_index("year", "month")
    pad_stats = materialize_if_needed(
        read_flown_launches(spark, folder)
        .where(F.isnotnull("launchpad") & is_valid_year_month("year", "month"))
        .groupBy("launchpad")
        .agg(
            F.count("*").alias("flown"),
            F.sum(month_index).alias("moment"),
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
        )
    )
    month_range = pad_stats.agg(
        F.struct(F.min("first").alias("first"), F.max("last").alias("last"))
    )

    first_month = F.col("history.first")
    last_month = F.col("history.last")
    n_launches = F.col("flown")
    n_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    squared_deviations = n_months * (n_months**2 - 1) / 12
    slope = F.zeroifnull(
        F.try_divide(F.col("moment") - n_launches * mean_month, squared_deviations)
    )
    forecast = n_launches / n_months + slope * (F.col("ahead") - mean_month)
    return (
        pad_stats.withColumn("history", month_range.scalar())
        .withColumn(
            "ahead", F.explode(F.sequence(last_month + 1, last_month + FORECAST_MONTHS))
        )
        .withColumn("expected_launches", F.greatest(forecast, F.lit(0)))
        .select("launchpad", *from_month_index("ahead"), "expected_launches")
    )
