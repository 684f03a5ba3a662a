"""Peer-group outlier detection for likely data entry errors in payloads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators.skew import salted_join
from downrange.plans.facts import KG_PER_POUND
from downrange.schemas import PAYLOADS
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import read_table
from downrange.workspace import materialize

# A payload is flagged when a value's robust z-score against its peers reaches this threshold.
OUTLIER_THRESHOLD = 4.0
MIN_PEERS = 20

# An orbit is rare for a type with n payloads if its share is at most RARE_ORBIT_SHARE or
# _RARITY_FACTOR / sqrt(n). A single payload meets the latter once n is about 25 or more.
RARE_ORBIT_SHARE = 0.001
_RARITY_FACTOR = 0.2

_SCOPES = ("type", "orbit")

# The middle 80% of a normal distribution spans this many standard deviations.
_DECILE_RANGE = 2.563

_OUTPUT_COLUMNS = (
    "id",
    "name",
    "type",
    "orbit",
    "mass_kg",
    "mass_lbs",
    "lifespan_years",
    "apoapsis_km",
    "periapsis_km",
    "inclination_deg",
)


class _Metric(NamedTuple):
    """A metric to check for outliers.

    ``decides`` is the column that mainly determines the value, used as the first fallback
    grouping. ``least_spread`` is a lower bound on the estimated standard deviation.
    """

    name: str
    value: Column
    decides: str
    least_spread: float

    def deciles(self, scope: str, min_count: int = MIN_PEERS) -> Column:
        """Aggregate to the 10th, 50th and 90th percentiles; null below ``min_count`` values."""
        quantiles = F.percentile_approx(self.value, [0.1, 0.5, 0.9], accuracy=1000)
        return F.when(F.count(self.value) >= min_count, quantiles).alias(
            f"{scope}_{self.name}"
        )

    def distance(self) -> Column:
        """Return the value's absolute robust z-score relative to the peer median."""
        # In a rare combination of type and orbit, the peers may share the same error.
        peer_deciles = F.when(
            F.col("orbit_share") > 10 * RARE_ORBIT_SHARE, F.col(f"peer_{self.name}")
        )
        fallback_scopes = dict.fromkeys([self.decides, *_SCOPES, "table"])
        baseline = F.coalesce(
            peer_deciles, *(f"{scope}_{self.name}" for scope in fallback_scopes)
        )
        scale = F.greatest(
            (baseline[2] - baseline[0]) / _DECILE_RANGE, F.lit(self.least_spread)
        )
        return F.abs(self.value - baseline[1]) / scale


@job
def flag_unusual_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an outlier score per payload and flag likely data entry errors for review.

    A peer group is defined by type and orbit class. Small groups fall back to type or orbit
    alone, and then to all payloads, so every value has a baseline. Mass, lifespan, altitudes
    and inclination each get a robust z-score, based on the peer median and interdecile range
    so that outliers do not inflate the scale. The orbit is scored by its rarity for the type,
    and validation rule violations score exactly the threshold.
    ``score`` is the maximum over all checks, ``reasons`` lists the checks that reach the
    threshold, and ``is_unusual`` is true if there are any.
    """
    payloads_df = repartition_for_parallelism(
        read_table(spark, folder, PAYLOADS)
    ).select(*_OUTPUT_COLUMNS, F.struct("type", "orbit").alias("peer_group"))
    metrics = [
        _Metric("mass", F.ln("mass_kg"), decides="type", least_spread=0.1),
        _Metric(
            "lifespan", F.log1p("lifespan_years"), decides="type", least_spread=0.25
        ),
        _Metric("apoapsis", F.ln("apoapsis_km"), decides="orbit", least_spread=0.05),
        _Metric("periapsis", F.ln("periapsis_km"), decides="orbit", least_spread=0.05),
        _Metric(
            "inclination", F.col("inclination_deg"), decides="orbit", least_spread=1.0
        ),
    ]
    rarity_score = OUTLIER_THRESHOLD * F.ln("orbit_share") / F.ln("rare_share")
    scores = {
        **{metric.name: metric.distance() for metric in metrics},
        "rare_orbit_for_type": F.when(F.isnotnull("orbit"), F.abs(rarity_score)),
        **{
            name: F.when(failed, OUTLIER_THRESHOLD).otherwise(0.0)
            for name, failed in _rule_checks().items()
        },
    }
    scores_by_check = F.map_from_arrays(F.lit(list(scores)), "scores")
    flagged = F.map_filter(scores_by_check, lambda _, score: score >= OUTLIER_THRESHOLD)
    return (
        salted_join(
            payloads_df, _peer_group_stats(payloads_df, metrics), "peer_group", "left"
        )
        .withColumn("scores", F.array(*scores.values()))
        .select(
            *_OUTPUT_COLUMNS,
            F.array_max("scores").alias("score"),
            F.map_keys(flagged).alias("reasons"),
        )
        .withColumn("is_unusual", F.col("score") >= OUTLIER_THRESHOLD)
    )


def _rule_checks() -> dict[str, Column]:
    """Return the failure condition of each validation rule, keyed by name."""
    kg = F.col("mass_kg")
    apoapsis = F.col("apoapsis_km")
    periapsis = F.col("periapsis_km")
    return {
        "impossible_value": (F.least(kg, apoapsis, periapsis) <= 0)
        | (F.col("lifespan_years") < 0),
        "heights_swapped": (periapsis > apoapsis) & (apoapsis > 0),
        "mass_units_disagree": F.abs(F.col("mass_lbs") * KG_PER_POUND - kg)
        > 1 + 0.05 * F.abs(kg),
    }


def _peer_group_stats(payloads_df: DataFrame, metrics: list[_Metric]) -> DataFrame:
    """Compute each peer group's share of its type, its deciles and those of its fallback scopes."""
    groups_df = materialize(
        payloads_df.groupBy("peer_group", "type", "orbit").agg(
            F.count("*").alias("peer_count"),
            *(metric.deciles("peer") for metric in metrics),
        )
    )
    global_stats = F.struct(
        F.count("*").alias("table_count"),
        *(metric.deciles("table", 1) for metric in metrics),
    )
    stats_df = groups_df.withColumn("overall", payloads_df.agg(global_stats).scalar())
    stats_df = stats_df.select(*groups_df.columns, "overall.*")
    for column in _SCOPES:
        deciles = (metric.deciles(column) for metric in metrics)
        scope_df = payloads_df.groupBy(column).agg(
            F.count("*").alias(f"{column}_count"), *deciles
        )
        stats_df = salted_join(stats_df, scope_df, column, "left", sized_by=groups_df)

    # Shares are noisy for small types, so smooth them towards the global orbit distribution.
    smoothed_total = F.col("type_count") + MIN_PEERS
    pseudo_count = MIN_PEERS * F.zeroifnull("orbit_count") / F.col("table_count")
    shares = {
        "orbit_share": (F.col("peer_count") + pseudo_count) / smoothed_total,
        "rare_share": F.greatest(
            _RARITY_FACTOR / F.sqrt(smoothed_total), F.lit(RARE_ORBIT_SHARE)
        ),
    }
    return materialize(stats_df.withColumns(shares).drop(*_SCOPES))
