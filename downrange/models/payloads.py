"""Imputation of missing payload data and orbit clustering."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import clamp
from downrange.jobs import job
from downrange.models.linear import categorical_feature, magnitude, with_mean
from downrange.models.roles import split_by_id, train_rows
from downrange.operators.skew import salted_join
from downrange.schemas import PAYLOADS
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import read_table
from downrange.workspace import materialize

ORBIT_NUMBERS = ("apoapsis_km", "periapsis_km", "inclination_deg")
ORBIT_FAMILIES = 8

# In training, this many of the most frequent orbits get their own label; the rest are hashed.
TREE_CLASSES = 32
_SHARED_LABELS = 48
_MAX_BINS = 4_096

# Spark's own limit, which allows a billion leaves.
_MAX_TREE_DEPTH = 30

# Inputs are clamped to these bounds so that the arithmetic stays finite.
_MAX_VALUE = 1e100
_MAX_LOG_VALUE = 700

_SEED = 1


@job
def impute_payload_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every payload's mass from its type, orbit and lifespan, to impute missing values.

    Masses span orders of magnitude, so the target is log-transformed. The mass in pounds
    is excluded because it would leak the target.
    """
    df = split_by_id(
        repartition_for_parallelism(read_table(spark, folder, PAYLOADS)),
        F.col("mass_kg") > 0,
    )
    features = {
        "kind": categorical_feature("type"),
        "destination": categorical_feature("orbit"),
        "zone": categorical_feature("regime"),
        "is_reused": categorical_feature("reused"),
        "life": magnitude("lifespan_years", steps_per_doubling=2),
        "height": magnitude("apoapsis_km"),
    }
    scored_df = with_mean(df, F.ln(clamp("mass_kg", 0, _MAX_VALUE)), features)
    predicted_kg = F.exp(clamp("estimate", -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
    return scored_df.select("id", "mass_kg", "role", predicted_kg.alias("predicted_kg"))


@job
def infer_payload_orbit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each payload's orbit class from its altitudes and inclination with a decision tree.

    Orbit classes are defined by thresholds on those features, which is what a tree learns.
    Each leaf predicts the most frequent orbit among its training rows, however rare that orbit
    is overall.
    """
    features = F.array(
        *(clamp(column, -_MAX_VALUE, _MAX_VALUE) for column in ORBIT_NUMBERS)
    )
    features_df = (
        read_table(spark, folder, PAYLOADS)
        .dropna(subset=ORBIT_NUMBERS)
        .select("id", "orbit", array_to_vector(features).alias("features"))
    )
    df = split_by_id(features_df, F.isnotnull("orbit"))
    train_df = train_rows(df)
    class_counts_df = materialize(train_df.groupBy("orbit").count())
    if class_counts_df.isEmpty():
        null_orbit = F.lit(None).cast("string")
        return df.select("id", "orbit", "role", null_orbit.alias("predicted_orbit"))

    tree = _fit_decision_tree(train_df, class_counts_df)
    with_leaf_df = materialize(tree.transform(df).select("id", "orbit", "role", "leaf"))
    leaf_predictions_df = (
        train_rows(with_leaf_df)
        .groupBy("leaf", "orbit")
        .count()
        .groupBy("leaf")
        .agg(
            F.min_by("orbit", F.struct(-F.col("count"), "orbit")).alias(
                "predicted_orbit"
            )
        )
    )
    predictions_df = salted_join(with_leaf_df, leaf_predictions_df, "leaf", "left")
    return predictions_df.select("id", "orbit", "role", "predicted_orbit")


def _fit_decision_tree(
    train_df: DataFrame, class_counts_df: DataFrame
) -> DecisionTreeClassificationModel:
    """Fit a tree that splits while it can separate orbits, scaling its bins with the class count.

    Rare orbits are hashed into shared labels to bound the size of the per-node statistics. Two
    orbits stay unseparated only if they are adjacent in feature space and their labels collide.
    """
    num_classes = class_counts_df.count()
    top_orbits = [
        row.orbit
        for row in class_counts_df.orderBy(F.desc("count"), "orbit").take(TREE_CLASSES)
    ]
    num_buckets = min(_SHARED_LABELS, (num_classes - len(top_orbits)) ** 2 + 1)
    rank = F.array_position(F.lit(top_orbits), F.col("orbit"))
    label = F.when(rank > 0, rank - 1).otherwise(
        len(top_orbits) + F.pmod(F.xxhash64("orbit"), num_buckets)
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(top_orbits) + num_buckets}
    }
    tree = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=_MAX_TREE_DEPTH,
        maxBins=min(max(128, 16 * num_classes), _MAX_BINS),
        minInfoGain=min(0.01, 1 / num_classes),
        seed=_SEED,
        leafCol="leaf",
    )
    return tree.fit(
        train_df.select("features", label.alias("label", metadata=label_metadata))
    )


@job
def cluster_orbits(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster payloads into eight orbit families with k-means, ignoring their orbit labels.

    The features are log apoapsis, log periapsis and inclination, each standardised. The model
    is fitted on the distinct points, weighted by payload count, and every payload is assigned
    to the nearest centroid. Fewer than eight distinct points yield fewer clusters.
    """
    df = (
        read_table(spark, folder, PAYLOADS)
        .where("apoapsis_km > 0 AND periapsis_km > 0 AND inclination_deg IS NOT NULL")
        .select("id", *ORBIT_NUMBERS)
    )
    apoapsis, periapsis, inclination = (
        clamp(name, -_MAX_VALUE, _MAX_VALUE) for name in ORBIT_NUMBERS
    )
    features = (F.ln(apoapsis), F.ln(periapsis), inclination)
    moments = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return df.withColumn("family", F.lit(0))
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]

    points_df = materialize(
        df.groupBy(F.array(*scaled_features).alias("point")).count()
    )
    num_clusters = min(ORBIT_FAMILIES, points_df.count())
    if num_clusters < 2:
        return df.withColumn("family", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        initSteps=5,
        maxIter=50,
        tol=1e-6,
        seed=_SEED,
        solver="row",
        weightCol="count",
        predictionCol="family",
    )
    train_df = points_df.withColumn("features", array_to_vector("point"))
    model = kmeans.fit(train_df)
    if len(model.clusterCenters()) < num_clusters:
        # A few outliers can dominate the k-means|| initialisation sample, leaving too few centroids.
        model = kmeans.setInitMode("random").fit(train_df)
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    return model.transform(features_df).drop("features")
