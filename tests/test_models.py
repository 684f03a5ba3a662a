"""Evaluate models on held-out rows and compare sketch estimates with exact results."""

import math
import random
from itertools import product

import numpy as np
import pytest

from downrange.functions.duckdb_sql import labels
from downrange.models.flights import (
    predict_core_turnaround,
    predict_landing_success,
    predict_launch_failure,
)
from downrange.models.linear import categorical_feature, with_median
from downrange.models.outliers import flag_unusual_payloads
from downrange.models.payloads import (
    cluster_orbits,
    impute_payload_mass,
    infer_payload_orbit,
)
from downrange.plans.facts_sql import CORE_FLIGHTS, CORE_WINDOW, LINKED_PAYLOADS
from downrange.plans.reports.headline_sql import TOP_CUSTOMERS
from downrange.plans.reports.market import (
    approx_distinct_customers,
    approx_frequent_customers,
)
from downrange.plans.reports.reuse import approx_turnaround_quantiles
from tests.support.compare import assert_same_rows, query
from tests.support.tables import launch, read_rows, write_tables

# Maps each supervised job to a predicate that all of its predictions must satisfy.
PREDICTORS = {
    predict_launch_failure: lambda probability: 0 < probability < 1,
    predict_landing_success: lambda probability: 0 < probability < 1,
    predict_core_turnaround: lambda days: 0 <= days < math.inf,
    impute_payload_mass: lambda mass: 0 < mass < math.inf,
    infer_payload_orbit: lambda orbit: orbit in ("LEO", "leo", "GTO"),
}
SKETCHES = (
    approx_distinct_customers,
    approx_frequent_customers,
    approx_turnaround_quantiles,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def any_folder(request, folder, awkward_tables):
    return folder if request.param == "sample" else awkward_tables


def split_by_role(result):
    return result[result.role == "train"], result[result.role == "test"]


def compute_relative_log_loss(predictions, label_by_id):
    """Return test log loss divided by that of a baseline predicting the training base rate."""
    predictions = predictions.toPandas().set_axis(["id", "role", "chance"], axis=1)
    train, test = split_by_role(
        predictions.assign(happened=predictions.id.map(label_by_id))
    )

    def log_loss(probability):
        return -np.log(np.where(test.happened, probability, 1 - probability)).mean()

    assert len(test) >= 1000
    return log_loss(test.chance) / log_loss(train.happened.mean())


def test_launch_failure_model_beats_base_rate(spark, folder):
    failed = {row["id"]: row["success"] == 0 for row in read_rows(folder, "launches")}
    assert (
        compute_relative_log_loss(predict_launch_failure(spark, folder), failed) < 0.95
    )


def test_landing_success_model_beats_base_rate(spark, folder):
    landed = {
        row["id"]: row["landing_success"] == 1
        for row in read_rows(folder, "launch_cores")
    }
    assert (
        compute_relative_log_loss(predict_landing_success(spark, folder), landed) < 0.9
    )


def test_turnaround_model_beats_median_baseline(spark, folder):
    result = predict_core_turnaround(spark, folder)
    train, test = split_by_role(result.toPandas())
    mae = (test.predicted_days - test.actual_days).abs().mean()
    assert mae < 0.8 * (train.actual_days.median() - test.actual_days).abs().mean()

    turnaround_sql = f"""SELECT id, (lead(date_unix) OVER {CORE_WINDOW} - date_unix) / 86400
                FROM {CORE_FLIGHTS} QUALIFY landing_success = 1"""
    assert_same_rows(
        result.select("id", "actual_days").collect(),
        query(turnaround_sql, folder).fetchall(),
    )


def test_median_estimate_is_robust_to_zero_inflation(spark):
    train_df = spark.range(600).selectExpr(
        "'train' AS role",
        "id % 2 AS kind",
        "IF(id % 3 = 0, 0D, IF(id % 2 = 0, 40D, 300D)) AS days",
    )
    estimates_df = with_median(
        train_df, "days", {"group": categorical_feature("kind")}
    ).select("kind", "estimate")
    assert set(estimates_df.collect()) == {(0, 40.0), (1, 300.0)}


def test_mass_imputation_beats_median_baseline(spark, folder):
    train, test = split_by_role(impute_payload_mass(spark, folder).toPandas())
    log_mae = np.log(test.predicted_kg / test.mass_kg).abs().mean()
    assert log_mae < 0.4 * np.log(train.mass_kg.median() / test.mass_kg).abs().mean()
    assert test.id.str[-1].isin(list("012")).all()


def test_orbit_classifier_beats_majority_class_baseline(spark, folder):
    train, test = split_by_role(infer_payload_orbit(spark, folder).toPandas())
    baseline_error = (test.orbit != train.orbit.mode()[0]).mean()
    assert (test.orbit != test.predicted_orbit).mean() < baseline_error / 5


def test_orbit_clusters_are_compact(spark, folder):
    result = cluster_orbits(spark, folder).toPandas()
    log_altitudes = np.log(result[["apoapsis_km", "periapsis_km"]])
    points = np.column_stack([log_altitudes, result.inclination_deg])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.family) == set(range(8))

    centroids = np.array(
        [points[result.family == cluster].mean(axis=0) for cluster in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.family).mean() >= 0.97
    assert ((points - centroids[result.family]) ** 2).sum() <= 0.15 * (points**2).sum()


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write eight synthetic orbit classes with class-based masses; a third of rows are identical."""
    rng = random.Random(6)
    orbit_classes = list(product((400, 30_000), (10, 40, 70, 100)))

    def make_payload(index):
        altitude, inclination = rng.choice(orbit_classes)
        return {
            "id": f"P{index}",
            "orbit": f"{altitude} km at {inclination}",
            "apoapsis_km": altitude * rng.uniform(1, 1.1),
            "periapsis_km": altitude * rng.uniform(0.9, 1),
            "inclination_deg": inclination + rng.uniform(-1, 1),
            "mass_kg": inclination**2 * rng.uniform(0.9, 1.1),
        }

    payloads = [make_payload(i) for i in range(1000)]
    payloads += [payloads[0] | {"id": None}] * 500
    payloads += [
        {},
        {"id": "", "apoapsis_km": -1.0, "mass_kg": 0.0},
        make_payload(7) | {"orbit": None},
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), payloads=payloads)


def test_orbit_classifier_learns_synthetic_classes(spark, planted):
    _, test = split_by_role(infer_payload_orbit(spark, planted).toPandas())
    assert len(test) == 300
    assert (test.orbit == test.predicted_orbit).mean() > 0.95


def test_orbit_classifier_predicts_classes_beyond_tree_class_limit(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("downrange.models.payloads.TREE_CLASSES", 7)
    assert (
        infer_payload_orbit(spark, planted).select("predicted_orbit").distinct().count()
        == 8
    )


@pytest.mark.parametrize(
    ("heights", "tilts"), [(16, 12), (1, 192)], ids=["grid", "bands"]
)
def test_orbit_classifier_learns_many_separable_classes(
    spark, tmp_path, heights, tilts
):
    rng = random.Random(7)
    payloads = [
        {
            "id": f"P{rng.randrange(10**9)}",
            "orbit": f"{altitude_bin}/{inclination_bin}",
            "apoapsis_km": 1000 * (altitude_bin + rng.uniform(1, 1.3)),
            "periapsis_km": rng.uniform(200, 900),
            "inclination_deg": 180 / tilts * (inclination_bin + rng.uniform(0, 0.3)),
        }
        for altitude_bin, inclination_bin, _ in product(
            range(heights), range(tilts), range(20)
        )
    ]
    result = infer_payload_orbit(spark, write_tables(tmp_path, payloads=payloads))
    _, test = split_by_role(result.toPandas())
    assert (test.orbit != test.predicted_orbit).mean() < 0.1


def test_two_dense_orbit_groups_yield_eight_clusters(spark, tmp_path):
    rng = random.Random(8)
    payloads = [
        {
            "apoapsis_km": apoapsis + rng.uniform(-1, 1),
            "periapsis_km": periapsis + rng.uniform(-1, 1),
            "inclination_deg": inclination + rng.uniform(0, 0.05),
        }
        for apoapsis, periapsis, inclination in [(550, 540, 53)] * 1500
        + [(35_790, 35_780, 0)] * 500
    ]
    clusters_df = cluster_orbits(
        spark, write_tables(tmp_path, payloads=payloads)
    ).select("family")
    assert {row.family for row in clusters_df.collect()} == set(range(8))


def test_mass_imputation_recovers_synthetic_masses(spark, planted):
    result = impute_payload_mass(spark, planted).toPandas()
    _, test = split_by_role(result)
    assert len(result) == 1503
    assert np.log(test.predicted_kg / test.mass_kg).abs().mean() < 0.1


def test_clustering_recovers_synthetic_orbit_classes(spark, planted):
    rows = cluster_orbits(spark, planted).collect()
    assignments = {
        (row.apoapsis_km > 1000, round(row.inclination_deg, -1), row.family)
        for row in rows
    }
    assert sorted(cluster for *_, cluster in assignments) == list(range(8))


def test_all_edge_case_payloads_get_an_outlier_score(spark, awkward_tables, any_size):
    scores = [
        row.score for row in flag_unusual_payloads(spark, awkward_tables).collect()
    ]
    assert len(scores) == len(read_rows(awkward_tables, "payloads"))
    assert all(0 <= score < math.inf for score in scores)


def test_injected_data_entry_errors_are_flagged_with_reason(spark, tmp_path):
    rng = random.Random(5)

    def make_satellite(payload_id, **overrides):
        periapsis = rng.uniform(450, 550)
        defaults = {
            "type": "Satellite",
            "orbit": "LEO",
            "mass_kg": rng.uniform(700, 1400),
            "lifespan_years": rng.choice([5.0, 7.0, 10.0, None]),
            "periapsis_km": periapsis,
            "apoapsis_km": periapsis + rng.uniform(0, 40),
            "inclination_deg": rng.uniform(45, 55),
        }
        return {"id": payload_id, **defaults, **overrides}

    # Synthetic data entry errors, keyed by the reason each should be flagged with.
    errors_by_reason = {
        "mass": {"mass_kg": 1e6},
        "lifespan": {"lifespan_years": 150.0},
        "apoapsis": {"apoapsis_km": 5200.0},
        "inclination": {"inclination_deg": 150.0},
        "rare_orbit_for_type": {"orbit": "HCO"},
        "impossible_value": {"periapsis_km": -480.0},
        "heights_swapped": {"periapsis_km": 530.0, "apoapsis_km": 500.0},
        "mass_units_disagree": {"mass_kg": 1000.0, "mass_lbs": 1000.0},
    }
    payloads = [make_satellite("fine") for _ in range(1500)] + [{"id": "blank"}]
    payloads += [
        make_satellite(reason, **values) for reason, values in errors_by_reason.items()
    ]
    result = flag_unusual_payloads(
        spark, write_tables(tmp_path, payloads=payloads)
    ).collect()

    assert len(result) == len(payloads)
    assert {row.id: row.reasons for row in result if row.is_unusual} == {
        r: [r] for r in errors_by_reason
    }


def test_data_entry_errors_are_flagged_for_rare_and_null_types(spark, tmp_path):
    def make_payloads(payload_id, payload_type, count, **overrides):
        defaults = {
            "id": payload_id,
            "type": payload_type,
            "orbit": "LEO",
            "lifespan_years": 5.0,
        }
        return [
            defaults | {"mass_kg": 900.0 + i % 200} | overrides for i in range(count)
        ]

    # Valid payloads followed by synthetic data entry errors.
    rows = [
        *make_payloads("fine", "Satellite", 900),
        *make_payloads("fine", "Probe", 18),
        *make_payloads("small type", "Probe", 1, mass_kg=1e9, lifespan_years=5000.0),
        *make_payloads("no type", None, 1, mass_kg=1e9),
        *make_payloads("no type or orbit", None, 1, mass_kg=1e9, orbit=None),
        *make_payloads("wrong orbit", "Satellite", 1, orbit="HCO"),
    ]
    result = flag_unusual_payloads(
        spark, write_tables(tmp_path, payloads=rows)
    ).collect()
    assert {row.id: row.reasons for row in result if row.is_unusual} == {
        "small type": ["mass", "lifespan"],
        "no type": ["mass"],
        "no type or orbit": ["mass"],
        "wrong orbit": ["rare_orbit_for_type"],
    }


@pytest.mark.parametrize("job", PREDICTORS)
def test_edge_case_inputs_yield_valid_predictions(spark, awkward_tables, job):
    predictions = [row[-1] for row in job(spark, awkward_tables).collect()]
    assert predictions and all(map(PREDICTORS[job], predictions))


def write_minimal_tables(folder, flight_number, payload_id):
    """Write one payload and two launches that share a core and have identical outcomes."""
    orbit_fields = {
        "apoapsis_km": 500.0,
        "periapsis_km": 400.0,
        "inclination_deg": math.inf,
    }
    landed_core = {"core_id": "c", "landing_attempt": 1, "landing_success": 1}
    return write_tables(
        folder,
        launches=[
            launch(n, flight_number=flight_number, success=1, date_unix=0) for n in "ab"
        ],
        launch_cores=[
            {"id": 1, "launch_id": "a", **landed_core},
            {"id": 2, "launch_id": "b", **landed_core},
        ],
        payloads=[{"id": payload_id, "mass_kg": 1.0, "orbit": "LEO", **orbit_fields}],
    )


@pytest.mark.parametrize("job", PREDICTORS)
def test_held_out_rows_do_not_leak_into_training(spark, tmp_path, job):
    rows = job(
        spark, write_minimal_tables(tmp_path, flight_number=5, payload_id="p0")
    ).collect()
    assert "test" in {row.role for row in rows}
    assert {row[-1] for row in rows} == {None}


@pytest.mark.parametrize("job", PREDICTORS)
def test_training_succeeds_with_constant_label(spark, tmp_path, job):
    rows = job(
        spark, write_minimal_tables(tmp_path, flight_number=1, payload_id=None)
    ).collect()
    assert rows and all(PREDICTORS[job](row[-1]) for row in rows)


def test_clustering_handles_fewer_points_than_clusters(spark, tmp_path):
    (row,) = cluster_orbits(spark, write_minimal_tables(tmp_path, 1, "p")).collect()
    assert row.family in range(8)


@pytest.mark.parametrize(
    "job", [*PREDICTORS, *SKETCHES, cluster_orbits, flag_unusual_payloads]
)
def test_empty_tables_yield_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_approx_distinct_customers_is_within_five_percent(spark, any_folder):
    sql = f"""SELECT grouping(year) = 1, year, count(*), count(DISTINCT name)
              FROM (SELECT year, unnest({labels("customers_json")}) AS name FROM {LINKED_PAYLOADS})
              GROUP BY ROLLUP (year)"""
    exact_counts = {row[:2]: row[2:] for row in query(sql, any_folder).fetchall()}
    result = approx_distinct_customers(spark, any_folder).collect()

    assert len(result) == len(exact_counts)
    for row in result:
        mention_count, distinct_count = exact_counts[row.all_years, row.year]
        assert row.mentions == mention_count
        assert abs(row.customer_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_approx_frequent_customers_finds_all_heavy_hitters(spark, any_folder):
    exact_counts = dict(query(TOP_CUSTOMERS, any_folder).fetchall())
    total = sum(exact_counts.values())
    result = approx_frequent_customers(spark, any_folder).collect()

    heavy_hitters = {
        name for name, count in exact_counts.items() if count >= total / 100
    }
    assert {row.customer for row in result} >= heavy_hitters
    for row in result:
        assert row.mentions == total
        assert exact_counts[row.customer] >= total / 200
        assert abs(row.estimated_count - exact_counts[row.customer]) <= total / 200


def test_approx_turnaround_quantiles_are_within_rank_error_bound(spark, any_folder):
    sql = f"""SELECT rocket, list(gap ORDER BY gap) FROM (
                  SELECT rocket, (date_unix - lag(date_unix) OVER {CORE_WINDOW}) / 86400 AS gap
                  FROM {CORE_FLIGHTS}
              ) WHERE gap IS NOT NULL GROUP BY rocket"""
    gaps_by_rocket = dict(query(sql, any_folder).fetchall())
    result = approx_turnaround_quantiles(spark, any_folder).collect()

    assert len(result) == 5 * len(gaps_by_rocket)
    for row in result:
        gaps = gaps_by_rocket[row.rocket]
        ranks = [rank for rank, gap in enumerate(gaps, 1) if gap == row.gap_days]
        assert row.gap_count == len(gaps)
        assert (
            min(abs(rank - len(gaps) * row.pct / 100) for rank in ranks)
            <= len(gaps) / 100 + 1
        )
