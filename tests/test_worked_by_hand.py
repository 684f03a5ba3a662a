"""Test every exact report and check against hand-computed results for five synthetic launches."""

import pytest

from downrange.jobs import all_jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import feed, launch, launch_record, write_tables

DAY = 86_400


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    launch_rows = rows(
        "id rocket year month date_unix success upcoming launchpad",
        ("a", "r1", 2019, 11, 0, 1, 0, "P"),
        ("b", "r1", 2019, 12, 10 * DAY, 0, 0, "P"),
        ("c", "r1", 2020, 2, 40 * DAY, 1, 0, "P"),
        ("d", "r9", 2020, 2, 50 * DAY, 1, 0, "Q"),
        ("e", "r1", 2020, 3, 60 * DAY, None, 1, "P"),
    )
    extra_fields = rows(
        "fairings_reused fairings_recovery_attempt fairings_recovered ships_json crew_json",
        (0, 1, 1, '["s"]', '[{"crew": "k"}]'),
        (None, 1, 0),
        (1, None, None, '["s", "s"]', '[{"crew": "k", "role": 1, "role": 2}]'),
        (None, None, None, '["s"],"end of text"] junk'),
        (),
    )
    extra_fields[1][
        "failures_json"
    ] = '[{"time": 30, "reason": " Leak "}, {"time": 10, "at": 1, "at": 2, "reason": "leak"}]'
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        rockets=rows(
            "id name active cost_per_launch success_rate_pct company",
            ("r1", "Alpha", 1, 100, 90, "Lift"),
        ),
        launches=[
            launch(row.pop("id"), **row, **extra)
            for row, extra in zip(launch_rows, extra_fields)
        ],
        launch_dates=rows(
            "launch_id date_utc date_precision static_fire_date_unix",
            ("a", "1970-01-01", "hour", -2 * DAY),
            ("b", "1970-01-11T01:00:00Z", "day", 6 * DAY),
            ("c", "1970-02-10", "hour", 41 * DAY),
            ("d", "junk"),
            ("gone",),
        ),
        launch_cores=rows(
            "id launch_id core_id flight reused landing_attempt landing_success landing_type",
            (1, "a", "c1", 1, 0, 1, 1, "barge"),
            (2, "b", "c1", 2, 1, 1, 1, "barge"),
            (3, "c", "c1", 4, 1, 1, 0, "barge"),
            (4, "c", "c2", 1, 0, 1, 1, "ground"),
            (5, "d"),
        ),
        payloads=rows(
            "id launch_id customers_json manufacturers_json orbit mass_kg mass_lbs "
            "lifespan_years reused norad_ids_json apoapsis_km periapsis_km",
            ("p1", "a", '["Ann", "bob"]', '["Make"]', "LEO", 10, 22, 1.5, 0, "[7]"),
            ("p2", "b", '["ann"]', '["Make"]', "LEO", 5, None, None, 0, "[7, 8]"),
            ("p3", "c", '[" Ann "]', '["Build"]', "LEO", None, 100, 1, 1),
            ("p4", "c", '["Cy"]', '["Make"]', "GTO", 30, 30, None, 0, "[]", 100, 200),
        ),
        rocket_feed=feed([{"id": "r1", "name": "New"}]),
        launch_feed=feed(
            [launch_record("a", success="yes")],
            [{"id": "f", "name": "", "flight_number": "one"}],
        ),
    )


EXPECTED_ROWS_BY_JOB = {
    "launch_manifest": [
        ("a", "Name of a", "Alpha", "1970-01-01", ["c1"], 1, 10.0, 2),
        ("b", "Name of b", "Alpha", "1970-01-11T01:00:00Z", ["c1"], 1, 5.0, 1),
        ("c", "Name of c", "Alpha", "1970-02-10", ["c1", "c2"], 2, 30.0, 2),
        ("d", "Name of d", None, "junk", [], 0, None, 0),
        ("e", "Name of e", "Alpha", None, [], 0, None, 0),
    ],
    "mass_to_orbit": [
        ("LEO", 2019, 1, 0, 10.0, 10.0),
        ("LEO", 2020, 1, 0, 45.359237, 55.359237),
        ("GTO", 2020, 1, 0, 30.0, 30.0),
    ],
    "cost_per_kg_by_rocket": [("r1", "Alpha", 3, 300.0, 40.0, 7.5)],
    "active_payloads_by_year": [("LEO", 2019, 1, 1, 0), ("LEO", 2020, 2, 1, 2)],
    "top_customers_by_year": [
        (2019, 1, "ann", 2, 66.7),
        (2019, 2, "bob", 1, 33.3),
        (2020, 1, "ann", 1, 50.0),
        (2020, 2, "cy", 1, 50.0),
    ],
    "market_concentration": [
        ("customers", 2019, 2, 3, "ann", 2 / 3, 5 / 9),
        ("customers", 2020, 2, 2, "ann", 0.5, 0.5),
        ("manufacturers", 2019, 1, 2, "make", 1.0, 1.0),
        ("manufacturers", 2020, 2, 2, "build", 0.5, 0.5),
    ],
    "customer_manufacturer_pairs": [
        ("ann", "make", 2, 2 / 3, 8 / 9),
        ("ann", "build", 1, 1 / 3, 4 / 3),
        ("bob", "make", 1, 1.0, 4 / 3),
        ("cy", "make", 1, 1.0, 4 / 3),
    ],
    "customer_cohorts": [
        (2019, 0, 2, 2, 100.0),
        (2019, 1, 1, 2, 50.0),
        (2020, 0, 1, 1, 100.0),
    ],
    "failure_rate_by_rocket": [
        ("r1", "Alpha", 90, 1, 3, 33.33, True),
        ("r9", None, None, 0, 1, 0.0, None),
    ],
    "failure_rate_cube WHERE rolled_up IN (3, 6, 7)": [
        (3, 2019, None, None, 1, 2, 50.0),
        (3, 2020, None, None, 0, 2, 0.0),
        (6, None, None, "P", 1, 3, 33.33),
        (6, None, None, "Q", 0, 1, 0.0),
        (7, None, None, None, 1, 4, 25.0),
    ],
    "rolling_failure_rate": [
        ("r1", 2019, 11, 1, 1, 0, 0.0),
        ("r1", 2019, 12, 1, 2, 1, 50.0),
        ("r1", 2020, 1, 0, 2, 1, 50.0),
        ("r1", 2020, 2, 1, 3, 1, 33.33),
        ("r9", 2020, 2, 1, 1, 0, 0.0),
    ],
    "success_streaks": [("r1", 3, 1, 0, 0, 1), ("r9", 1, 1, 50 * DAY, 50 * DAY, 1)],
    "return_to_flight": [("b", "r1", 10 * DAY, "c", 30.0)],
    "failure_reasons": [("leak", 2, 1, 20.0)],
    "failure_rate_by_customer": [
        ("ann", 3, 1, 33.33, 5.0),
        ("bob", 1, 0, 0.0, 0.0),
        ("cy", 1, 0, 0.0, 0.0),
    ],
    "failure_rate_by_core_age": [
        (1, 0, 1, 0.0),
        (2, 1, 1, 100.0),
        (4, 0, 1, 0.0),
        (None, 0, 1, 0.0),
    ],
    "static_fire_lead_time": [(2019, 2, 2, 3.0, 3.0), (2020, 2, 0, None, None)],
    "core_reuse_gaps": [
        (1, "c1", "a", 0, None, None),
        (2, "c1", "b", 10 * DAY, 0, 10.0),
        (3, "c1", "c", 40 * DAY, 10 * DAY, 30.0),
        (4, "c2", "c", 40 * DAY, None, None),
        (5, None, "d", 50 * DAY, None, None),
    ],
    "core_service_record": [
        ("c1", 3, 2, 0, 40 * DAY, "c", 10.0, 20.0, 30.0),
        ("c2", 1, 1, 40 * DAY, 40 * DAY, "c", None, None, None),
    ],
    "turnaround_by_year": [(2019, 1, 10.0, 10.0, 10.0), (2020, 1, 30.0, 30.0, 30.0)],
    "core_reflight_curve": [(10, 2, 1, 0.5), (30, 1, 1, 0.0)],
    "landing_success_rates": [
        (2019, "barge", 2, 2, 0, 100.0),
        (2020, "barge", 1, 0, 1, 0.0),
        (2020, "ground", 1, 1, 0, 100.0),
    ],
    "hardware_reuse_by_year": [(2019, 2, 1, 0, 0, 2, 1), (2020, 2, 1, 1, 1, 0, 0)],
    "launchpad_turnaround": [
        ("P", 3, 20.0, 30.0, 2, 10 * DAY),
        ("Q", 1, None, None, 1, 50 * DAY),
    ],
    "listed_asset_reuse": [
        ("ship", "s", 2, 0, 40 * DAY, 40.0),
        ("crew", "k", 2, 0, 40 * DAY, 40.0),
    ],
    "run_sql": [("Lift", "LEO", 1, None), ("Lift", "GTO", 1, 30.0)],
    "check_foreign_key": [
        ("launch_cores", "launch_id", True, 5, 0, 0, 0),
        ("payloads", "launch_id", True, 4, 0, 0, 0),
        ("launch_dates", "launch_id", False, 5, 0, 1, 1),
        ("launches", "date_key", False, 5, 0, 1, 1),
        ("launches", "rocket", False, 5, 0, 1, 1),
    ],
    "check_date_agreement": [
        ("b", "unix_differs", -3600),
        ("c", "fired_after_launch", DAY),
        ("d", "bad_utc", None),
        ("e", "bad_utc", None),
    ],
    "check_core_flight_numbers": [(3, "c1", "c", 4, 3)],
    "shared_catalogue_numbers": [(7, 2, "p1", "p2", 2)],
    "check_payload_measures": [
        ("p4", None, "c", "masses_differ"),
        ("p4", None, "c", "heights_swapped"),
    ],
    "check_flag_domain WHERE column_name = 'success'": [
        ("launches", "success", 1, 3, 1, 0)
    ],
    "check_json_columns WHERE column_name IN ('ships_json', 'crew_json')": [
        ("launches", "ships_json", 2, 1, 0, 0, 2),
        ("launches", "crew_json", 3, 0, 0, 0, 2),
    ],
    "validate_batches": [(1, 1, 1, 0, 0, 0, True), (2, 0, 1, 0, 0, 1, False)],
    "check_not_null": [
        ("launches", 2, "flight_number", 2),
        ("launches", 2, "upcoming", 2),
    ],
    "check_unique": [
        ("rockets", "id", "r1", 1, 1),
        ("launches", "id", "a", 1, 1),
        ("launches", "name", "Name of a", 1, 1),
        ("launch_dates", "launch_id", "a", 1, 1),
    ],
    "coerce_feed_flags": [
        ("tbd", 0, 0, 2, 2, 0),
        ("net", 0, 0, 2, 2, 0),
        ("success", 0, 1, 1, 1, 1),
        ("upcoming", 1, 0, 1, 1, 0),
        ("auto_update", 0, 2, 0, 2, 0),
    ],
    "feed_field_profile WHERE field = 'flight_number'": [
        ("launches", "flight_number", "number", 1, 50.0, 1, 1),
        ("launches", "flight_number", "string", 1, 50.0, 2, 2),
    ],
}


@pytest.mark.parametrize("question", EXPECTED_ROWS_BY_JOB)
def test_job_output_matches_expected_rows(spark, folder, question):
    job_name, _, condition = question.partition(" WHERE ")
    result_df = all_jobs()[job_name](spark, folder).where(condition or "true")
    assert_same_rows(result_df.collect(), EXPECTED_ROWS_BY_JOB[question])
