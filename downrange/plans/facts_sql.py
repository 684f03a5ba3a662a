"""Subqueries shared by the DuckDB reference queries."""

from downrange.functions.duckdb_sql import flag, integer, labels, percent, text

COMPLETED_LAUNCHES = (
    "(SELECT * FROM launches WHERE upcoming = 0 AND success IS NOT NULL)"
)

FAILURE_COUNT = "count(*) FILTER (success = 0)"
FAILURE_RATE_AGGREGATES = f"""{FAILURE_COUNT} AS failures, count(*) AS total,
    {percent(FAILURE_COUNT, "count(*)")} AS failure_rate_pct"""
OUTCOME_AGGREGATES = f"""{FAILURE_COUNT} AS failures, count(*) FILTER (success = 1) AS successes,
    count(*) AS total, {percent(FAILURE_COUNT, "count(*)")} AS failure_rate_pct"""

CORE_FLIGHTS = """(
    SELECT c.*, l.date_unix, l.year, l.rocket, l.upcoming
    FROM launch_cores c JOIN launches l ON l.id = c.launch_id
    WHERE c.core_id IS NOT NULL AND l.date_unix IS NOT NULL
)"""
CORE_WINDOW = "(PARTITION BY core_id ORDER BY date_unix NULLS FIRST, id)"

LINKED_PAYLOADS = """(
    SELECT p.*, l.year, l.upcoming, l.success, l.rocket
    FROM payloads p JOIN launches l ON l.id = p.launch_id
)"""

PAYLOAD_PARTY_PAIRS = f"""(
    SELECT row_id, customer, unnest(manufacturers) AS manufacturer
    FROM (
        SELECT row_id, unnest(customers) AS customer, manufacturers
        FROM (
            SELECT row_number() OVER () AS row_id,
                   list_distinct({labels("customers_json")}) AS customers,
                   list_distinct({labels("manufacturers_json")}) AS manufacturers
            FROM payloads
        )
    )
)"""

ROCKET_RECORDS = (
    f"(SELECT *, {text('id')} AS id, {text('name')} AS name FROM rocket_feed)"
)

LAUNCH_RECORDS = f"""(
    SELECT *, {text("id")} AS id, {text("name")} AS name,
           {integer("flight_number")} AS flight_number, {integer("date_unix")} AS date_unix,
           {flag("upcoming")} AS upcoming, {flag("success")} AS success,
           id IS NOT NULL AND name IS NOT NULL AND flight_number IS NOT NULL
               AND upcoming IS NOT NULL AS complete
    FROM launch_feed
)"""

PAYLOAD_RECORDS = f"""(
    SELECT *, {text("id")} AS id, {text("launch")} AS launch_id FROM payload_feed
)"""
