"""DuckDB SQL for the reliability reports."""

from downrange.functions.duckdb_sql import items, label, labels, number, percent, text
from downrange.plans.facts_sql import (
    COMPLETED_LAUNCHES,
    FAILURE_RATE_AGGREGATES,
    LINKED_PAYLOADS,
)

FAILURE_RATE_BY_ROCKET = f"""
SELECT l.rocket, r.name AS rocket_name, r.success_rate_pct AS advertised_pct, {FAILURE_RATE_AGGREGATES},
       100 * (total - failures) < r.success_rate_pct * total AS below_advertised
FROM {COMPLETED_LAUNCHES} l LEFT JOIN rockets r ON r.id = l.rocket
GROUP BY l.rocket, r.name, r.success_rate_pct
"""

FAILURE_RATE_CUBE = f"""
SELECT grouping(year, rocket, launchpad)::INTEGER AS rolled_up, year, rocket, launchpad,
       {FAILURE_RATE_AGGREGATES}
FROM {COMPLETED_LAUNCHES}
GROUP BY CUBE (year, rocket, launchpad) HAVING count(*) > 0
"""

ROLLING_FAILURE_RATE = f"""
WITH flown AS (
    SELECT rocket, year * 12 + month - 1 AS number, success FROM {COMPLETED_LAUNCHES}
    WHERE rocket IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
),
calendar AS (
    SELECT rocket, unnest(generate_series(min(number), max(number))) AS number
    FROM flown GROUP BY rocket
)
SELECT c.rocket, (c.number // 12)::INTEGER AS year, (c.number % 12 + 1)::INTEGER AS month,
       count(*) FILTER (f.number = c.number) AS launch_count, count(f.number) AS total,
       count(*) FILTER (success = 0) AS failures, {percent("failures", "total")} AS failure_rate_pct
FROM calendar c
LEFT JOIN flown f ON f.rocket = c.rocket AND f.number BETWEEN c.number - 11 AND c.number
GROUP BY c.rocket, c.number
"""

_ROCKET_HISTORIES = (
    f"(FROM {COMPLETED_LAUNCHES} WHERE rocket IS NOT NULL AND date_unix IS NOT NULL)"
)

SUCCESS_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rocket ORDER BY date_unix, id) AS place,
           place - row_number() OVER (PARTITION BY rocket, success ORDER BY date_unix, id) AS island
    FROM {_ROCKET_HISTORIES}
),
streaks AS (
    SELECT rocket, count(*) AS size, min(date_unix) AS first_unix, max(date_unix) AS last_unix,
           max(place) AS last_place,
           row_number() OVER (PARTITION BY rocket ORDER BY count(*) DESC, island) AS rank
    FROM numbered WHERE success = 1 GROUP BY rocket, island
)
SELECT r.rocket, launch_count, coalesce(best.size, 0) AS longest_streak,
       best.first_unix AS streak_start_unix, best.last_unix AS streak_end_unix,
       coalesce(latest.size, 0) AS current_streak
FROM (SELECT rocket, count(*) AS launch_count FROM numbered GROUP BY rocket) r
LEFT JOIN streaks best ON best.rocket = r.rocket AND best.rank = 1
LEFT JOIN streaks latest ON latest.rocket = r.rocket AND latest.last_place = launch_count
"""

RETURN_TO_FLIGHT = f"""
SELECT f.id, f.rocket, f.date_unix, s.id AS next_success_id,
       (s.date_unix - f.date_unix) / 86400 AS days_to_return
FROM (FROM {_ROCKET_HISTORIES} WHERE success = 0) f
ASOF LEFT JOIN (
    SELECT rocket, date_unix, min(id) AS id FROM {_ROCKET_HISTORIES} WHERE success = 1 GROUP BY ALL
) s ON s.rocket = f.rocket AND f.date_unix < s.date_unix
"""

FAILURE_REASONS = f"""
SELECT nullif({label(text("reason"))}, '') AS reason, count(*) AS failure_count,
       count(DISTINCT id) AS launch_count, avg({number("time")}) AS mean_time_s
FROM (SELECT id, unnest({items("failures_json")}) AS doc FROM launches)
WHERE json_type(doc) = 'OBJECT'
GROUP BY ALL
"""

FAILURE_RATE_BY_CUSTOMER = f"""
SELECT customer, count(DISTINCT launch_id) AS total,
       count(DISTINCT launch_id) FILTER (success = 0) AS failures,
       {percent("failures", "total")} AS failure_rate_pct,
       coalesce(sum(mass_kg) FILTER (success = 0), 0) AS lost_mass_kg
FROM (
    SELECT *, unnest(list_distinct({labels("customers_json")})) AS customer
    FROM {LINKED_PAYLOADS} WHERE upcoming = 0 AND success IS NOT NULL
)
GROUP BY customer
"""

FAILURE_RATE_BY_CORE_AGE = f"""
SELECT core_flights, {FAILURE_RATE_AGGREGATES}
FROM (
    SELECT success, (SELECT max(flight) FROM launch_cores WHERE launch_id = l.id) AS core_flights
    FROM {COMPLETED_LAUNCHES} l
)
GROUP BY core_flights
"""

STATIC_FIRE_LEAD_TIME = """
SELECT year, count(*) AS launch_count, count(days) AS tested_count, avg(days) AS mean_lead_days,
       median(days) AS median_lead_days
FROM (
    SELECT year, (date_unix - static_fire_date_unix) / 86400 AS days
    FROM launches
    LEFT JOIN launch_dates ON launch_id = date_key AND static_fire_date_unix <= date_unix
    WHERE upcoming = 0 AND date_unix IS NOT NULL
)
GROUP BY year
"""
