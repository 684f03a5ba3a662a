"""DuckDB SQL for the cargo reports."""

from downrange.functions.duckdb_sql import labels
from downrange.plans.facts_sql import COMPLETED_LAUNCHES, LINKED_PAYLOADS

_DELIVERED_PAYLOADS = f"(FROM {LINKED_PAYLOADS} WHERE upcoming = 0 AND success = 1)"

LAUNCH_MANIFEST = f"""
WITH customers AS (SELECT launch_id, unnest({labels("customers_json")}) AS customer FROM payloads)
SELECT l.id, l.name, r.name AS rocket_name, d.date_utc,
       (SELECT coalesce(list(core_id ORDER BY c.id), []) FROM launch_cores c
        WHERE c.launch_id = l.id AND core_id IS NOT NULL) AS core_ids,
       (SELECT count(*) FROM payloads p WHERE p.launch_id = l.id) AS payload_count,
       (SELECT sum(p.mass_kg) FROM payloads p WHERE p.launch_id = l.id) AS payload_mass_kg,
       (SELECT count(DISTINCT customer) FROM customers c WHERE c.launch_id = l.id) AS customer_count
FROM launches l
LEFT JOIN rockets r ON r.id = l.rocket
LEFT JOIN launch_dates d ON d.launch_id = l.date_key
"""

MASS_TO_ORBIT = f"""
SELECT *, sum(mass_kg) OVER (PARTITION BY orbit ORDER BY year) AS cumulative_mass_kg
FROM (
    SELECT orbit, year, count(*) AS payload_count, count(*) - count(mass) AS unknown_mass_count,
           coalesce(sum(mass), 0) AS mass_kg
    FROM (SELECT orbit, year, coalesce(mass_kg, mass_lbs * 0.45359237) AS mass FROM {_DELIVERED_PAYLOADS})
    WHERE year IS NOT NULL GROUP BY ALL
)
"""

COST_PER_KG_BY_ROCKET = f"""
SELECT *, total_cost / nullif(delivered_kg, 0) AS cost_per_kg
FROM (
    SELECT r.id AS rocket, r.name AS rocket_name, count(*) AS launch_count,
           count(*) * cost_per_launch::DOUBLE AS total_cost,
           (SELECT coalesce(sum(p.mass_kg), 0) FROM {_DELIVERED_PAYLOADS} p
            WHERE p.rocket = r.id AND p.mass_kg > 0) AS delivered_kg
    FROM rockets r JOIN {COMPLETED_LAUNCHES} l ON l.rocket = r.id
    GROUP BY r.id, r.name, cost_per_launch
)
"""

ACTIVE_PAYLOADS_BY_YEAR = f"""
SELECT orbit, (year + age)::INTEGER AS year, count(*) AS active_count,
       count(*) FILTER (age = 0) AS launched_count,
       count(*) FILTER (age = life - 1) AS retiring_count
FROM (
    SELECT *, unnest(range(least(life, horizon - year + 1)::BIGINT)) AS age
    FROM (
        SELECT orbit, year, ceil(lifespan_years) AS life, max(year) OVER () AS horizon
        FROM {_DELIVERED_PAYLOADS} WHERE lifespan_years > 0 AND year BETWEEN 1 AND 9999
    )
)
GROUP BY 1, 2
"""
