"""DuckDB SQL for the reuse reports."""

from downrange.functions.duckdb_sql import items, percent, json_strings, text
from downrange.plans.facts_sql import CORE_FLIGHTS, CORE_WINDOW

_GAP_DAYS = f"(date_unix - lag(date_unix) OVER {CORE_WINDOW}) / 86400"

CORE_REUSE_GAPS = f"""
SELECT *, lag(date_unix) OVER {CORE_WINDOW} AS previous_unix, {_GAP_DAYS} AS days_between
FROM (
    SELECT c.id, core_id, launch_id, date_unix
    FROM launch_cores c JOIN launches l ON l.id = c.launch_id
)
"""

CORE_SERVICE_RECORD = f"""
SELECT core_id, count(*) AS flights, count(*) FILTER (landing_success = 1) AS landings,
       min(date_unix) AS first_unix, max(date_unix) AS last_unix,
       last(launch_id ORDER BY date_unix, id) AS last_launch_id,
       min(gap) AS min_gap_days, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM (SELECT *, {_GAP_DAYS} AS gap FROM {CORE_FLIGHTS} WHERE upcoming = 0)
GROUP BY core_id
"""

TURNAROUND_BY_YEAR = f"""
SELECT year, count(*) AS gap_count, avg(gap) AS mean_days, median(gap) AS median_days,
       quantile_cont(gap, 0.9) AS p90_days
FROM (SELECT year, {_GAP_DAYS} AS gap FROM {CORE_FLIGHTS})
WHERE gap IS NOT NULL
GROUP BY year
"""

CORE_REFLIGHT_CURVE = f"""
WITH flights AS (
    SELECT *, lead(date_unix) OVER {CORE_WINDOW} AS next_unix, max(date_unix) OVER () AS horizon
    FROM {CORE_FLIGHTS} WHERE upcoming = 0
),
lengths AS (
    SELECT (coalesce(next_unix, horizon) - date_unix) // 86400 AS wait_days,
           (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(next_unix) AS reflown
    FROM flights WHERE landing_success = 1 GROUP BY wait_days
)
SELECT *, product(1 - reflown / at_risk) OVER (ORDER BY wait_days) AS still_waiting
FROM lengths WHERE reflown > 0
"""

LANDING_SUCCESS_RATES = f"""
SELECT year, landing_type, count(*) AS attempts, count(*) FILTER (landing_success = 1) AS landed,
       count(*) FILTER (landing_success = 0) AS lost,
       {percent("landed", "landed + lost")} AS success_rate_pct
FROM launch_cores JOIN launches ON launches.id = launch_id
WHERE landing_attempt = 1 AND upcoming = 0
GROUP BY year, landing_type
"""

HARDWARE_REUSE_BY_YEAR = """
SELECT year, count(*) AS launch_count,
       count(*) FILTER (id IN (SELECT launch_id FROM launch_cores WHERE reused = 1))
           AS with_reused_core,
       count(*) FILTER (id IN (SELECT launch_id FROM payloads WHERE reused = 1))
           AS with_reused_payload,
       count(*) FILTER (fairings_reused = 1) AS with_reused_fairings,
       count(*) FILTER (fairings_recovery_attempt = 1) AS fairing_attempts,
       count(*) FILTER (fairings_recovery_attempt = 1 AND fairings_recovered = 1)
           AS fairing_recoveries
FROM launches WHERE upcoming = 0
GROUP BY year
"""

LAUNCHPAD_TURNAROUND = """
SELECT launchpad, count(*) AS launch_count, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days,
       max(recent) AS peak_30_days,
       first(date_unix ORDER BY recent DESC, date_unix) AS peak_end_unix
FROM (
    SELECT launchpad, date_unix, (date_unix - lag(date_unix) OVER w) / 86400 AS gap,
           count(*) OVER (w RANGE BETWEEN 2591999 PRECEDING AND CURRENT ROW) AS recent
    FROM launches WHERE upcoming = 0 AND launchpad IS NOT NULL AND date_unix IS NOT NULL
    WINDOW w AS (PARTITION BY launchpad ORDER BY date_unix)
)
GROUP BY launchpad
"""

LISTED_ASSET_REUSE = f"""
WITH flown AS (FROM launches WHERE upcoming = 0),
missions AS (
    SELECT id, date_unix, 'ship' AS kind, unnest({json_strings("ships_json")}) AS asset_id FROM flown
    UNION SELECT id, date_unix, 'ship', unnest({json_strings("fairings_ships_json")}) FROM flown
    UNION SELECT id, date_unix, 'capsule', unnest({json_strings("capsules_json")}) FROM flown
    UNION SELECT id, date_unix, 'crew', {text("crew")}
          FROM (SELECT id, date_unix, unnest({items("crew_json")}) AS doc FROM flown)
)
SELECT kind, asset_id, count(*) AS missions, min(date_unix) AS first_unix,
       max(date_unix) AS last_unix, avg(gap) / 86400 AS mean_gap_days
FROM (
    SELECT *,
           date_unix - lag(date_unix) OVER (PARTITION BY kind, asset_id ORDER BY date_unix) AS gap
    FROM missions WHERE asset_id <> ''
)
GROUP BY ALL
"""
