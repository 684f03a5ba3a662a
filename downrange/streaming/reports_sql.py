"""DuckDB SQL for the results of the streaming reports after the feeds are fully consumed."""

from downrange.functions.duckdb_sql import array, date, items, labels, text
from downrange.plans.facts_sql import (
    LAUNCH_RECORDS,
    OUTCOME_AGGREGATES,
    PAYLOAD_RECORDS,
)

_LATEST_LAUNCHES = f"""(
    FROM {LAUNCH_RECORDS} WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)"""

STREAM_FAILURE_RATE_BY_YEAR = f"""
SELECT year({date(text("date_utc"))})::INTEGER AS year, {OUTCOME_AGGREGATES}
FROM {_LATEST_LAUNCHES} WHERE upcoming = 0 AND success IS NOT NULL
GROUP BY 1
"""

STREAM_CUSTOMER_COUNTS = f"""
WITH newest AS (
    SELECT {array("customers")} AS names FROM {PAYLOAD_RECORDS} WHERE launch_id <> ''
    QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY id)
)
SELECT customer, count(*) AS payload_count
FROM (SELECT unnest({labels("names")}) AS customer FROM newest)
GROUP BY customer
"""

STREAM_CORE_TURNAROUND = f"""
WITH flights AS (
    SELECT date_unix, {text("core", "element")} AS core_id
    FROM (SELECT date_unix, unnest({items(array("cores"))}) AS element FROM {_LATEST_LAUNCHES})
    WHERE date_unix IS NOT NULL AND core_id IS NOT NULL
)
SELECT core_id, count(*) AS flights, max(date_unix) AS last_unix,
       avg(gap) / 86400 AS mean_gap_days, min(gap) / 86400 AS min_gap_days
FROM (
    SELECT *, date_unix::HUGEINT
              - lag(date_unix) OVER (PARTITION BY core_id ORDER BY date_unix) AS gap
    FROM flights
)
GROUP BY core_id
"""
