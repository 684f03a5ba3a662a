"""DuckDB SQL for the data quality checks on feed records."""

from downrange.functions.duckdb_sql import flag, json_value, kind
from downrange.plans.facts_sql import LAUNCH_RECORDS, PAYLOAD_RECORDS, ROCKET_RECORDS

VALIDATE_BATCHES = f"""
SELECT batch_id,
       count(*) FILTER (feed = 'rockets') AS rockets_fetched,
       count(*) FILTER (feed = 'launches') AS launches_fetched,
       count(*) FILTER (feed = 'payloads') AS payloads_fetched,
       count(*) FILTER (feed = 'rockets' AND bad) AS bad_rockets,
       count(*) FILTER (feed = 'launches' AND bad) AS bad_launches,
       NOT bool_or(bad) AS accepted
FROM (
    SELECT batch_id, 'rockets' AS feed, name IS NULL AS bad FROM {ROCKET_RECORDS}
    UNION ALL SELECT batch_id, 'launches', NOT complete FROM {LAUNCH_RECORDS}
    UNION ALL SELECT batch_id, 'payloads', false FROM payload_feed
)
GROUP BY batch_id
"""

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, seq, '{field}' AS field, batch_id
        FROM {records} WHERE {field} IS NULL"""
    for feed, records, fields in (
        ("rockets", ROCKET_RECORDS, ["name"]),
        ("launches", LAUNCH_RECORDS, ["id", "name", "flight_number", "upcoming"]),
    )
    for field in fields
)

CHECK_UNIQUE = f"""
WITH uses (table_name, column_name, key_value, is_fed) AS (
    SELECT 'rockets', 'id', id, false FROM rockets
    UNION ALL SELECT 'rockets', 'id', id, true FROM {ROCKET_RECORDS}
    UNION ALL SELECT 'rockets', 'name', name, false FROM rockets
    UNION ALL SELECT 'rockets', 'name', name, true FROM {ROCKET_RECORDS}
    UNION ALL SELECT 'launches', 'id', id, false FROM launches
    UNION ALL SELECT 'launches', 'id', id, true FROM {LAUNCH_RECORDS}
    UNION ALL SELECT 'launches', 'name', name, false FROM launches
    UNION ALL SELECT 'launches', 'name', name, true FROM {LAUNCH_RECORDS}
    UNION ALL SELECT 'launch_dates', 'launch_id', launch_id, false FROM launch_dates
    UNION ALL SELECT 'launch_dates', 'launch_id', id, true FROM {LAUNCH_RECORDS}
    UNION ALL SELECT 'payloads', 'id', id, false FROM payloads
    UNION ALL SELECT 'payloads', 'id', id, true FROM {PAYLOAD_RECORDS}
    UNION ALL SELECT 'launch_cores', 'id', id::VARCHAR, false FROM launch_cores
)
SELECT table_name, column_name, key_value,
       count(*) FILTER (NOT is_fed) AS stored_rows, count(*) FILTER (is_fed) AS fed_rows
FROM uses WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_FLAG_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, {kind(name)} AS kind, {flag(name)} AS given FROM launch_feed"
    for name in ("tbd", "net", "success", "upcoming", "auto_update")
)

COERCE_FEED_FLAGS = f"""
WITH readings AS (
    SELECT *, IF(field = 'auto_update' AND kind IS NULL, 1, given) AS flag FROM ({_FLAG_VALUES})
)
SELECT field, count(*) FILTER (flag = 0) AS zero_count, count(*) FILTER (flag = 1) AS one_count,
       count(readings.field) - count(flag) AS null_count,
       count(readings.field) - count(kind) AS absent_count,
       count(*) FILTER (kind NOT IN ('BOOLEAN', 'NULL')) AS coerced_count
FROM (SELECT unnest(['tbd', 'net', 'success', 'upcoming', 'auto_update']) AS field)
LEFT JOIN readings USING (field)
GROUP BY field
"""

FEED_FIELD_PROFILE = f"""
WITH records AS (
    SELECT *, {json_value("doc")} AS parsed, count(*) OVER (PARTITION BY feed) AS feed_records
    FROM (
        SELECT 'rockets' AS feed, * FROM rocket_feed
        UNION ALL SELECT 'launches', * FROM launch_feed
        UNION ALL SELECT 'payloads', * FROM payload_feed
    )
),
members AS (
    SELECT feed, feed_records, batch_id, unnest(json_keys(parsed)) AS field,
           unnest(json_type(parsed, '$.*')) AS json_kind
    FROM records WHERE json_type(parsed) = 'OBJECT'
)
SELECT feed, field,
       CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS kind,
       count(*) AS records, 100 * count(*) / max(feed_records) AS share_pct,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM members
GROUP BY ALL
"""
