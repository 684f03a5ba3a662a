"""DuckDB SQL for single-step loads into an empty store.

Batch-by-batch loads are tested against a record-by-record reference model instead.
"""

from downrange.functions.duckdb_sql import array, date, items, json_array, text
from downrange.plans.facts_sql import LAUNCH_RECORDS, PAYLOAD_RECORDS, ROCKET_RECORDS
from downrange.plans.ingest.merges_sql import latest_versions_sql
from downrange.plans.ingest.responses_sql import SCAN_JSON_ARRAY
from downrange.plans.reports.headline_sql import REPORT_RUN

# Table contents after one load, as CTEs named after the tables that the reports query.
_LOAD_CTES = f"""
refused AS (
    SELECT batch_id FROM {ROCKET_RECORDS} WHERE name IS NULL
    UNION SELECT batch_id FROM {LAUNCH_RECORDS} WHERE NOT complete
),
rocket_records AS (FROM {ROCKET_RECORDS} ANTI JOIN refused USING (batch_id)),
launch_records AS (
    SELECT *, year({date(text("date_utc"))}) AS year, {items(array("cores"))} AS cores
    FROM {LAUNCH_RECORDS} ANTI JOIN refused USING (batch_id)
),
rockets AS {latest_versions_sql("rocket_records", "rocket_records")},
launches AS {latest_versions_sql("launch_records", "launch_records")},
launch_dates AS (SELECT DISTINCT id FROM launch_records),
launch_cores AS (
    FROM (
        SELECT row_number() OVER (ORDER BY seq) AS id, seq, launch_id,
               {text("core", "element")} AS core_id
        FROM (SELECT seq, id AS launch_id, unnest(cores) AS element FROM launch_records)
    ) SEMI JOIN launches USING (seq)
),
payloads AS (
    SELECT id, {array("customers")} AS customers_json,
           {array("manufacturers")} AS manufacturers_json
    FROM {PAYLOAD_RECORDS} ANTI JOIN refused USING (batch_id)
    WHERE launch_id <> '' AND launch_id IN (SELECT id FROM launches)
    QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY id)
),
sizes AS (
    SELECT 'rockets' AS table_name, count(*) AS row_count, NULL AS max_id FROM rockets
    UNION ALL SELECT 'launches', count(*), NULL FROM launches
    UNION ALL SELECT 'launch_dates', count(*), NULL FROM launch_dates
    UNION ALL SELECT 'launch_cores', count(*), max(id) FROM launch_cores
    UNION ALL SELECT 'payloads', count(*), NULL FROM payloads
)"""

LOAD_FROM_FILES = f"""
WITH records AS (
    SELECT r.feed, run_id AS batch_id, doc, row_number() OVER (ORDER BY response_id, pos) AS seq
    FROM ({SCAN_JSON_ARRAY}) r JOIN feed_responses USING (response_id)
    WHERE run_id NOT IN (
        SELECT run_id FROM feed_responses
        WHERE http_status IS NULL OR http_status >= 400 OR {json_array("body")} IS NULL
    )
),
rocket_feed AS (FROM records WHERE feed = 'rockets'),
launch_feed AS (FROM records WHERE feed = 'launches'),
payload_feed AS (FROM records WHERE feed = 'payloads'),
{_LOAD_CTES}
SELECT table_name, row_count FROM sizes
"""

LOAD_AND_REPORT = f"WITH {_LOAD_CTES} SELECT * FROM ({REPORT_RUN})"

RELOAD_SAME_FEEDS = f"""
WITH {_LOAD_CTES}
SELECT table_name, row_count AS rows_first,
       row_count + IF(table_name = 'payloads', (SELECT count(*) - count(id) FROM payloads), 0)
           AS rows_second,
       max_id AS max_id_first,
       max_id + (SELECT sum(len(cores)) FROM launch_records)::BIGINT AS max_id_second
FROM sizes
"""
