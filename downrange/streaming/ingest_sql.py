"""DuckDB SQL for the results of the streaming ingest jobs after the feeds are fully consumed."""

from downrange.functions.duckdb_sql import text
from downrange.plans.facts_sql import LAUNCH_RECORDS, PAYLOAD_RECORDS, ROCKET_RECORDS
from downrange.plans.ingest.merges_sql import UPSERT_LAUNCHES

STREAM_UPSERT_LAUNCHES = (
    f"SELECT id, name, date_unix, success, upcoming, seq FROM ({UPSERT_LAUNCHES})"
)

STREAM_MATCH_PAYLOADS = f"""
SELECT seq, launch_id,
       CASE WHEN coalesce(launch_id, '') = '' THEN 'null_launch_id'
            WHEN launches.id IS NOT NULL THEN 'stored'
            WHEN seen_at <= fetched_at THEN 'ready'
            WHEN seen_at > fetched_at THEN 'waited'
            ELSE 'missing_launch' END AS status,
       IF(status IN ('ready', 'waited'), seen_at, NULL) AS launch_seen_at
FROM {PAYLOAD_RECORDS}
LEFT JOIN (
    SELECT {text("id")} AS launch_id, min(fetched_at) AS seen_at FROM launch_feed GROUP BY 1
) USING (launch_id)
LEFT JOIN launches ON launches.id = launch_id
"""

STREAM_FEED_HEALTH = f"""
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS records,
       count(*) FILTER (bad) AS unusable, sum(strlen(doc))::BIGINT AS doc_bytes
FROM (
    SELECT 'rockets' AS feed, fetched_at, doc, name IS NULL AS bad FROM {ROCKET_RECORDS}
    UNION ALL SELECT 'launches', fetched_at, doc, NOT complete FROM {LAUNCH_RECORDS}
    UNION ALL SELECT 'payloads', fetched_at, doc, coalesce(launch_id, '') = ''
    FROM {PAYLOAD_RECORDS}
)
GROUP BY ALL
"""
