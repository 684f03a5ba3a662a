"""DuckDB reference queries for cascading launch deletes and relinking payloads."""

from downrange.plans.ingest.merges_sql import VALID_LAUNCHES, UPSERT_LAUNCHES

CASCADE_LAUNCH_DELETES = f"""
WITH records AS {VALID_LAUNCHES},
claims AS (
    SELECT l.id, r.seq, IF(l.name = r.name, 'both', 'id') AS cause
    FROM launches l JOIN records r ON r.id = l.id
    UNION ALL
    SELECT l.id, r.seq, 'name' FROM launches l JOIN records r ON r.name = l.name AND r.id <> l.id
)
SELECT id, min(seq) AS first_seq, arg_min(cause, seq) AS cause,
       (SELECT count(*) FROM launch_cores WHERE launch_id = claims.id) AS cores_deleted,
       (SELECT count(*) FROM payloads WHERE launch_id = claims.id) AS payloads_unlinked
FROM claims
GROUP BY id
"""

RELINK_PAYLOADS = f"""
WITH merged AS ({UPSERT_LAUNCHES})
SELECT old.id AS launch_id, coalesce(by_id.id, by_name.id) AS successor_id,
       CASE successor_id WHEN by_id.id THEN 'id' WHEN by_name.id THEN 'name' ELSE 'none' END
           AS matched_by,
       count(*) AS payload_count
FROM payloads
JOIN launches old ON old.id = payloads.launch_id
LEFT JOIN merged by_id ON by_id.id = old.id
LEFT JOIN merged by_name ON by_name.name = old.name
WHERE by_id.id IS NULL OR by_id.seq IS NOT NULL
GROUP BY ALL
"""
