"""DuckDB SQL for the clustered table summary."""

WRITE_CLUSTERED = """
SELECT 'launches' AS table_name, year, count(*) AS row_count, count(DISTINCT id) AS launch_ids,
       min(date_unix) AS first_unix, max(date_unix) AS last_unix
FROM launches GROUP BY year
UNION ALL
SELECT 'launch_cores', NULL, count(*), count(DISTINCT launch_id), NULL, NULL
FROM launch_cores HAVING count(*) > 0
UNION ALL
SELECT 'payloads', NULL, count(*), count(DISTINCT launch_id), NULL, NULL
FROM payloads HAVING count(*) > 0
"""
