"""DuckDB SQL for the cleanup of duplicate and orphaned rows."""

from downrange.schemas import PAYLOADS

_CONTENT_COLUMNS = ", ".join(
    column for column in PAYLOADS.columns if column != "launch_id"
)

TIDY_STORE = f"""
SELECT 'launch_dates' AS table_name, launch_id, NULL::VARCHAR AS name FROM launch_dates
WHERE launch_id NOT IN (SELECT id FROM launches UNION SELECT date_key FROM launches)
UNION ALL
SELECT 'payloads', launch_id, name FROM payloads WHERE id IS NULL
QUALIFY row_number() OVER (PARTITION BY {_CONTENT_COLUMNS}, launch_id) > 1
     OR (launch_id IS NULL AND count(launch_id) OVER (PARTITION BY {_CONTENT_COLUMNS}) > 0)
"""
