"""DuckDB SQL for launch change detection and schedule history."""

from downrange.functions.duckdb_sql import text
from downrange.plans.facts_sql import LAUNCH_RECORDS
from downrange.plans.ingest.changes import COMPARED_FIELDS

_CHANGED_FIELD_EXPRS = ", ".join(
    f"IF(fed.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in COMPARED_FIELDS
)

LAUNCH_CHANGES = f"""
WITH fed AS (
    SELECT *, {text("rocket")} AS rocket, {text("launchpad")} AS launchpad,
           {text("details")} AS details
    FROM {LAUNCH_RECORDS} WHERE complete
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
compared AS (
    SELECT fed.id, fed.seq, l.id IS NULL AS is_new,
           [f FOR f IN [{_CHANGED_FIELD_EXPRS}] IF f IS NOT NULL AND l.id IS NOT NULL] AS changed_fields
    FROM fed LEFT JOIN launches l ON l.id = fed.id
)
SELECT id, seq, IF(is_new, 'new', IF(len(changed_fields) = 0, 'same', 'changed')) AS status,
       changed_fields
FROM compared
"""

LAUNCH_SCHEDULE_HISTORY = f"""
WITH starts AS (
    SELECT id, seq, date_unix, {text("date_precision")} AS date_precision
    FROM {LAUNCH_RECORDS} WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY row_number() OVER w = 1
         OR date_unix IS DISTINCT FROM lag(date_unix) OVER w
         OR date_precision IS DISTINCT FROM lag(date_precision) OVER w
)
SELECT id, row_number() OVER v AS version, date_unix, date_precision, seq AS from_seq,
       lead(seq) OVER v AS to_seq,
       (date_unix::HUGEINT - lag(date_unix) OVER v) / 86400 AS slip_days
FROM starts
WINDOW v AS (PARTITION BY id ORDER BY seq)
"""
