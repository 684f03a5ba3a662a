"""DuckDB SQL for the single-table merges."""

from downrange.functions.duckdb_sql import integer, text
from downrange.plans.facts_sql import LAUNCH_RECORDS, PAYLOAD_RECORDS
from downrange.plans.ingest.flatten_sql import (
    EXPLODE_LAUNCH_CORES,
    FLATTEN_PAYLOADS,
    FLATTEN_ROCKETS,
)


def latest_versions_sql(versions: str, updates: str) -> str:
    """Build a subquery for rows that no later update matches on id or name.

    A null ``seq`` sorts first.
    """
    is_later = "(r.seq IS NULL OR later.seq > r.seq)"
    return f"""(
        SELECT * FROM {versions} r
        WHERE NOT EXISTS (FROM {updates} later WHERE later.id = r.id AND {is_later})
          AND NOT EXISTS (FROM {updates} later WHERE later.name = r.name AND {is_later})
    )"""


VALID_LAUNCHES = f"(SELECT * FROM {LAUNCH_RECORDS} WHERE complete)"

UPSERT_LAUNCHES = f"""
WITH versions AS (
    SELECT id, name, flight_number, date_unix, rocket, success, upcoming, NULL AS seq FROM launches
    UNION ALL
    SELECT id, name, flight_number, date_unix, {text("rocket")}, success, upcoming, seq
    FROM {VALID_LAUNCHES}
)
SELECT * FROM {latest_versions_sql("versions", "(FROM versions WHERE seq IS NOT NULL)")}
"""

UPSERT_ROCKETS = f"""
WITH versions AS (
    SELECT id, name, active, cost_per_launch, success_rate_pct, NULL AS seq FROM rockets
    UNION ALL
    SELECT id, name, active, cost_per_launch, success_rate_pct, seq
    FROM ({FLATTEN_ROCKETS}) WHERE name IS NOT NULL
)
SELECT * FROM {latest_versions_sql("versions", "(FROM versions WHERE seq IS NOT NULL)")}
"""

UPSERT_LAUNCH_DATES = f"""
SELECT * FROM (
    SELECT *, NULL AS seq FROM launch_dates
    UNION ALL
    SELECT id, {text("date_utc")}, {text("date_local")}, {text("date_precision")},
           {text("static_fire_date_utc")}, {integer("static_fire_date_unix")}, seq
    FROM {LAUNCH_RECORDS} WHERE id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY seq DESC NULLS LAST) = 1
"""

UPSERT_PAYLOADS = f"""
WITH accepted AS (FROM ({FLATTEN_PAYLOADS}) WHERE launch_id IN (SELECT id FROM launches))
SELECT id, name, type, launch_id, mass_kg, orbit, NULL AS seq
FROM payloads ANTI JOIN accepted USING (id)
UNION ALL
SELECT id, name, type, launch_id, mass_kg, orbit, seq
FROM accepted
QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY id)
"""

PAYLOAD_REJECTS = f"""
SELECT seq, id AS payload_id, launch_id,
       IF(launch_id <> '', 'missing_launch', 'null_launch_id') AS reason
FROM {PAYLOAD_RECORDS}
WHERE coalesce(launch_id, '') = '' OR launch_id NOT IN (SELECT id FROM ({UPSERT_LAUNCHES}))
"""

REPLACE_LAUNCH_CORES = f"""
WITH records AS {VALID_LAUNCHES},
numbered AS (
    SELECT (SELECT coalesce(max(id), 0) FROM launch_cores)
               + row_number() OVER (ORDER BY seq, pos) AS id, *
    FROM ({EXPLODE_LAUNCH_CORES}) SEMI JOIN records USING (seq)
)
SELECT id, launch_id, core_id, flight, landing_type
FROM launch_cores
WHERE launch_id NOT IN (SELECT id FROM records)
  AND launch_id NOT IN (SELECT id FROM launches SEMI JOIN records USING (name))
UNION ALL
SELECT id, launch_id, core_id, flight, landing_type
FROM numbered SEMI JOIN {latest_versions_sql("records", "records")} USING (seq)
"""
