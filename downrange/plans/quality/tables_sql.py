"""DuckDB SQL for the data quality checks on the stored tables."""

from downrange.functions.duckdb_sql import epoch_seconds, items, json_value
from downrange.plans.facts_sql import CORE_FLIGHTS, CORE_WINDOW
from downrange.schemas import STORED_TABLES

CHECK_FLAG_DOMAIN = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               count(*) FILTER ({column} = 0) AS zero_count,
               count(*) FILTER ({column} = 1) AS one_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER ({column} NOT IN (0, 1)) AS violations
        FROM {table.name}""" for table in STORED_TABLES for column in table.flags
)

CHECK_JSON_COLUMNS = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               count(*) - count(raw) AS null_count,
               count(raw) - count(kind) AS malformed_count,
               count(*) FILTER (kind <> wanted) AS wrong_kind_count,
               count(*) FILTER (kind = wanted AND compact_length = 2) AS empty_count,
               count(*) FILTER (kind = wanted AND compact_length > 2) AS filled_count
        FROM (
            SELECT {column} AS raw, json_type({json_value(column)}) AS kind,
                   length(json({json_value(column)})) AS compact_length,
                   '{"OBJECT" if column == "dragon_json" else "ARRAY"}' AS wanted
            FROM {table.name}
        )"""
    for table in STORED_TABLES
    for column in table.columns
    if column.endswith("_json")
)

CHECK_FOREIGN_KEY = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS table_name, '{foreign_key}' AS column_name, {enforced} AS enforced,
               count(*) AS row_count, count(*) - count(c.{foreign_key}) AS null_rows,
               count(c.{foreign_key}) FILTER (p.{parent_key} IS NULL) AS orphan_rows,
               count(DISTINCT c.{foreign_key}) FILTER (p.{parent_key} IS NULL) AS orphan_values
        FROM {child} c LEFT JOIN {parent} p ON p.{parent_key} = c.{foreign_key}"""
    for child, foreign_key, parent, parent_key, enforced in (
        ("launch_cores", "launch_id", "launches", "id", True),
        ("payloads", "launch_id", "launches", "id", True),
        ("launch_dates", "launch_id", "launches", "id", False),
        ("launches", "date_key", "launch_dates", "launch_id", False),
        ("launches", "rocket", "rockets", "id", False),
    )
)

CHECK_DATE_AGREEMENT = f"""
WITH times AS (
    SELECT l.id, l.date_unix, d.static_fire_date_unix AS fired,
           {epoch_seconds("d.date_utc")} AS utc_unix, {epoch_seconds("d.date_local")} AS local_unix
    FROM launches l LEFT JOIN launch_dates d ON d.launch_id = l.date_key
)
SELECT id, 'bad_utc' AS problem, NULL::BIGINT AS seconds_off FROM times WHERE utc_unix IS NULL
UNION ALL SELECT id, 'no_unix', NULL FROM times WHERE date_unix IS NULL
UNION ALL SELECT id, 'unix_differs', date_unix - utc_unix FROM times WHERE date_unix <> utc_unix
UNION ALL SELECT id, 'local_differs', local_unix - utc_unix FROM times WHERE local_unix <> utc_unix
UNION ALL SELECT id, 'fired_after_launch', fired - date_unix FROM times WHERE fired > date_unix
"""

CHECK_CORE_FLIGHT_NUMBERS = f"""
SELECT id, core_id, launch_id, flight, row_number() OVER {CORE_WINDOW} AS expected_flight
FROM {CORE_FLIGHTS}
QUALIFY flight <> expected_flight
"""

SHARED_CATALOGUE_NUMBERS = f"""
SELECT TRY_CAST(element::VARCHAR AS BIGINT) AS norad_id, count(DISTINCT id) AS payload_count,
       min(id) AS first_payload, max(id) AS last_payload, count(DISTINCT launch_id) AS launch_count
FROM (SELECT id, launch_id, unnest({items("norad_ids_json")}) AS element FROM payloads)
WHERE id IS NOT NULL AND json_type(element) IN ('BIGINT', 'UBIGINT') AND norad_id IS NOT NULL
GROUP BY norad_id HAVING payload_count > 1
"""

CHECK_PAYLOAD_MEASURES = """
SELECT * FROM (
    SELECT id, name, launch_id, unnest([
        IF(mass_kg < 0 OR mass_lbs < 0, 'negative_mass', NULL),
        IF(NOT isnan(gap) AND gap > 1 AND gap > 0.01 * mass_kg, 'masses_differ', NULL),
        IF(apoapsis_km <= 0 OR periapsis_km <= 0, 'height_not_positive', NULL),
        IF(periapsis_km > apoapsis_km, 'heights_swapped', NULL),
        IF(inclination_deg < 0 OR inclination_deg > 180, 'bad_inclination', NULL),
        IF(lifespan_years < 0, 'negative_lifespan', NULL)
    ]) AS problem
    FROM (SELECT *, abs(mass_lbs * 0.45359237 - mass_kg) AS gap FROM payloads)
) WHERE problem IS NOT NULL
"""
