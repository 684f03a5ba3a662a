"""DuckDB SQL for the flattened feeds."""

from downrange.functions.duckdb_sql import (
    array,
    date,
    flag,
    epoch_seconds,
    integer,
    items,
    kind,
    number,
    text,
)


def _select_fields(extractor, *names: str) -> str:
    return ", ".join(f"{extractor(name)} AS {name.replace('.', '_')}" for name in names)


def _select_json_arrays(*names: str) -> str:
    return ", ".join(
        f"{array(name)} AS {name.replace('.', '_')}_json" for name in names
    )


_DATE = date(text("date_utc"))
_PRECISION = f"lower({text('date_precision')})"
_DATE_PARTS = f"""year({_DATE})::INTEGER AS year,
    CASE WHEN {_PRECISION} IN ('month', 'day', 'hour') THEN month({_DATE})::INTEGER END AS month,
    CASE WHEN {_PRECISION} IN ('day', 'hour') THEN day({_DATE})::INTEGER END AS day"""

FLATTEN_ROCKETS = f"""
SELECT seq, {_select_fields(text, "id", "name", "type")}, {_select_fields(flag, "active")},
       {_select_fields(integer, "stages", "boosters", "cost_per_launch", "success_rate_pct")},
       {_select_fields(text, "first_flight", "country", "company")},
       {_select_fields(number, "height.meters", "diameter.meters", "mass.kg")},
       {_select_fields(text, "description")}
FROM rocket_feed
"""

FLATTEN_LAUNCHES = f"""
SELECT seq, {_select_fields(text, "id")}, {_select_fields(integer, "flight_number")}, {_select_fields(text, "name")},
       {_DATE_PARTS}, {_select_fields(integer, "date_unix")}, {text("id")} AS date_key,
       {_select_fields(flag, "tbd", "net")}, {integer("window")} AS launch_window,
       {_select_fields(text, "rocket")}, {_select_fields(flag, "success")}, {_select_fields(text, "details")},
       {_select_fields(flag, "fairings.reused", "fairings.recovery_attempt", "fairings.recovered")},
       {_select_json_arrays("fairings.ships", "failures", "crew", "ships", "capsules")},
       {_select_fields(text, "launchpad")}, {_select_fields(flag, "upcoming")},
       IF({kind("auto_update")} IS NULL, 1, {flag("auto_update")}) AS auto_update
FROM launch_feed
"""

PROJECT_LAUNCH_DATES = f"""
SELECT seq, {text("id")} AS launch_id,
       {_select_fields(text, "date_utc", "date_local", "date_precision", "static_fire_date_utc")},
       {_select_fields(integer, "static_fire_date_unix")}
FROM launch_feed
"""

EXPLODE_LAUNCH_CORES = f"""
SELECT seq, pos, launch_id, {text("core")} AS core_id, {_select_fields(integer, "flight")},
       {_select_fields(flag, "gridfins", "legs", "reused", "landing_attempt", "landing_success")},
       {_select_fields(text, "landing_type", "landpad")}
FROM (
    SELECT seq, launch_id, unnest(cores) AS doc, generate_subscripts(cores, 1)::INTEGER - 1 AS pos
    FROM (SELECT seq, {text("id")} AS launch_id, {items(array("cores"))} AS cores FROM launch_feed)
)
"""

FLATTEN_PAYLOADS = f"""
SELECT seq, {_select_fields(text, "id", "name", "type")}, {_select_fields(flag, "reused")},
       {text("launch")} AS launch_id,
       {_select_json_arrays("customers", "manufacturers", "nationalities", "norad_ids")},
       {_select_fields(number, "mass_kg", "mass_lbs")},
       {_select_fields(text, "orbit", "reference_system", "regime")},
       {_select_fields(number, "apoapsis_km", "periapsis_km", "inclination_deg", "lifespan_years")},
       IF({kind("dragon")} = 'OBJECT', {text("dragon")}, '{{}}') AS dragon_json
FROM payload_feed
WHERE {text("launch")} <> ''
"""

DATE_PARTS_BY_PRECISION = f"""
SELECT seq, {text("id")} AS launch_id, {_DATE_PARTS}, {epoch_seconds(text("date_utc"))} AS epoch_seconds
FROM launch_feed
"""
