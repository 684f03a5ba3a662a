"""Schemas and integrity constraints for every table the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and integrity constraints.

    ``unique`` lists single-column unique keys; nulls do not count as duplicates.
    If there are several, the first is never null. ``references`` maps each foreign key
    to the ``table.column`` that must contain all of its non-null values.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this table definition with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    @property
    def traced(self) -> Table:
        """This table with a ``seq`` lineage column for the source feed record (null if unknown)."""
        return self.with_columns(seq="BIGINT")


ROCKETS = Table(
    "rockets",
    {
        "id": "STRING",
        "name": "STRING",
        "type": "STRING",
        "active": "INT",
        "stages": "BIGINT",
        "boosters": "BIGINT",
        "cost_per_launch": "BIGINT",
        "success_rate_pct": "BIGINT",
        "first_flight": "STRING",
        "country": "STRING",
        "company": "STRING",
        "height_meters": "DOUBLE",
        "diameter_meters": "DOUBLE",
        "mass_kg": "DOUBLE",
        "description": "STRING",
    },
    required=("name",),
    unique=("name", "id"),
    flags=("active",),
)

LAUNCHES = Table(
    "launches",
    {
        "id": "STRING",
        "flight_number": "BIGINT",
        "name": "STRING",
        "year": "INT",
        "month": "INT",
        "day": "INT",
        "date_unix": "BIGINT",
        "date_key": "STRING",
        "tbd": "INT",
        "net": "INT",
        "launch_window": "BIGINT",
        "rocket": "STRING",
        "success": "INT",
        "details": "STRING",
        "fairings_reused": "INT",
        "fairings_recovery_attempt": "INT",
        "fairings_recovered": "INT",
        "fairings_ships_json": "STRING",
        "failures_json": "STRING",
        "crew_json": "STRING",
        "ships_json": "STRING",
        "capsules_json": "STRING",
        "launchpad": "STRING",
        "upcoming": "INT",
        "auto_update": "INT",
    },
    required=("id", "name", "flight_number", "upcoming", "date_key"),
    unique=("id", "name"),
    flags=(
        "tbd",
        "net",
        "success",
        "fairings_reused",
        "fairings_recovery_attempt",
        "fairings_recovered",
        "upcoming",
        "auto_update",
    ),
)

LAUNCH_DATES = Table(
    "launch_dates",
    {
        "launch_id": "STRING",
        "date_utc": "STRING",
        "date_local": "STRING",
        "date_precision": "STRING",
        "static_fire_date_utc": "STRING",
        "static_fire_date_unix": "BIGINT",
    },
    unique=("launch_id",),
)

LAUNCH_CORES = Table(
    "launch_cores",
    {
        "id": "BIGINT",
        "launch_id": "STRING",
        "core_id": "STRING",
        "flight": "BIGINT",
        "gridfins": "INT",
        "legs": "INT",
        "reused": "INT",
        "landing_attempt": "INT",
        "landing_success": "INT",
        "landing_type": "STRING",
        "landpad": "STRING",
    },
    required=("id", "launch_id"),
    unique=("id",),
    flags=("gridfins", "legs", "reused", "landing_attempt", "landing_success"),
    references={"launch_id": "launches.id"},
)

PAYLOADS = Table(
    "payloads",
    {
        "id": "STRING",
        "name": "STRING",
        "type": "STRING",
        "reused": "INT",
        "launch_id": "STRING",
        "customers_json": "STRING",
        "manufacturers_json": "STRING",
        "nationalities_json": "STRING",
        "norad_ids_json": "STRING",
        "mass_kg": "DOUBLE",
        "mass_lbs": "DOUBLE",
        "orbit": "STRING",
        "reference_system": "STRING",
        "regime": "STRING",
        "apoapsis_km": "DOUBLE",
        "periapsis_km": "DOUBLE",
        "inclination_deg": "DOUBLE",
        "lifespan_years": "DOUBLE",
        "dragon_json": "STRING",
    },
    unique=("id",),
    flags=("reused",),
    references={"launch_id": "launches.id"},
)

STORED_TABLES = (ROCKETS, LAUNCHES, LAUNCH_DATES, LAUNCH_CORES, PAYLOADS)

_FEED_COLUMNS = {
    "seq": "BIGINT",
    "batch_id": "BIGINT",
    "fetched_at": "TIMESTAMP_NTZ",
    "doc": "STRING",
}
ROCKET_FEED = Table("rocket_feed", _FEED_COLUMNS)
LAUNCH_FEED = Table("launch_feed", _FEED_COLUMNS)
PAYLOAD_FEED = Table("payload_feed", _FEED_COLUMNS)

FEED_RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "BIGINT",
        "run_id": "BIGINT",
        "feed": "STRING",
        "url": "STRING",
        "fetched_at": "TIMESTAMP_NTZ",
        "http_status": "INT",
        "body": "STRING",
    },
)

RAW_TABLES = (ROCKET_FEED, LAUNCH_FEED, PAYLOAD_FEED, FEED_RESPONSES)
