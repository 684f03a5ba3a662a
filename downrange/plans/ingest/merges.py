"""Single-feed, single-table merges for repairs and backfills that bypass the end-to-end load.

Unlike the end-to-end load, these jobs ignore batch boundaries. Records missing a required value
are rejected and reported individually, and the rest are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downrange.jobs import job
from downrange.operators.merge import (
    delete_matching,
    find_keys_to_delete,
    deduplicate_by_any_key,
    upsert,
)
from downrange.operators.skew import salted_join
from downrange.plans.ingest.core_ids import (
    count_cores,
    assign_core_ids,
    read_last_core_id,
    write_last_core_id,
)
from downrange.plans.ingest.flatten import (
    LAUNCH_FIELDS,
    launch_rows,
    project_launch_dates,
)
from downrange.plans.ingest.skips import SKIPPED_PAYLOADS, with_skip_reason
from downrange.schemas import (
    LAUNCH_CORES,
    LAUNCH_DATES,
    LAUNCHES,
    PAYLOADS,
    ROCKETS,
    Table,
)
from downrange.sources.feeds import (
    LAUNCH_RECORDS,
    PAYLOAD_RECORDS,
    ROCKET_RECORDS,
    Feed,
    has_launch_id,
)
from downrange.sources.tables import (
    read_table,
    with_null_seq,
    write_table,
    write_tables,
)
from downrange.workspace import (
    materialize,
    new_scratch_path,
    materialize_if_needed,
    temporary_steps,
)

LEFT_OUT = "left_out"


def left_out(feed: Feed, records: DataFrame) -> DataFrame:
    """Return the parsed records that are missing required values, with the missing field names."""
    incomplete = records.where(~feed.is_complete)
    return incomplete.select("seq", "id", "name", feed.lacking.alias("lacking"))


def read_valid_launches(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read ``seq``, the required fields and ``columns`` for launches with all required values."""
    field_names = dict.fromkeys([*LAUNCH_RECORDS.required, *columns])
    return LAUNCH_RECORDS.read(spark, folder, *field_names).where(
        LAUNCH_RECORDS.is_complete
    )


@job
def upsert_launches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert launch records into ``launches``, replacing all rows that match on id or name."""
    records = launch_rows(LAUNCH_RECORDS.read(spark, folder, *LAUNCH_FIELDS), "seq")
    return _upsert_valid_records(
        LAUNCH_RECORDS, records, LAUNCHES, folder, output
    ).select(
        "id",
        "name",
        "flight_number",
        "date_unix",
        "rocket",
        "success",
        "upcoming",
        "seq",
    )


@job
def upsert_rockets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert rocket records into ``rockets``, replacing all rows that match on id or name."""
    records = ROCKET_RECORDS.read(spark, folder)
    return _upsert_valid_records(
        ROCKET_RECORDS, records, ROCKETS, folder, output
    ).select("id", "name", "active", "cost_per_launch", "success_rate_pct", "seq")


@job
def upsert_launch_dates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the date fields of all launch records with a non-null id into ``launch_dates``."""
    records = project_launch_dates(spark, folder).where("launch_id IS NOT NULL")
    existing = with_null_seq(read_table(spark, folder, LAUNCH_DATES))
    with temporary_steps(spark):
        merged = upsert(existing, materialize(records), LAUNCH_DATES.unique)
        return write_table(
            merged, output or new_scratch_path(spark, "merge"), LAUNCH_DATES.name
        )


@job
def upsert_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert payload records whose launch exists into ``payloads`` and record the rest as skipped.

    The launch reference is checked first, so a skipped record never overwrites an earlier version.
    """
    output = output or new_scratch_path(spark, "merge")
    launches = read_table(spark, folder, LAUNCHES)
    existing = with_null_seq(read_table(spark, folder, PAYLOADS))
    with temporary_steps(spark):
        records = materialize(PAYLOAD_RECORDS.read(spark, folder))
        skipped = write_table(
            _find_orphan_payloads(records, launches), output, SKIPPED_PAYLOADS.name
        )
        accepted = records.join(skipped.select("seq"), "seq", "left_anti")
        merged = write_table(
            upsert(existing, accepted, PAYLOADS.unique), output, PAYLOADS.name
        )
    return merged.select("id", "name", "type", "launch_id", "mass_kg", "orbit", "seq")


@job
def payload_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the payload records that would have no matching launch after all launches are merged."""
    output = output or new_scratch_path(spark, "merge")
    existing = read_table(spark, folder, LAUNCHES).select("id", "name")
    with temporary_steps(spark):
        merged = upsert(
            existing, materialize(read_valid_launches(spark, folder)), LAUNCHES.unique
        )
        records = materialize_if_needed(
            PAYLOAD_RECORDS.read(spark, folder, "id", "launch_id")
        )
        return write_table(
            _find_orphan_payloads(records, merged), output, SKIPPED_PAYLOADS.name
        )


@job
def replace_launch_cores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace the core rows of every incoming launch, assigning new ids that are never reused."""
    output = output or new_scratch_path(spark, "merge")
    last_id = read_last_core_id(spark, folder)
    with temporary_steps(spark):
        records = materialize(read_valid_launches(spark, folder, "cores"))
        delete_keys = find_keys_to_delete(
            read_table(spark, folder, LAUNCHES), records, LAUNCHES.unique
        )
        retained = delete_matching(
            with_null_seq(read_table(spark, folder, LAUNCH_CORES)),
            delete_keys,
            "launch_id",
        )
        inserts = assign_core_ids(
            records, deduplicate_by_any_key(records, LAUNCHES.unique), last_id, ["seq"]
        )
        cores = write_table(retained.unionByName(inserts), output, LAUNCH_CORES.name)
        write_last_core_id(spark, output, last_id + count_cores(records))
    return cores.select("id", "launch_id", "core_id", "flight", "landing_type")


def _upsert_valid_records(
    feed: Feed, records: DataFrame, table: Table, folder: str, output: str | None
) -> DataFrame:
    """Upsert the valid records, then write the merged table and a table of rejected records."""
    spark = records.sparkSession
    existing = with_null_seq(read_table(spark, folder, table))
    with temporary_steps(spark):
        records = materialize(records)
        tables = {
            table.name: upsert(existing, records.where(feed.is_complete), table.unique),
            LEFT_OUT: left_out(feed, records),
        }
        return write_tables(tables, output or new_scratch_path(spark, "merge"))[
            table.name
        ]


def _find_orphan_payloads(records: DataFrame, launches: DataFrame) -> DataFrame:
    launch_ids = launches.selectExpr("id AS launch_id").where(has_launch_id())
    payload_keys = records.select("seq", "id", "launch_id")
    return with_skip_reason(
        salted_join(payload_keys, launch_ids, "launch_id", "left_anti")
    )
