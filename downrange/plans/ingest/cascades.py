"""Cascade deletes and relink payloads when feed records replace stored launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators.merge import (
    delete_matching,
    find_first_matches,
    deduplicate_by_any_key,
    nullify_matching_keys,
)
from downrange.operators.skew import salted_join
from downrange.plans.ingest.core_ids import read_last_core_id, write_last_core_id
from downrange.plans.ingest.merges import read_valid_launches
from downrange.schemas import LAUNCH_CORES, LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table, write_table, write_tables
from downrange.workspace import (
    materialize,
    new_scratch_path,
    materialize_if_needed,
    temporary_steps,
)


@job
def cascade_launch_deletes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete stored launches that feed records replace, cascading to the child tables.

    Their core rows are deleted and their payloads' ``launch_id`` is set to null. Returns, per
    deleted launch, the first record matching its id or name and the affected child row counts.
    """
    output = output or new_scratch_path(spark, "cascade")
    launches = read_table(spark, folder, LAUNCHES)
    cores = read_table(spark, folder, LAUNCH_CORES)
    payloads = read_table(spark, folder, PAYLOADS)
    id_matched, name_matched = (
        F.col(f"{key}_claimed") == F.col("claimed") for key in ("id", "name")
    )
    cause = (
        F.when(id_matched & name_matched, "both")
        .when(id_matched, "id")
        .otherwise("name")
    )
    with temporary_steps(spark):
        records = materialize_if_needed(read_valid_launches(spark, folder))
        matches = find_first_matches(launches, records, LAUNCHES.unique, "seq").select(
            "id", F.col("claimed").alias("first_seq"), cause.alias("cause")
        )
        deleted = write_table(matches, output, "deleted_launches")

    deleted_ids = deleted.select("id")
    tables = {
        LAUNCHES.name: launches.join(deleted_ids, "id", "left_anti"),
        LAUNCH_CORES.name: delete_matching(cores, deleted_ids, "launch_id"),
        PAYLOADS.name: nullify_matching_keys(payloads, deleted_ids, "launch_id"),
    }
    write_tables(tables, output)
    write_last_core_id(spark, output, read_last_core_id(spark, folder))

    for children, column in ((cores, "cores_deleted"), (payloads, "payloads_unlinked")):
        counts = children.groupBy("launch_id").count().toDF("id", column)
        deleted = deleted.join(counts, "id", "left").fillna(0, [column])
    return deleted


@job
def relink_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reassign stored payloads to their launch's successor instead of unlinking them.

    A merge nulls ``launch_id`` on every payload that is not resent with its launch, so those
    payloads drop out of all reports by year or rocket. A launch's successor is the deduplicated
    record with the same id or, failing that, the same name. Writes ``payloads`` with foreign keys
    valid after ``upsert_launches``, and returns one row per replaced launch that had payloads.
    """
    output = output or new_scratch_path(spark, "relink")
    payloads = read_table(spark, folder, PAYLOADS)
    matched_by = (
        F.when(F.isnotnull("same_id"), "id")
        .when(F.isnotnull("same_name"), "name")
        .otherwise("none")
    )
    with temporary_steps(spark):
        records = materialize(read_valid_launches(spark, folder))
        deduplicated = deduplicate_by_any_key(records, LAUNCHES.unique)
        successors = (
            find_first_matches(
                read_table(spark, folder, LAUNCHES), records, LAUNCHES.unique, "seq"
            )
            .join(
                payloads.groupBy("launch_id").count().toDF("id", "payload_count"), "id"
            )
            .join(deduplicated.selectExpr("id", "id AS same_id"), "id", "left")
            .join(deduplicated.selectExpr("name", "id AS same_name"), "name", "left")
            .select(
                F.col("id").alias("launch_id"),
                F.coalesce("same_id", "same_name").alias("successor_id"),
                matched_by.alias("matched_by"),
                "payload_count",
            )
        )
        successors = write_table(successors, output, "moved_links")

    new_launch_id = F.when(F.isnull("matched_by"), F.col("launch_id")).otherwise(
        F.col("successor_id")
    )
    relinked = salted_join(payloads, successors, "launch_id", "left").withColumn(
        "launch_id", new_launch_id
    )
    write_table(relinked.select(*payloads.columns), output, PAYLOADS.name)
    return successors
