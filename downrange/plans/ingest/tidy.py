"""Clean up duplicate and orphaned rows left by repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.skew import salted_join
from downrange.plans.ingest.layout import write_clustered_tables
from downrange.schemas import LAUNCH_DATES, LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table
from downrange.workspace import materialize, new_scratch_path, temporary_steps


@job
def tidy_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate null-id payloads, which inflate rankings, and orphaned date rows.

    Writes the cleaned ``launch_dates`` and ``payloads`` tables, and saves the removed rows to
    ``removed_launch_dates`` and ``removed_payloads``. Returns one row per removed row.
    """
    dates, payloads = (
        read_table(spark, folder, table) for table in (LAUNCH_DATES, PAYLOADS)
    )
    keys = F.explode(F.array_distinct(F.array("id", "date_key"))).alias("launch_id")
    referenced_keys = read_table(spark, folder, LAUNCHES).select(keys).distinct()
    with temporary_steps(spark):
        orphans = materialize(dates.join(referenced_keys, "launch_id", "left_anti"))
        null_id_payloads = materialize(
            payloads.where("id IS NULL").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        retained_ids = materialize(_deduplicate_payloads(null_id_payloads))
        retained, removed = (
            null_id_payloads.join(retained_ids, "row", how).drop("row")
            for how in ("semi", "anti")
        )
        tables = {
            LAUNCH_DATES.name: dates.join(orphans, "launch_id", "left_anti"),
            PAYLOADS.name: payloads.where("id IS NOT NULL").unionByName(retained),
            f"removed_{LAUNCH_DATES.name}": orphans,
            f"removed_{PAYLOADS.name}": removed,
        }
        written = write_clustered_tables(
            tables, output or new_scratch_path(spark, "tidy")
        )
    name_columns = {
        LAUNCH_DATES.name: F.lit(None).cast("string"),
        PAYLOADS.name: F.col("name"),
    }
    return union_all(
        written[f"removed_{table}"].select(
            F.lit(table).alias("table_name"), "launch_id", name_column.alias("name")
        )
        for table, name_column in name_columns.items()
    )


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return the ``row`` id to retain for each combination of payload content and launch.

    A reload sets the older duplicate's ``launch_id`` to null, so an unlinked row is retained
    only if none of its duplicates references a launch.
    """
    content = F.struct(
        *(column for column in PAYLOADS.columns if column != "launch_id")
    )
    deduped = materialize(
        payloads.groupBy(content.alias("content"), "launch_id").agg(
            F.min("row").alias("row")
        )
    )
    linked = deduped.where("launch_id IS NOT NULL")
    unlinked = deduped.where("launch_id IS NULL")
    unmatched = salted_join(
        unlinked, linked.select("content").distinct(), "content", "left_anti"
    )
    return linked.select("row").union(unmatched.select("row"))
