"""Export the stored tables as feeds, using the same field definitions as the loader."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import compute_once
from downrange.functions.json_text import is_well_formed, parse_as
from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.documents import Field, FieldKind
from downrange.plans.facts import join_launch_dates
from downrange.schemas import LAUNCH_CORES, LAUNCH_DATES, LAUNCHES, PAYLOADS, ROCKETS
from downrange.sizing import repartition_for_parallelism
from downrange.sources.feeds import CORE_FIELDS, FEEDS, FeedSet
from downrange.sources.landing import write_landing_files, read_bodies, split_arrays
from downrange.sources.tables import read_table
from downrange.workspace import materialize, new_scratch_path, temporary_steps

RECORDS_PER_FILE = 2_000


@job
def export_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the five tables as three nested JSON feeds, to republish a store or load it elsewhere.

    ``output`` is written as a landing folder: one JSON array per file under ``bodies``, plus a
    manifest listing the files by feed. An empty feed is written as a single empty array.
    Returns the records read back from those files.
    """
    output = output or new_scratch_path(spark, "export")
    rockets_df, payloads_df = (
        repartition_for_parallelism(read_table(spark, folder, table))
        for table in (ROCKETS, PAYLOADS)
    )
    records_df = union_all(
        df.select(
            F.lit(feed.name).alias("feed"), _to_json_document(feed.fields).alias("doc")
        )
        for feed, df in zip(
            FEEDS, FeedSet(rockets_df, _launches(spark, folder), payloads_df)
        )
    )
    body = F.concat(F.lit("["), F.array_join(F.collect_list("doc"), ",\n"), F.lit("]"))
    with temporary_steps(spark):
        page_id = F.expr(
            f"monotonically_increasing_id() div {RECORDS_PER_FILE} + {len(FEEDS)}"
        )
        paginated_df = materialize(records_df.withColumn("response_id", page_id))
        feed_names = F.posexplode(F.lit([feed.name for feed in FEEDS])).alias(
            "response_id", "feed"
        )
        empty_feeds_df = (
            spark.range(1)
            .select(feed_names)
            .join(paginated_df.select("feed").distinct(), "feed", "anti")
        )
        pages_df = (
            paginated_df.unionByName(empty_feeds_df, allowMissingColumns=True)
            .groupBy("feed", "response_id")
            .agg(body.alias("body"))
            .withColumns({"run_id": F.lit(1).cast("bigint"), "http_status": F.lit(200)})
        )
        write_landing_files(pages_df, output)

    record_schema = (
        "STRUCT<id: STRING, name: STRING, cores: ARRAY<STRUCT<core: STRING>>>"
    )
    core_ids = F.array_compact("record.cores.core").alias("core_ids")
    return (
        split_arrays(read_bodies(spark, output))
        .select("feed", F.explode("docs").alias("doc"))
        .withColumn("record", compute_once(parse_as("doc", record_schema)))
        .select("feed", "record.id", "record.name", "doc", core_ids)
    )


def _launches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each launch to its date columns and its ``cores``, an ordered array of JSON objects."""
    core_struct = F.struct("id", _to_json_document(CORE_FIELDS).alias("doc"))
    cores_df = (
        read_table(spark, folder, LAUNCH_CORES)
        .groupBy(F.col("launch_id").alias("id"))
        .agg(F.array_sort(F.collect_list(core_struct))["doc"].alias("cores"))
    )
    _, *date_columns = LAUNCH_DATES.columns
    launches_df, dates_df = (
        read_table(spark, folder, table) for table in (LAUNCHES, LAUNCH_DATES)
    )
    return join_launch_dates(
        repartition_for_parallelism(launches_df), dates_df, *date_columns
    ).join(cores_df, "id", "left")


def _to_json_document(fields: Sequence[Field]) -> Column:
    """Serialize a row as a JSON object, nesting each field's column at the field's path."""
    tree: dict = {}
    for field in fields:
        *parent_keys, leaf_key = field.keys
        node = tree
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = _to_json_value(field)
    return _to_json_object(tree)


def _to_json_object(members: Mapping[str, Column | Mapping]) -> Column:
    pairs = (
        F.concat(
            F.lit(f'"{key}":'),
            _to_json_object(value) if isinstance(value, Mapping) else value,
        )
        for key, value in members.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def _to_json_value(field: Field) -> Column:
    """Serialize a column as a non-null JSON string. Valid stored JSON is passed through."""
    value = F.col(field.column)
    match field.kind:
        case FieldKind.LIST | FieldKind.OBJECT:
            empty_json = "[]" if field.kind is FieldKind.LIST else "{}"
            is_valid = value.rlike(rf"^\s*\{empty_json[0]}") & is_well_formed(value)
            return F.when(is_valid, value).otherwise(empty_json)
        case FieldKind.RECORDS:
            return F.concat(F.lit("["), F.concat_ws(",", value), F.lit("]"))
        case FieldKind.FLAG:
            value = value != 0
        case FieldKind.NUMBER:
            value = F.when(F.abs(value) < float("inf"), value)
    return F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))
