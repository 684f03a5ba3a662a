"""Data quality checks for feed records before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.json_text import json_type_of, parse_as
from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.documents import Field, FieldKind, extract_fields
from downrange.plans.quality.gate import validate_record_batches
from downrange.schemas import STORED_TABLES
from downrange.sources.feeds import FEEDS, LAUNCH_RECORDS, FeedSet
from downrange.sources.tables import read_table

_TOP_LEVEL_FLAGS = ("tbd", "net", "success", "upcoming", "auto_update")


class _UniqueKey(NamedTuple):
    """A table's unique key column and its source column or feed field."""

    table: str
    column: str
    source: str


_UNIQUE_KEYS_BY_FEED = {
    "rockets": (
        _UniqueKey("rockets", "id", "id"),
        _UniqueKey("rockets", "name", "name"),
    ),
    "launches": (
        _UniqueKey("launches", "id", "id"),
        _UniqueKey("launches", "name", "name"),
        _UniqueKey("launch_dates", "launch_id", "id"),
    ),
    "payloads": (_UniqueKey("payloads", "id", "id"),),
}


@job
def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Count each batch's records and determine whether the batch can be loaded.

    A batch is rejected if any rocket or launch record is missing a required value. Payload
    records never cause a rejection, so they are counted without being parsed.
    """
    records = (
        (
            feed.read(spark, folder, *feed.required, keep=["batch_id"])
            if feed.required
            else read_table(spark, folder, feed.table)
        )
        for feed in FEEDS
    )
    return validate_record_batches(FeedSet(*records)).drop("reasons")


@job
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List each record's missing required fields, which explain why batches are rejected."""
    return union_all(
        feed.read(spark, folder, *feed.required, keep=["seq", "batch_id"]).select(
            F.lit(feed.name).alias("feed"),
            "seq",
            F.explode(feed.lacking).alias("field"),
            "batch_id",
        )
        for feed in FEEDS
        if feed.required
    )


@job
def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find the key values that would be duplicated if the feeds were appended without merging."""
    key_dfs = []
    for table in STORED_TABLES:
        keys = [_UniqueKey(table.name, column, column) for column in table.unique]
        key_dfs.append(
            _unpivot_keys(read_table(spark, folder, table), keys, is_fed=False)
        )
    for feed in FEEDS:
        keys = _UNIQUE_KEYS_BY_FEED[feed.name]
        records = feed.read(spark, folder, *sorted({key.source for key in keys}))
        key_dfs.append(_unpivot_keys(records, keys, is_fed=True))
    from_feed = F.col("is_fed")
    return (
        union_all(key_dfs)
        .where("key_value IS NOT NULL")
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            F.count_if(~from_feed).alias("stored_rows"),
            F.count_if(from_feed).alias("fed_rows"),
        )
        .where("stored_rows + fed_rows > 1")
    )


def _unpivot_keys(
    df: DataFrame, keys: Sequence[_UniqueKey], *, is_fed: bool
) -> DataFrame:
    key_structs = (
        F.struct(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.col(key.source).cast("string").alias("key_value"),
        )
        for key in keys
    )
    return df.select(F.inline(F.array(*key_structs)), F.lit(is_fed).alias("is_fed"))


@job
def coerce_feed_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Count the parsed values of each top-level launch flag, and its absent or coerced inputs."""
    fields = [LAUNCH_RECORDS.field(name) for name in _TOP_LEVEL_FLAGS]
    fields += [
        Field(f"raw_{name}", FieldKind.VARIANT, name) for name in _TOP_LEVEL_FLAGS
    ]

    def count_flag_values(name: str) -> Column:
        flag, raw = F.col(name), F.col(f"raw_{name}")
        return F.struct(
            F.lit(name).alias("field"),
            F.count_if(flag == 0).alias("zero_count"),
            F.count_if(flag == 1).alias("one_count"),
            F.count_if(flag.isNull()).alias("null_count"),
            F.count_if(raw.isNull()).alias("absent_count"),
            F.count_if(~json_type_of(raw).isin("boolean", "null")).alias(
                "coerced_count"
            ),
        )

    records = extract_fields(LAUNCH_RECORDS.raw(spark, folder), fields)
    return records.select(F.inline(F.array(*map(count_flag_values, _TOP_LEVEL_FLAGS))))


@job
def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's top-level fields by JSON type and batch range to detect schema drift."""
    records = union_all(
        feed.raw(spark, folder).withColumn("feed", F.lit(feed.name)) for feed in FEEDS
    )
    entries = F.explode(parse_as("doc", "MAP<STRING, VARIANT>")).alias("field", "value")
    feed_totals = records.groupBy("feed").agg(F.count("*").alias("feed_records"))
    return (
        records.select("feed", "batch_id", entries)
        .groupBy("feed", "field", json_type_of("value").alias("kind"))
        .agg(
            F.count("*").alias("records"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .join(F.broadcast(feed_totals), "feed")
        .withColumn("share_pct", 100 * F.col("records") / F.col("feed_records"))
        .select(
            "feed", "field", "kind", "records", "share_pct", "first_batch", "last_batch"
        )
    )
