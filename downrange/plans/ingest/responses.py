"""Fetch endpoint responses and explode their JSON arrays into feed records."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import compute_once
from downrange.functions.json_text import parse_as
from downrange.jobs import job
from downrange.operators.ordered import RunningSum, add_window_columns
from downrange.schemas import FEED_RESPONSES
from downrange.sources.endpoints import successful_body, fetch, outcome
from downrange.sources.feeds import FEEDS, FeedSet
from downrange.sources.landing import (
    write_landing_files,
    read_bodies,
    split_arrays,
    find_unreadable_responses,
)
from downrange.sources.tables import read_table, table_path, write_table
from downrange.workspace import materialize, new_scratch_path, materialize_if_needed

_REQUESTS_PER_TASK = 10_000


def fetch_responses(
    endpoints: DataFrame, output: str, open_url: Callable[..., Any] = urlopen
) -> DataFrame:
    """Request each URL once, write the responses to the ``answers`` table and read them back.

    ``endpoints`` has a unique ``response_id``, a ``feed`` and a ``url``. The table is
    partitioned by ``outcome`` and ``feed``. The ``ok`` partition holds the raw bodies; the
    other outcomes (no_answer, http_error, bad_json) hold failed requests with a null body,
    so a failure cannot be mistaken for an empty feed.
    """
    spark = endpoints.sparkSession
    # URLs are tiny compared with their responses, so input size is a poor estimate of the work.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, endpoints.count() // _REQUESTS_PER_TASK
    )
    items = parse_as(F.try_validate_utf8(successful_body()), "ARRAY<STRING>")
    is_array = F.isnotnull("records")
    responses = (
        fetch(endpoints.repartition(num_tasks, "response_id"), open_url)
        .withColumn("records", F.array_size(items).cast("bigint"))
        .withColumn("body", F.when(is_array, F.col("body")))
        .withColumn("body_bytes", F.octet_length("body").cast("bigint"))
        .withColumn("outcome", outcome(is_array))
    )
    path = table_path(output, "answers")
    responses.write.partitionBy("outcome", "feed").parquet(path)
    return spark.read.schema(responses.schema).parquet(path)


def build_fetch_report(responses: DataFrame) -> DataFrame:
    """Return each request's outcome, with record and byte counts for successful responses."""
    return responses.select("response_id", "feed", "outcome", "records", "body_bytes")


def land_and_split(responses: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Land response bodies as files and return the parsed arrays and the unreadable responses.

    The latter are also written to the ``unreadable_responses`` table.
    """
    landing_path = f"{output}/landing"
    write_landing_files(responses, landing_path)
    arrays = materialize(
        split_arrays(read_bodies(responses.sparkSession, landing_path))
    )
    return arrays, write_table(
        find_unreadable_responses(landing_path, arrays), output, "unreadable_responses"
    )


def arrays_to_feeds(arrays: DataFrame) -> FeedSet:
    """Explode arrays into raw feed records, assigning ``seq`` by response and array position."""
    sizes = arrays.select("response_id", F.size("docs").alias("records"))
    offsets = add_window_columns(
        materialize_if_needed(sizes), [], ["response_id"], through=RunningSum("records")
    )
    seq = F.col("through") - F.col("records") + F.col("pos") + 1
    records = (
        arrays.join(materialize_if_needed(offsets), "response_id")
        .select("*", F.posexplode("docs").alias("pos", "doc"))
        .select("feed", seq.alias("seq"), F.col("run_id").alias("batch_id"), "doc")
    )
    return FeedSet(
        *(records.where(F.col("feed") == feed.name).drop("feed") for feed in FEEDS)
    )


@job
def scan_json_array(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land each response as a JSON array file and explode the arrays into ordered records.

    A body that is not exactly one array yields no records, not even its leading elements,
    and is listed in ``unreadable_responses``.
    """
    responses = read_table(spark, folder, FEED_RESPONSES)
    arrays, _ = land_and_split(responses, output or new_scratch_path(spark, "scan"))
    key_fields = parse_as("doc", "STRUCT<id: STRING, name: STRING>")
    return (
        arrays.select("response_id", "feed", F.posexplode("docs").alias("pos", "doc"))
        .withColumn("record", compute_once(key_fields))
        .withColumns(
            {"record_id": F.col("record.id"), "record_name": F.col("record.name")}
        )
        .select("response_id", "pos", "feed", "record_id", "record_name", "doc")
    )
