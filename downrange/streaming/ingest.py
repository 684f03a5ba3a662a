"""Streaming ingestion of feed records: upserts, matching, deduplication and monitoring."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators import union_all
from downrange.plans.ingest.flatten import LAUNCH_FIELDS, launch_rows
from downrange.plans.ingest.merges import left_out
from downrange.schemas import LAUNCH_FEED, LAUNCHES, Table
from downrange.sources.feeds import (
    FEEDS,
    LAUNCH_RECORDS,
    PAYLOAD_RECORDS,
    Feed,
    has_launch_id,
)
from downrange.sources.layers import key_index_table
from downrange.sources.tables import (
    read_or_empty,
    read_table,
    stream_table,
    table_path,
    with_null_seq,
)
from downrange.streaming.live import (
    CATCH_UP,
    LiveFolder,
    LiveTable,
    Pace,
    Revision,
    run,
)
from downrange.streaming.state import latest_row_changelog, build_stream_session
from downrange.workspace import materialize, new_scratch_path

_INITIAL_SEQ = -(2**62)

LIVE_LAUNCHES = LiveTable(LAUNCHES.traced, key=("id",))
NAME_INDEX = LiveTable(key_index_table(LAUNCHES, "name"), key=("name",))
REJECTED_RECORDS = LiveTable(
    Table(
        "left_out",
        {"seq": "BIGINT", "id": "STRING", "name": "STRING", "lacking": "ARRAY<STRING>"},
    ),
    key=("seq",),
)
STORED_IDS = LiveTable(Table("stored_ids", {"id": "STRING"}), key=("id",))
PAYLOAD_MATCHES = LiveTable(
    Table(
        "matches",
        {
            "seq": "BIGINT",
            "launch_id": "STRING",
            "status": "STRING",
            "launch_seen_at": "TIMESTAMP_NTZ",
        },
    ),
    key=("seq",),
)
FEED_HEALTH = LiveTable(
    Table(
        "feed_health",
        {
            "feed": "STRING",
            "hour_start": "TIMESTAMP_NTZ",
            "records": "BIGINT",
            "unusable": "BIGINT",
            "doc_bytes": "BIGINT",
        },
    ),
    key=("feed", "hour_start"),
)
DISTINCT_RECORDS = Table(
    "distinct_records",
    {"doc_sha256": "STRING", **LAUNCH_FEED.columns, "launch_id": "STRING"},
)


@job
def stream_upsert_launches(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert feed records into a live launches table seeded from the folder's launches.

    The highest seq for each id and each name stays in state even after that record is
    superseded, so the result does not depend on arrival order. Records missing a
    required value are written to ``left_out``. Any job that reads ``launches`` can use
    ``output`` as its folder, even while the stream is running.
    """

    def upsert_batch(update: Revision, changes: DataFrame) -> None:
        changes = materialize(changes)
        by_id, by_name, by_seq = (
            changes.where(F.col("field") == f) for f in ("id", "name", "seq")
        )
        update.put(LIVE_LAUNCHES, by_id.select("record.*"))
        update.put(NAME_INDEX, by_name.withColumnRenamed("value", "name"))
        update.put(
            REJECTED_RECORDS, left_out(LAUNCH_RECORDS, by_seq.select("record.*"))
        )

    def build_key_entry(field: str, *, with_record: bool) -> Column:
        value = F.col(field).cast("string")
        record = F.when(F.lit(with_record), F.col("record"))
        return F.struct(
            F.lit(field).alias("field"), value.alias("value"), record.alias("record")
        )

    # Key rejected records by seq only, so they never supersede a valid record.
    key_entries = F.when(
        LAUNCH_RECORDS.is_complete,
        F.array(
            build_key_entry("id", with_record=True),
            build_key_entry("name", with_record=False),
        ),
    ).otherwise(F.array(build_key_entry("seq", with_record=True)))
    raw = LAUNCH_RECORDS.stream(
        build_stream_session(spark), folder, pace.files_per_batch
    )
    latest_by_key = (
        launch_rows(LAUNCH_RECORDS.parse(raw, *LAUNCH_FIELDS), "seq")
        .withColumn("record", F.struct(*LIVE_LAUNCHES.table.columns))
        .select("seq", F.inline(key_entries))
        .groupBy("field", "value")
        .agg(F.max("seq").alias("seq"), F.max_by("record", "seq").alias("record"))
    )
    sink = LiveFolder(spark, output or new_scratch_path(spark, "stream"))
    sink.seed(LIVE_LAUNCHES, with_null_seq(read_table(spark, folder, LAUNCHES)))
    sink.follow(latest_by_key, upsert_batch, pace)
    return sink.read(LIVE_LAUNCHES).select(
        "id", "name", "date_unix", "success", "upcoming", "seq"
    )


@job
def stream_match_payloads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    salts: int = 8,
) -> DataFrame:
    """Match payload records to launches, buffering payloads that arrive before their launch.

    An unmatched payload has status ``missing_launch``. A stream-stream join updates the match
    when the launch arrives, and again whenever an earlier fetch time is found for it.
    Each launch's payloads are spread over ``salts`` salted join keys; this number must not
    change across restarts. Stored launches are snapshotted on the first run.
    """

    def upsert_batch(update: Revision, candidates: DataFrame) -> None:
        earliest = candidates.groupBy("seq", "launch_id", "fetched_at").agg(
            F.min("seen").alias("seen")
        )
        update.put(PAYLOAD_MATCHES, _with_match_status(earliest))

    session = build_stream_session(spark)
    sink = LiveFolder(spark, output or new_scratch_path(spark, "stream"))
    stored_ids_path = sink.seed(STORED_IDS, read_table(spark, folder, LAUNCHES))
    metadata_columns = ("seq", "fetched_at")
    launches, payloads = (
        feed.parse(
            feed.stream(session, folder, pace.files_per_batch),
            key,
            keep=metadata_columns,
        )
        for feed, key in ((LAUNCH_RECORDS, "id"), (PAYLOAD_RECORDS, "launch_id"))
    )
    launch_events = (
        session.readStream.schema(STORED_IDS.table.ddl)
        .parquet(stored_ids_path)
        .select("id", F.lit(_INITIAL_SEQ).alias("seen"))
        .union(
            launches.select("id", F.unix_micros(F.col("fetched_at").cast("timestamp")))
        )
        .dropna()
        .select(
            F.col("id").alias("launch_id"),
            "seen",
            F.bitwise_not("seen").alias("earliness"),
        )
    )
    first_seen = (
        latest_row_changelog(launch_events, "launch_id", "earliness")
        .where("sign = 1")
        .select("launch_id", "seen")
    )
    salted_payloads = payloads.where(has_launch_id()).withColumn(
        "salt", F.pmod(F.hash("seq"), F.lit(salts))
    )
    # The join keeps all input in state, so replicate a launch only to the salts its payloads use.
    salted_launches = (
        salted_payloads.select("launch_id", "salt")
        .dropDuplicates()
        .join(first_seen, "launch_id")
    )
    matched = salted_payloads.join(salted_launches, ["launch_id", "salt"]).drop("salt")
    sink.follow(
        payloads.unionByName(matched, allowMissingColumns=True),
        upsert_batch,
        pace,
        "append",
    )
    return sink.read(PAYLOAD_MATCHES)


def _with_match_status(payloads: DataFrame) -> DataFrame:
    """Add ``status`` and ``launch_seen_at`` from the launch's ``seen`` time in epoch microseconds."""
    seen_at = F.timestamp_micros("seen").cast("timestamp_ntz")
    status = (
        F.when(~has_launch_id(), "null_launch_id")
        .when(F.col("seen") == _INITIAL_SEQ, "stored")
        .when(seen_at <= F.col("fetched_at"), "ready")
        .when(seen_at > F.col("fetched_at"), "waited")
        .otherwise("missing_launch")
    )
    return payloads.withColumns(
        {
            "status": status,
            "launch_seen_at": F.when(status.isin("ready", "waited"), seen_at),
        }
    )


@job
def stream_drop_repeats(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Deduplicate the launch feed, appending each distinct record to ``distinct_records`` once.

    Records are duplicates if their raw text is identical. Only their hashes are kept in state.
    """

    @F.pandas_udf("boolean")
    def is_first_in_chunk(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    output = output or new_scratch_path(spark, "stream")
    deduplicated = (
        stream_table(
            build_stream_session(spark), folder, LAUNCH_FEED, pace.files_per_batch
        )
        .selectExpr("sha2(doc, 256) AS doc_sha256", "*")
        # Streaming deduplication has no map-side combine, so without this filter every copy
        # of a heavily duplicated record would be shuffled to the same task.
        .where(is_first_in_chunk.asNondeterministic()("doc_sha256"))
        .dropDuplicates(["doc_sha256"])
    )
    records = LAUNCH_RECORDS.parse(deduplicated, "id", keep=deduplicated.columns)
    writer = (
        records.withColumnRenamed("id", "launch_id")
        .writeStream.format("parquet")
        .option("path", table_path(output, DISTINCT_RECORDS.name))
    )
    run(writer, f"{output}/checkpoint", pace)
    return read_or_empty(spark, output, DISTINCT_RECORDS).select(
        "doc_sha256", "launch_id", "seq"
    )


@job
def stream_feed_health(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain counts of records, unusable records and bytes per feed and fetch hour."""
    session = build_stream_session(spark)

    def read_and_validate(feed: Feed) -> DataFrame:
        raw = feed.stream(session, folder, pace.files_per_batch)
        if feed is PAYLOAD_RECORDS:
            required_fields = ("launch_id",)
            is_usable = has_launch_id()
        else:
            required_fields = feed.required
            is_usable = feed.is_complete
        return feed.parse(raw, *required_fields, keep=("fetched_at", "doc")).select(
            F.lit(feed.name).alias("feed"),
            "fetched_at",
            "doc",
            is_usable.alias("usable"),
        )

    hourly_metrics = (
        union_all(read_and_validate(feed) for feed in FEEDS)
        .groupBy("feed", F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("usable")).alias("unusable"),
            F.sum(F.octet_length("doc")).alias("doc_bytes"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return LiveFolder(spark, output or new_scratch_path(spark, "stream")).mirror(
        hourly_metrics, FEED_HEALTH, pace
    )
