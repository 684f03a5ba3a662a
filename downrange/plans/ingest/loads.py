"""End-to-end loads from feeds, files or endpoints into a published store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.skew import salted_join
from downrange.plans.facts import join_launch_dates
from downrange.plans.ingest.loader import (
    BATCHES,
    FETCHED_COUNTS,
    Loader,
    read_stored_tables,
)
from downrange.plans.ingest.responses import (
    arrays_to_feeds,
    fetch_responses,
    land_and_split,
)
from downrange.plans.ingest.skips import SKIP_REASON_BY_COUNTER, SKIPPED_PAYLOADS
from downrange.plans.reports.headline import report_run
from downrange.schemas import (
    FEED_RESPONSES,
    LAUNCH_CORES,
    LAUNCH_DATES,
    LAUNCHES,
    PAYLOADS,
    ROCKETS,
    STORED_TABLES,
)
from downrange.sizing import repartition_for_parallelism
from downrange.sources.endpoints import successful_body, outcome
from downrange.sources.feeds import FEEDS, read_feeds
from downrange.sources.landing import split_arrays
from downrange.sources.store import Store
from downrange.sources.tables import read_table, write_table
from downrange.workspace import materialize, new_scratch_path, temporary_steps


class RefusedBatchError(RuntimeError):
    """A fetched batch failed validation, so none of it was loaded."""


@job
def load_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the feeds batch by batch and merge them into the five tables.

    The store at ``output`` is seeded from the tables in ``folder``, and completed batches
    are not reapplied. Returns every resulting row with the ``seq`` of its source record,
    which is null for pre-existing rows.
    """
    loader = Loader(spark, output or new_scratch_path(spark, "store"), seed=folder)
    rewritten = loader.load_batches(read_feeds(spark, folder))
    tables = read_stored_tables(spark, loader.tables_folder(), traced=rewritten)
    return union_all(
        tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(next(iter(table.columns))).cast("string").alias("row_id"),
            (F.col("launch_id") if table.references else F.lit(None)).alias(
                "launch_id"
            ),
            "seq",
        )
        for table in STORED_TABLES
    )


@job
def load_for_lookups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the feeds, then summarize the written tables by year.

    Every load partitions ``launches`` by year and sorts its child tables by launch, so
    :func:`year_lookup` for a single year scans only that year's launches.
    """
    loader = Loader(spark, output or new_scratch_path(spark, "store"), seed=folder)
    loader.load_batches(read_feeds(spark, folder))
    return year_lookup(spark, loader.tables_folder())


def year_lookup(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Summarize launches by year, optionally filtered to a single ``year``.

    Returns the date range and the counts of launches, known rockets, static fires and child rows.
    """
    launches, dates = (
        read_table(spark, folder, table) for table in (LAUNCHES, LAUNCH_DATES)
    )
    launches = launches.select("id", "year", "date_unix", "date_key", "rocket")
    if year is not None:
        launches = materialize(launches.where(F.col("year") == year))
    rockets = (
        read_table(spark, folder, ROCKETS)
        .selectExpr("id AS rocket", "id AS known")
        .distinct()
    )
    joined = join_launch_dates(launches, dates, "static_fire_date_unix")
    joined = salted_join(joined, rockets, "rocket", "left", sized_by=launches)
    for table in (LAUNCH_CORES, PAYLOADS):
        counts = read_table(spark, folder, table).groupBy("launch_id").count()
        joined = joined.join(counts.toDF("id", table.name), "id", "left")
    return joined.groupBy("year").agg(
        F.count("*").alias("launch_count"),
        F.min("date_unix").alias("first_unix"),
        F.max("date_unix").alias("last_unix"),
        F.count_distinct("known").alias("rocket_count"),
        F.count("static_fire_date_unix").alias("tested_count"),
        F.sum(F.zeroifnull(LAUNCH_CORES.name)).alias("core_rows"),
        F.sum(F.zeroifnull(PAYLOADS.name)).alias("payload_rows"),
    )


@job
def refresh_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally load endpoint responses into a store and return metrics for each run.

    Each fetch run not yet processed by the store at ``output`` is one batch. The whole batch is
    rejected if a request failed or a record is missing a required value. A new store is seeded
    from the tables in ``folder``. Returns the fetched and skipped counts for each run, and the
    table row counts after it.
    """
    loader = Loader(
        spark, output or new_scratch_path(spark, "store"), seed=folder, track_sizes=True
    )
    responses = read_table(spark, folder, FEED_RESPONSES)
    with temporary_steps(spark):
        arrays = materialize(
            split_arrays(
                repartition_for_parallelism(responses).withColumn(
                    "body", successful_body()
                )
            )
        )
        parsed_ids = arrays.selectExpr("response_id", "true AS is_array")
        reason = F.nullif(outcome(F.col("is_array")), F.lit("ok")).alias("reason")
        failures = responses.join(parsed_ids, "response_id", "left").select(
            "run_id", reason
        )
        failures = materialize(
            failures.distinct().withColumnRenamed("run_id", "batch_id")
        )
        loader.load_batches(arrays_to_feeds(arrays), faults=failures)
    count_columns = (*FETCHED_COUNTS, *SKIP_REASON_BY_COUNTER)
    return loader.ledger().select(
        F.col("batch_id").alias("run_id"),
        _batch_status(),
        *(F.when(F.col("accepted"), F.col(name)).alias(name) for name in count_columns),
        "launch_rows",
        "payload_rows",
        "unlinked_payloads",
    )


@job
def retry_skipped_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the feeds, retry the skipped payloads and return all of them with their outcomes.

    A record whose launch now exists is ``outdated`` if a later record with the same id was
    loaded, and ``recovered`` otherwise. The rest remain ``still_skipped`` for a later retry.
    """
    loader = Loader(spark, output or new_scratch_path(spark, "store"), seed=folder)
    loader.load_batches(read_feeds(spark, folder))
    loader.retry_skipped()
    return loader.skips().select(
        "seq", "batch_id", "payload_id", "launch_id", "reason", "outcome"
    )


@job
def dry_run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetched records by outcome for each batch and feed, without writing the tables.

    Fetched counts overstate what a load adds. In ``load_feeds`` each record is rejected with
    its batch, skipped because it has no matching launch, superseded by a later record, or kept.
    """
    feeds = read_feeds(spark, folder)
    planned = (
        Loader(spark, new_scratch_path(spark, "store"), seed=folder)
        .draft(feeds)
        .outputs
    )
    fetched = union_all(
        raw.select(F.lit(feed.name).alias("feed"), "seq", "batch_id")
        for feed, raw in zip(FEEDS, feeds, strict=True)
    )
    # Each feed loads into the table of the same name.
    destinations = [(feed.name, feed.name) for feed in FEEDS]
    destinations.append((PAYLOADS.name, SKIPPED_PAYLOADS.name))
    outcomes = union_all(
        planned[table].select(
            F.lit(feed).alias("feed"), "seq", F.lit(table == feed).alias("stays")
        )
        for feed, table in destinations
    )
    is_accepted = F.col("accepted")
    is_retained = F.col("stays")
    dropped_count = F.col("fetched") - F.col("skipped") - F.col("kept")
    return (
        fetched.join(
            outcomes.where("seq IS NOT NULL").distinct(), ["feed", "seq"], "left"
        )
        .groupBy("batch_id", "feed")
        .agg(
            F.count("*").alias("fetched"),
            F.count_if(~is_retained).alias("skipped"),
            F.count_if(is_retained).alias("kept"),
        )
        .join(planned[BATCHES.name].select("batch_id", "accepted"), "batch_id")
        .withColumn("refused", F.when(is_accepted, 0).otherwise(dropped_count))
        .withColumn("superseded", F.when(is_accepted, dropped_count).otherwise(0))
        .select(
            "batch_id", "feed", "fetched", "refused", "skipped", "superseded", "kept"
        )
    )


@job
def load_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the initial load: land the responses as JSON files, then populate five new tables.

    A whole fetch run is rejected if it has a failed or unreadable response, or a record missing
    a required value. The remaining runs form a single load. Returns each table's row count.
    """
    output = output or new_scratch_path(spark, "first-load")
    loader = Loader(spark, f"{output}/store")
    with temporary_steps(spark):
        arrays, unreadable = land_and_split(
            read_table(spark, folder, FEED_RESPONSES), output
        )
        failures = unreadable.selectExpr("run_id AS batch_id", "reason")
        loader.load_at_once(arrays_to_feeds(arrays), failures)
    return _count_table_rows(spark, loader.tables_folder()).drop("max_id")


@job
def load_and_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the feeds in a single step, then build all reports from the written tables.

    The store is written to ``output/store`` and the reports to ``output/reports/<commit>``.
    A failed load leaves both unchanged.
    """
    output = output or new_scratch_path(spark, "run")
    loader = Loader(spark, f"{output}/store")
    commit = loader.load_at_once(read_feeds(spark, folder))
    return report_run(
        spark, loader.tables_folder(), f"{output}/reports/{commit.number}"
    )


@job
def reload_same_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the same load twice and compare row counts and max ids to check idempotency.

    Only two differences are expected: core rows are assigned new ids, and payloads with a null
    id are appended again because they have no merge key.
    """
    loader = Loader(spark, output or new_scratch_path(spark, "store"))
    feeds = read_feeds(spark, folder)

    def load_and_count(suffix: str) -> DataFrame:
        loader.load_at_once(feeds)
        row_counts = _count_table_rows(spark, loader.tables_folder())
        return row_counts.toDF("table_name", f"rows_{suffix}", f"max_id_{suffix}")

    first = load_and_count("first")
    second = load_and_count("second")
    return first.join(second, "table_name").select(
        "table_name", "rows_first", "rows_second", "max_id_first", "max_id_second"
    )


@job
def resume_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate crash recovery: load half the batches, abort during the next one, and resume.

    The abort leaves a partial write containing only that batch's launches. A second loader
    then resumes using only the commit records. Returns each batch's status and the table row
    counts after it, which match those of an uninterrupted run.
    """
    output = output or new_scratch_path(spark, "store")
    feeds = read_feeds(spark, folder)

    interrupted = Loader(spark, output, seed=folder, track_sizes=True)
    pending = interrupted.unfinished(feeds)
    midpoint = len(pending) // 2
    interrupted.load_batches(feeds.in_batches(pending[:midpoint]))
    with temporary_steps(spark):
        uncommitted = interrupted.draft(
            feeds.in_batches(pending[midpoint : midpoint + 1])
        )
        table_name = (
            LAUNCHES.name if LAUNCHES.name in uncommitted.outputs else BATCHES.name
        )
        write_table(uncommitted.outputs[table_name], uncommitted.folder, table_name)

    restarted = Loader(spark, output, seed=folder, track_sizes=True)
    restarted.load_batches(feeds, resume=True)
    return restarted.ledger().select(
        "batch_id",
        _batch_status(),
        "launch_rows",
        "core_rows",
        "payload_rows",
        "last_core_id",
    )


def load_from_endpoints(endpoints: DataFrame, root: str) -> str:
    """Fetch the given endpoints and load the responses into a store as one batch.

    Each row of ``endpoints`` has a ``url``, a ``feed`` name and a unique ``response_id`` that
    orders the pages. Returns the folder of the resulting tables. The responses are persisted in
    the store. If a request fails or a record is invalid, the tables are left unchanged and
    :class:`RefusedBatchError` is raised.
    """
    spark = endpoints.sparkSession
    store = Store(spark, root)
    loader = Loader(spark, root)
    batch_id = loader.next_batch_id()
    requests = endpoints.withColumn("run_id", F.lit(batch_id).cast("bigint"))
    responses = fetch_responses(requests, store.path(store.new_version()))

    is_known_feed = F.col("feed").isin(*(feed.name for feed in FEEDS))
    fetch_error = F.when(F.col("outcome") != "ok", F.concat_ws(": ", "feed", "outcome"))
    reason = F.when(is_known_feed, fetch_error).otherwise("unknown feed")
    failures = responses.select(
        F.col("run_id").alias("batch_id"), reason.alias("reason")
    ).dropna()
    with temporary_steps(spark):
        loader.load_at_once(
            arrays_to_feeds(materialize(split_arrays(responses))), failures
        )

    batch_result = loader.ledger().where(F.col("batch_id") == batch_id).first()
    if batch_result and not batch_result.accepted:
        errors = [
            f"{row.url}: {row.error}"
            for row in responses.where("error IS NOT NULL").take(3)
        ]
        details = "; ".join([*batch_result.reasons, *errors])
        raise RefusedBatchError(f"Batch {batch_id} was refused: {details}")
    return loader.tables_folder()


def _batch_status() -> Column:
    return F.when(F.col("accepted"), "loaded").otherwise("refused").alias("status")


def _count_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return union_all(
        read_table(spark, folder, table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.max("id") if table is LAUNCH_CORES else F.lit(None)).alias("max_id"),
        )
        for table in STORED_TABLES
    )
