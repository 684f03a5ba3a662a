"""Load feeds into a store: validate, merge, audit and publish."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators import union_all
from downrange.operators.merge import delete_matching
from downrange.operators.skew import salted_join
from downrange.plans.ingest.apply import TABLES_BY_FEED, FeedMerge
from downrange.plans.ingest.core_ids import read_last_core_id, write_last_core_id
from downrange.plans.ingest.layout import write_clustered_tables
from downrange.plans.ingest.skips import (
    STATUS_RECOVERED,
    SKIP_REASON_BY_COUNTER,
    SKIPPED_PAYLOADS,
    add_skips,
    count_skips,
    retry,
)
from downrange.plans.quality.gate import audit, validate_record_batches
from downrange.schemas import LAUNCHES, PAYLOADS, STORED_TABLES, Table
from downrange.sizing import repartition_for_parallelism
from downrange.sources.feeds import FEEDS, PAYLOAD_RECORDS, FeedSet
from downrange.sources.store import Commit, Store, next_commit_number
from downrange.sources.tables import (
    MissingTableError,
    empty_table,
    link_table,
    read_or_empty,
    read_table,
    with_null_seq,
)
from downrange.workspace import materialize, run_concurrently, temporary_steps

log = logging.getLogger(__name__)

BATCHES_PER_COMMIT = 1_000
FETCHED_COUNTS = tuple(f"{feed.name}_fetched" for feed in FEEDS)
GROWN = "records were added after the batch was finished"

BATCHES = Table(
    "batches",
    {
        "batch_id": "BIGINT",
        "rockets_fetched": "BIGINT",
        "launches_fetched": "BIGINT",
        "payloads_fetched": "BIGINT",
        "bad_rockets": "BIGINT",
        "bad_launches": "BIGINT",
        "accepted": "BOOLEAN",
        "reasons": "ARRAY<STRING>",
        "commit": "BIGINT",
        **dict.fromkeys(SKIP_REASON_BY_COUNTER, "BIGINT"),
        # Table statistics after the batch; null unless ``track_sizes`` is enabled.
        "launch_rows": "BIGINT",
        "core_rows": "BIGINT",
        "payload_rows": "BIGINT",
        "unlinked_payloads": "BIGINT",
        "last_core_id": "BIGINT",
    },
)


@dataclass(frozen=True)
class CommitState:
    """Commit metadata: the version folder, the current tables folder and the last batch id."""

    version: str | None = None
    tables: str | None = None
    last_batch: int | None = None

    @classmethod
    def of(cls, commit: Commit | None) -> CommitState:
        """Return the state after ``commit``, or the initial state if it is None."""
        return cls(**commit.facts) if commit else cls()


@dataclass(frozen=True)
class PendingCommit:
    """A planned commit: the tables to write to a new ``folder`` and the resulting state."""

    base: Commit | None
    state: CommitState
    folder: str
    outputs: dict[str, DataFrame]
    last_core_id: int | None

    @property
    def changes_tables(self) -> bool:
        """False if all batches were rejected or empty, so that only the ledger is updated."""
        return self.state.tables == self.state.version


class Loader:
    """Loads feeds into the store at ``root``.

    Each commit contains the five tables, clustered for lookups, and the full history of batches
    and skipped payloads. Tables that the commit's records cannot affect are linked instead of
    rewritten. A new store is initialized from the tables in the ``seed`` folder; any missing
    tables start empty. With ``track_sizes``, the ledger also records the row counts after each
    batch, at the cost of an extra scan of the stored keys. The loader keeps no state in memory,
    so a new instance can resume an interrupted load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        *,
        track_sizes: bool = False,
    ):
        self._spark = spark
        self._store = Store(spark, root)
        self._seed = seed
        self._track_sizes = track_sizes

    def load_batches(
        self,
        feeds: FeedSet,
        per_commit: int = BATCHES_PER_COMMIT,
        faults: DataFrame | None = None,
        *,
        resume: bool = False,
    ) -> set[str]:
        """Load all batches that are not yet in the ledger, in ascending id order.

        A late-arriving batch is applied after those already committed. A processed batch that
        is resubmitted with more records is not reapplied, but gets a new ledger entry as
        rejected. A commit rewrites a table once regardless of how many batches it covers, so a
        lower ``per_commit`` gives more frequent checkpoints at the cost of write amplification.
        With ``resume``, the previous load is treated as part of this one. See
        :meth:`load_at_once` for ``faults``.

        Returns the names of the rewritten tables. In those tables, and only those, ``seq``
        refers to the records of this load.
        """
        is_resumed = resume and self._store.latest() is not None
        rewritten_tables = {table.name for table in STORED_TABLES if is_resumed}
        while True:
            pending_batches = self._waiting(feeds, faults).take(per_commit + 1)
            batch_ids = [row.batch_id for row in pending_batches[:per_commit]]
            resubmitted_ids = [
                row.batch_id
                for row in pending_batches[:per_commit]
                if row.finished is not None
            ]
            if batch_ids or self._store.latest() is None:
                with temporary_steps(self._spark):
                    batch_faults_df = self._faults_of(
                        batch_ids, faults, resubmitted_ids
                    )
                    pending_commit = self.draft(
                        feeds.in_batches(batch_ids),
                        batch_faults_df,
                        traced=rewritten_tables,
                    )
                    self.publish(pending_commit)
                rewritten_tables |= pending_commit.outputs.keys()
            if len(pending_batches) <= per_commit:
                return rewritten_tables

    def load_at_once(self, feeds: FeedSet, faults: DataFrame | None = None) -> Commit:
        """Apply all valid batches as a single load, including any that were loaded before.

        Records are ordered by ``seq`` only, and all launches are applied before any payloads.
        ``faults`` lists additional batches to reject, as ``batch_id`` and ``reason``.
        """
        with temporary_steps(self._spark):
            return self.publish(self.draft(feeds, faults, at_once=True))

    def retry_skipped(self) -> None:
        """Reprocess the stored records of skipped payloads whose launch has since been loaded."""
        spark = self._spark
        store = self._store
        source_folder = self.tables_folder()
        base_commit = store.latest()
        version = store.new_version()
        with temporary_steps(spark):
            skipped_df = materialize(
                retry(self.skips(), read_table(spark, source_folder, LAUNCHES))
            )
            if skipped_df.where("settled").isEmpty():
                return
            recovered_df = skipped_df.where(
                F.col("settled") & (F.col("outcome") == STATUS_RECOVERED)
            )
            stored_df = with_null_seq(read_table(spark, source_folder, PAYLOADS))
            retained_df = delete_matching(
                stored_df, recovered_df.select("payload_id").dropna(), "id"
            )
            outputs = {
                PAYLOADS.name: retained_df.unionByName(
                    PAYLOAD_RECORDS.parse(recovered_df)
                ),
                SKIPPED_PAYLOADS.name: skipped_df.drop("settled"),
                BATCHES.name: self.ledger(),
            }
            state = CommitState(
                version, version, CommitState.of(base_commit).last_batch
            )
            last_core_id = read_last_core_id(spark, source_folder)
            self.publish(
                PendingCommit(
                    base_commit, state, store.path(version), outputs, last_core_id
                )
            )

    def unfinished(self, feeds: FeedSet, limit: int = BATCHES_PER_COMMIT) -> list[int]:
        """Return the first ``limit`` batch ids that :meth:`load_batches` would process."""
        return [row.batch_id for row in self._waiting(feeds).take(limit)]

    def draft(
        self,
        feeds: FeedSet,
        faults: DataFrame | None = None,
        *,
        at_once: bool = False,
        traced: Collection[str] = (),
    ) -> PendingCommit:
        """Validate raw records and plan the next commit without modifying the store.

        ``seq`` is set to null on stored rows, except in the ``traced`` tables of an ongoing load.
        """
        spark, store = self._spark, self._store
        base_commit = store.latest()
        version = store.new_version()
        base_state = CommitState.of(base_commit)
        step = F.lit(0) if at_once else F.col("batch_id")

        records = self._parse(feeds)
        validation_df = materialize(validate_record_batches(records, faults))
        last_batch, *has_accepted_records = validation_df.agg(
            F.greatest(F.max("batch_id"), F.lit(base_state.last_batch)),
            *(
                F.expr(f"bool_or(accepted AND {feed.name}_fetched > 0)")
                for feed in FEEDS
            ),
        ).first()
        feeds_to_merge = compress(FEEDS, has_accepted_records) if base_commit else FEEDS
        affected_tables = sorted(
            {name for feed in feeds_to_merge for name in TABLES_BY_FEED[feed.name]}
        )

        source_folder = store.path(base_state.tables) if base_commit else self._seed
        merge = FeedMerge(
            read_stored_tables(spark, source_folder, traced),
            FeedSet(
                *(
                    df.withColumn("step", step)
                    for df in _filter_accepted_records(records, validation_df)
                )
            ),
            read_last_core_id(spark, source_folder),
        )
        new_entries_df = (
            validation_df.withColumn("commit", F.lit(next_commit_number(base_commit)))
            .join(count_skips(merge.placements), "batch_id", "left")
            .fillna(0, list(SKIP_REASON_BY_COUNTER))
        )
        if self._track_sizes:
            new_entries_df = merge.with_sizes(
                new_entries_df.withColumn("step", step)
            ).drop("step")
        ledger_df = self.ledger() if base_commit else empty_table(spark, BATCHES)
        outputs = {
            BATCHES.name: ledger_df.unionByName(
                new_entries_df, allowMissingColumns=True
            )
        }
        if not affected_tables:
            state = CommitState(version, base_state.tables, last_batch)
            return PendingCommit(
                base_commit, state, store.path(version), outputs, last_core_id=None
            )

        skipped_df = (
            self.skips() if base_commit else empty_table(spark, SKIPPED_PAYLOADS)
        )
        tables, outputs[SKIPPED_PAYLOADS.name], last_core_id = run_concurrently(
            spark,
            partial(merge.tables, affected_tables),
            partial(
                add_skips,
                skipped_df,
                merge.placements,
                feeds.payloads,
                next_commit_number(base_commit),
            ),
            merge.last_core_id,
        )
        state = CommitState(version, version, last_batch)
        return PendingCommit(
            base_commit, state, store.path(version), outputs | tables, last_core_id
        )

    def publish(self, pending_commit: PendingCommit) -> Commit:
        """Write, audit and publish a pending commit. Raises IntegrityError if the audit fails."""
        write_clustered_tables(pending_commit.outputs, pending_commit.folder)
        if pending_commit.changes_tables:
            for table in STORED_TABLES:
                if table.name not in pending_commit.outputs:
                    base_folder = self._store.path(
                        CommitState.of(pending_commit.base).tables
                    )
                    link_table(
                        self._spark, base_folder, pending_commit.folder, table.name
                    )
            write_last_core_id(
                self._spark, pending_commit.folder, pending_commit.last_core_id
            )
            audit(
                read_stored_tables(
                    self._spark, pending_commit.folder, traced=pending_commit.outputs
                )
            )
        commit = self._store.publish(
            pending_commit.base, **asdict(pending_commit.state)
        )
        log.info(
            "Published commit %d, through batch %s",
            commit.number,
            pending_commit.state.last_batch,
        )
        return commit

    def tables_folder(self) -> str:
        """Return the folder containing the five current tables, usable as input to any report."""
        return self._store.path(self._current().tables)

    def audit_folder(self) -> str:
        """Return the folder containing the latest commit's batch ledger."""
        return self._store.path(self._current().version)

    def next_batch_id(self) -> int:
        """Return a batch id greater than any recorded in the store."""
        return (CommitState.of(self._store.latest()).last_batch or 0) + 1

    def ledger(self) -> DataFrame:
        """Return all processed batches with their per-feed record counts, status and commit."""
        return read_table(self._spark, self.audit_folder(), BATCHES)

    def skips(self) -> DataFrame:
        """Return the full record, reason and outcome of every payload skipped by any commit."""
        return read_table(self._spark, self.tables_folder(), SKIPPED_PAYLOADS)

    def history(self) -> DataFrame:
        """Return the ledger with each commit's tables ``folder``, for point-in-time reports."""
        folder = F.concat(F.lit(self._store.path("")), "tables")
        commits_df = self._store.history("tables: STRING").select(
            "commit", folder.alias("folder")
        )
        return salted_join(self.ledger(), commits_df, "commit")

    def _current(self) -> CommitState:
        commit = self._store.latest()
        if commit is None:
            raise MissingTableError(
                f"Nothing has been loaded into {self._store.path('')} yet."
            )
        return CommitState.of(commit)

    def _waiting(self, feeds: FeedSet, faults: DataFrame | None = None) -> DataFrame:
        """Return batches that are new or have gained records since processing, ordered by id."""
        incoming_dfs = [
            raw_df.select("batch_id", F.lit(1).alias("records")) for raw_df in feeds
        ]
        if faults is not None:
            incoming_dfs.append(faults.select("batch_id", F.lit(0).alias("records")))
        ledger_df = (
            self.ledger() if self._store.latest() else empty_table(self._spark, BATCHES)
        )
        processed_count = F.max(sum(map(F.col, FETCHED_COUNTS))).alias("finished")
        return (
            union_all(incoming_dfs)
            .groupBy("batch_id")
            .agg(F.sum("records").alias("offered"))
            .join(
                ledger_df.groupBy("batch_id").agg(processed_count), "batch_id", "left"
            )
            .where("finished IS NULL OR offered > finished")
            .orderBy("batch_id")
        )

    def _faults_of(
        self, ids: list[int], faults: DataFrame | None, resubmitted_ids: list[int]
    ):
        """Return the ``faults`` for ``ids`` plus one per resubmitted batch; None without either."""
        fault_dfs = (
            [] if faults is None else [faults.where(F.col("batch_id").isin(ids))]
        )
        if resubmitted_ids:
            log.warning("Refusing batches %s: %s", resubmitted_ids, GROWN)
            rows = [(batch_id, GROWN) for batch_id in resubmitted_ids]
            fault_dfs.append(
                self._spark.createDataFrame(rows, "batch_id BIGINT, reason STRING")
            )
        return union_all(fault_dfs) if fault_dfs else None

    def _parse(self, feeds: FeedSet) -> FeedSet:
        """Parse and materialize each feed once so that downstream steps read typed columns."""
        write_tasks = (
            partial(
                materialize,
                feed.parse(
                    repartition_for_parallelism(raw_df), keep=("seq", "batch_id")
                ),
            )
            for feed, raw_df in zip(FEEDS, feeds, strict=True)
        )
        return FeedSet(*run_concurrently(self._spark, *write_tasks))


def read_stored_tables(
    spark: SparkSession, folder: str | None, traced: Collection[str]
) -> dict[str, DataFrame]:
    """Return the five tables by name, empty if missing, with a null ``seq`` unless ``traced``."""
    tables = {
        table.name: read_or_empty(spark, folder, table.traced)
        for table in STORED_TABLES
    }
    return {
        name: df if name in traced else with_null_seq(df) for name, df in tables.items()
    }


def _filter_accepted_records(
    records: FeedSet, validation_df: DataFrame
) -> list[DataFrame]:
    """Drop rejected batches, using a scan filter if there are few and an anti join otherwise."""
    rejected_df = validation_df.where("NOT accepted").select("batch_id")
    rejected_ids = [row.batch_id for row in rejected_df.take(BATCHES_PER_COMMIT + 1)]
    if len(rejected_ids) <= BATCHES_PER_COMMIT:
        return [df.where(~F.col("batch_id").isin(rejected_ids)) for df in records]
    return [salted_join(df, rejected_df, "batch_id", "left_anti") for df in records]
