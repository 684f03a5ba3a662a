"""A streaming sink that upserts into keyed Parquet tables with exactly-once semantics.

Each micro-batch writes only its changed rows and commits them atomically across all of its
tables, along with its batch id. Readers merge these changes with the earlier layers.
Streaming queries never use these tables for lookups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from downrange.operators.merge import latest_per_key
from downrange.schemas import Table
from downrange.sources.layers import layer_table, read_live_table
from downrange.sources.store import Store, next_commit_number
from downrange.sources.tables import empty_table, table_path
from downrange.workspace import temporary_steps

# Tiered compaction merges this many layers when each covers the same number of micro-batches.
# Readers then open few layers, and each row is rewritten only once per tier.
MAX_LAYERS = 32


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available data and stop, or run indefinitely at an ``interval``.

    A backlog is processed ``files_per_batch`` files at a time to limit the work lost on a stop.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


CATCH_UP = Pace()


@dataclass(frozen=True)
class LiveTable:
    """A streaming output table whose rows are upserted by ``key``."""

    table: Table
    key: tuple[str, ...]


class Revision:
    """The changes that one micro-batch makes to the live tables."""

    def __init__(self, spark: SparkSession, store: Store):
        self._spark = spark
        self._store = store
        self._base = store.latest()
        self._tables: dict[str, dict] = (
            dict(self._base.facts["live"]) if self._base else {}
        )

    @property
    def last_micro_batch(self) -> int | None:
        """The id of the last committed micro-batch, or None for a new output folder."""
        return self._base.facts["micro_batch"] if self._base else None

    def put(self, live: LiveTable, df: DataFrame, micro_batches: int = 1) -> None:
        """Stage upserts, given one row per changed key. Call at most once per table per update."""
        commit_col = (
            F.lit(next_commit_number(self._base)).cast("bigint").alias("_commit")
        )
        new_layer = self._write(
            live, df.select(*live.table.columns, commit_col), micro_batches
        )
        layers = [*self._tables.get(live.table.name, {}).get("layers", []), new_layer]
        while (
            len(layers) >= MAX_LAYERS
            and layers[-MAX_LAYERS]["batches"] == layers[-1]["batches"]
        ):
            layers[-MAX_LAYERS:] = [self._merge(live, layers[-MAX_LAYERS:])]
        self._tables[live.table.name] = {"key": live.key, "layers": layers}

    def publish(self, micro_batch: int) -> None:
        """Commit all staged changes atomically."""
        self._store.publish(self._base, micro_batch=micro_batch, live=self._tables)

    def _merge(self, live: LiveTable, layers: list[dict]) -> dict:
        reader = self._spark.read.schema(layer_table(live.table).ddl)
        df = reader.parquet(*(self._store.path(layer["path"]) for layer in layers))
        total_batches = sum(layer["batches"] for layer in layers)
        return self._write(live, latest_per_key(df, live.key, "_commit"), total_batches)

    def _write(self, live: LiveTable, df: DataFrame, micro_batches: int) -> dict:
        path = table_path(self._store.new_version(), live.table.name)
        df.write.parquet(self._store.path(path))
        return {"path": path, "batches": micro_batches}


class LiveFolder:
    """The output folder of a streaming job, containing its checkpoint and live tables."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._store = Store(spark, root)

    def read(self, live: LiveTable) -> DataFrame:
        """Read a table as of the last committed micro-batch. Safe while the job is running."""
        df = read_live_table(self._spark, self._store.path(""), live.table)
        return empty_table(self._spark, live.table) if df is None else df

    def seed(self, live: LiveTable, df: DataFrame) -> str:
        """Write a table's initial rows if the store has no commits; return its base layer's path."""
        update = Revision(self._spark, self._store)
        if update.last_micro_batch is None:
            update.put(live, df, micro_batches=0)
            update.publish(micro_batch=-1)
        base_layer = self._store.latest().facts["live"][live.table.name]["layers"][0]
        return self._store.path(base_layer["path"])

    def follow(
        self,
        stream: DataFrame,
        batch_handler: Callable[[Revision, DataFrame], object],
        trigger_config: Pace = CATCH_UP,
        output_mode: str = "update",
    ) -> None:
        """Run the stream, calling ``batch_handler`` on each micro-batch and committing its changes."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            update = Revision(batch_df.sparkSession, self._store)
            if update.last_micro_batch is None or batch_id > update.last_micro_batch:
                with temporary_steps(batch_df.sparkSession):
                    batch_handler(update, batch_df)
                update.publish(batch_id)
            elif batch_id == update.last_micro_batch:
                # Already committed before a restart. Stateful operators must still process every row.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint is behind the tables in {self._store.path('')}"
                )

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        run(writer, self._store.path("checkpoint"), trigger_config)

    def mirror(
        self, aggregate: DataFrame, live: LiveTable, trigger_config: Pace = CATCH_UP
    ) -> DataFrame:
        """Upsert a streaming aggregate grouped by the table's key, and return the table."""
        self.follow(
            aggregate, lambda update, changes: update.put(live, changes), trigger_config
        )
        return self.read(live)


def run(writer: DataStreamWriter, checkpoint_path: str, trigger_config: Pace) -> None:
    """Start a streaming query and wait for it to terminate."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
