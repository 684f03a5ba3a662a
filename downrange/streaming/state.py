"""Per-key state management backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each Python call takes milliseconds, so keys are hashed into buckets that share one call and one
# state store entry. The bucket count must not change across restarts.
KEY_BUCKETS = 16_384

_STORE = "spark.sql.streaming.stateStore"
_SETTINGS = {
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # If enabled, finished partitions keep their write buffers and starve running ones of memory.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting state rows for progress metrics would cost a read before every write.
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each operator preallocates megabytes of disk, even when empty.
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    # This check guards against a watermark dropping rows between stateful operators; none is set.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_stream_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that keeps streaming state in RocksDB instead of on the heap."""
    session = spark.newSession()
    conf_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (conf_overrides | _SETTINGS).items():
        session.conf.set(key, value)
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local"):
        # Each partition has its own RocksDB instance, and streams cannot coalesce small partitions.
        cores = sc.defaultParallelism
        session.conf.set(
            partitions_key, min(int(spark.conf.get(partitions_key)), cores)
        )
    return session


def latest_row_changelog(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return a changelog stream of the row with the highest ``order_by`` for each string ``key``.

    A new latest row is emitted with ``sign`` 1, and the row it replaces is retracted with -1.
    Built-in aggregations do not expose the replaced row, hence the custom state. A micro-batch
    calls Python once per key bucket in its input and rewrites only the buckets that change.
    """
    serialized = df.select(key, order_by, F.to_json(F.struct("*"))).toDF(
        "key", "order", "row"
    )
    changes = (
        serialized.mapInPandas(_keep_latest_per_chunk, serialized.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _replace_if_newer,
            outputStructType="new STRING, old STRING",
            stateStructType="keys ARRAY<STRING>, orders ARRAY<BIGINT>, rows ARRAY<STRING>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return (
        changes.select(
            F.stack(F.lit(2), "new", F.lit(1), "old", F.lit(-1)).alias("row", "sign")
        )
        .where("row IS NOT NULL")
        .select(F.inline(F.array(F.from_json("row", df.schema))), "sign")
    )


def _keep_latest_per_chunk(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk by key to reduce shuffle skew; custom state has no map-side combine."""
    for chunk in chunks:
        yield chunk.sort_values("order").drop_duplicates("key", keep="last")


def _replace_if_newer(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    keys, versions, rows = state.getOption or ((), (), ())
    versions_by_key = dict(zip(keys, versions))
    rows_by_key = dict(zip(keys, rows))
    updates = {}
    for chunk in chunks:
        for key, version, row in zip(
            *(chunk[name].tolist() for name in ("key", "order", "row"))
        ):
            if key not in versions_by_key or version > versions_by_key[key]:
                updates[key] = max(updates.get(key, ()), (version, row))
    if updates:
        changes = [(row, rows_by_key.get(key)) for key, (_, row) in updates.items()]
        for key, (version, row) in updates.items():
            versions_by_key[key], rows_by_key[key] = version, row
        state.update(
            (
                list(rows_by_key),
                list(versions_by_key.values()),
                list(rows_by_key.values()),
            )
        )
        yield pd.DataFrame(changes, columns=["new", "old"])
