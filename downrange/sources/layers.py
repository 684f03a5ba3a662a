"""Merge-on-read for streaming output tables, where each micro-batch adds a layer of changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.merge import latest_per_key
from downrange.schemas import Table
from downrange.sources.store import Commit, Store


def layer_table(table: Table) -> Table:
    """Return the layer schema: the table's columns plus the commit number that wrote each row."""
    return table.with_columns(_commit="BIGINT")


def key_index_table(table: Table, column: str) -> Table:
    """Define the index table that maps each value of a secondary unique key to its highest ``seq``."""
    return Table(
        f"{table.name}_by_{column}", {column: table.columns[column], "seq": "BIGINT"}
    )


def read_live_table(spark: SparkSession, root: str, table: Table) -> DataFrame | None:
    """Read a live table as of the last committed micro-batch, or return None if never written.

    A row is excluded once a later record has used any of its unique key values.
    """
    store = Store(spark, root)
    commit = store.latest()
    df = _read_latest_rows(
        spark, store, commit, table.traced if table.unique[1:] else table
    )
    if df is None:
        return None
    for column in table.unique[1:]:
        key_index = _read_latest_rows(
            spark, store, commit, key_index_table(table, column)
        )
        if key_index is not None:
            is_superseded = (F.col(column) == F.col("claimed")) & ~F.equal_null(
                "seq", "claimed_by"
            )
            df = df.join(
                key_index.toDF("claimed", "claimed_by"), is_superseded, "left_anti"
            )
    return df.select(*table.columns)


def _read_latest_rows(
    spark: SparkSession, store: Store, commit: Commit | None, table: Table
) -> DataFrame | None:
    metadata = commit and commit.facts.get("live", {}).get(table.name)
    if not metadata:
        return None
    key_columns = metadata["key"]
    reader = spark.read.schema(layer_table(table).ddl)
    base_path, *delta_paths = (
        store.path(layer["path"]) for layer in metadata["layers"]
    )
    df = reader.parquet(base_path)
    if delta_paths:
        # The base layer is the largest. The anti join avoids shuffling it while changes are few.
        changes = reader.parquet(*delta_paths)
        changed_keys = changes.select(F.struct(*key_columns).alias("changed"))
        unchanged = df.join(
            changed_keys, F.struct(*key_columns) == F.col("changed"), "left_anti"
        )
        df = unchanged.unionByName(latest_per_key(changes, key_columns, "_commit"))
    return df.drop("_commit")
