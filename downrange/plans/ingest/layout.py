"""Partition and cluster the tables so that lookups scan fewer files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import job
from downrange.operators.skew import row_salt
from downrange.schemas import LAUNCH_CORES, LAUNCH_DATES, LAUNCHES, PAYLOADS, ROCKETS
from downrange.sources.tables import read_or_empty, read_table, table_path
from downrange.workspace import new_scratch_path, run_concurrently

_CHILD_TABLES = (LAUNCH_CORES, PAYLOADS)
_TABLES_CLUSTERED_BY_LAUNCH = {table.name for table in (LAUNCH_DATES, *_CHILD_TABLES)}
_CORE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#core_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def write_clustered_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write new tables concurrently, each in its own layout, and return them as read back.

    ``launches`` is partitioned by year and sorted by time within each file. Its child tables
    are sorted by launch id within each file. Only ``launches`` requires a shuffle.
    """
    if LAUNCHES.name in tables:
        tables = {
            **tables,
            LAUNCHES.name: tables[LAUNCHES.name].hint("rebalance", "year"),
        }
    return _write_sorted(tables, folder)


@job
def write_clustered(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster launches by year and time and their child tables by launch id; return a summary.

    Partition pruning limits a single-year lookup to that year's folder. Files cover narrow
    ranges of time or launch ids, so other lookups skip most of them using Parquet statistics.
    Core ids get a Bloom filter wherever their cardinality is too high for dictionary encoding.
    The output contains all five tables, so any job can read it.
    """
    output = output or new_scratch_path(spark, "clustered")
    launches_df = read_table(spark, folder, LAUNCHES)
    rockets_df, dates_df = (
        read_or_empty(spark, folder, table) for table in (ROCKETS, LAUNCH_DATES)
    )
    tables = {
        ROCKETS.name: rockets_df,
        LAUNCHES.name: launches_df.repartitionByRange("year", "date_unix", "id"),
        LAUNCH_DATES.name: dates_df.repartitionByRange("launch_id"),
    }
    for table in _CHILD_TABLES:
        tables[table.name] = _range_partition_by_launch(
            read_table(spark, folder, table)
        )
    _write_sorted(tables, output)
    return _summarize_layout(spark, output)


def _summarize_layout(spark: SparkSession, folder: str) -> DataFrame:
    combined_df = read_table(spark, folder, LAUNCHES).select(
        F.lit(LAUNCHES.name).alias("table_name"),
        F.col("id").alias("launch_id"),
        "year",
        "date_unix",
    )
    for table in _CHILD_TABLES:
        child_df = read_table(spark, folder, table).select(
            F.lit(table.name).alias("table_name"), "launch_id"
        )
        combined_df = combined_df.unionByName(child_df, allowMissingColumns=True)
    return combined_df.groupBy("table_name", "year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("launch_id").alias("launch_ids"),
        F.min("date_unix").alias("first_unix"),
        F.max("date_unix").alias("last_unix"),
    )


def _range_partition_by_launch(child_df: DataFrame) -> DataFrame:
    # Salting lets the rows of a skewed launch id span several adjacent files.
    salted_df = child_df.withColumn("_salt", row_salt("id"))
    return salted_df.repartitionByRange("launch_id", "_salt").drop("_salt")


def _write_sorted(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        path = table_path(folder, name)
        reader = spark.read.schema(df.schema)
        if name == LAUNCHES.name:
            df.sortWithinPartitions("year", "date_unix").write.partitionBy(
                "year"
            ).parquet(path)
            if reader.parquet(path).isEmpty():
                # An empty partitioned write creates no data files, so add one to store the schema.
                df.limit(0).write.mode("append").parquet(path)
        elif name in _TABLES_CLUSTERED_BY_LAUNCH:
            df.sortWithinPartitions("launch_id").write.options(
                **_CORE_BLOOM_FILTER_OPTIONS
            ).parquet(path)
        else:
            df.write.parquet(path)
        return reader.parquet(path).select(*df.columns)

    write_tasks = (partial(write_table, name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
