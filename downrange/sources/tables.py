"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.files import Files
from downrange.schemas import RAW_TABLES, Table
from downrange.sources.layers import read_live_table
from downrange.workspace import run_concurrently


class MissingTableError(FileNotFoundError):
    """Raised when a job tries to read a table that does not exist."""


class WithFeeds(str):
    """A table folder path with a separate location for raw feeds. Valid as any job's ``folder``."""

    feeds: str

    def __new__(cls, tables: str, feeds: str) -> WithFeeds:
        folder = super().__new__(cls, tables)
        folder.feeds = str(feeds)
        return folder


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder of files."""
    return f"{_resolve_table_folder(folder, name)}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null.

    The folder may contain the table itself, a link to it, or the output of a streaming job.
    """
    df = _find_table(spark, folder, table)
    if df is None:
        raise MissingTableError(
            f"There is no table '{table.name}' at {table_path(folder, table.name)}. "
            "Check the folder, or run a load first."
        )
    return df


def with_null_seq(existing_df: DataFrame) -> DataFrame:
    """Set ``seq`` to null on existing rows for a new load, regardless of which load wrote them."""
    return existing_df.withColumn("seq", F.lit(None).cast("bigint"))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    # Unlike a DataFrame created from an empty list, this lets the optimizer eliminate joins.
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(f"ARRAY<STRUCT<{table.ddl}>>")))
        .limit(0)
    )


def read_or_empty(spark: SparkSession, folder: str | None, table: Table) -> DataFrame:
    """Read a table if it exists, otherwise return an empty DataFrame with its declared schema."""
    df = None if folder is None else _find_table(spark, folder, table)
    return empty_table(spark, table) if df is None else df


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts only folders and globs; a glob also matches a single-file table.
    escaped_folder = re.sub(
        r"([\[\]{}*?\\])", r"\\\1", _resolve_table_folder(folder, table.name)
    )
    return reader.parquet(table_path(escaped_folder, f"{{{table.name}}}"))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    path = table_path(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several new tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def link_table(
    spark: SparkSession, sibling_folder: str, folder: str, name: str
) -> None:
    """Create a link in ``folder`` to a table in a sibling folder, without copying data."""
    files = Files(spark)
    target_folder = _resolve_link(files, sibling_folder, name) or sibling_folder
    files.create_text(f"{folder}/{name}.link", basename(target_folder))


def _find_table(spark: SparkSession, folder: str, table: Table) -> DataFrame | None:
    files = Files(spark)
    folder = _resolve_table_folder(folder, table.name)
    if files.exists(path := table_path(folder, table.name)):
        df = spark.read.schema(table.ddl).parquet(path)
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == list(table.columns) else df.select(*table.columns)
    if target_folder := _resolve_link(files, folder, table.name):
        return _find_table(spark, target_folder, table)
    return read_live_table(spark, folder, table)


def _resolve_link(files: Files, folder: str, name: str) -> str | None:
    link_path = f"{folder}/{name}.link"
    return (
        f"{dirname(folder)}/{files.read_text(link_path)}"
        if files.exists(link_path)
        else None
    )


def _resolve_table_folder(folder: str, name: str) -> str:
    is_raw = any(table.name == name for table in RAW_TABLES)
    return str(
        folder.feeds if is_raw and isinstance(folder, WithFeeds) else folder
    ).rstrip("/")
