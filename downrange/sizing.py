"""Partitioning heuristics based on input file size. They affect performance, never results."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from downrange.files import Files, input_files_within_limit

TASK_ROWS_SETTING = "spark.downrange.taskRows"
_DEFAULT_TASK_ROWS = 100_000
_STORED_BYTES_PER_ROW = 40
_MAX_INSPECTED_FILES = 64
_MIN_BYTES_PER_TASK = 400_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough for a single task.

    Checks both file size and row count, because millions of repeated rows can compress
    to a very small file.
    """
    files = Files(df.sparkSession)
    max_rows = get_max_task_rows(df.sparkSession)
    uris = input_files_within_limit(df, _MAX_INSPECTED_FILES)
    row_counts = (files.footer(uri).rows for uri in uris if uri.endswith(".parquet"))
    return (
        bool(uris)
        and _is_total_within_limit(
            map(files.size, uris), max_rows * _STORED_BYTES_PER_ROW
        )
        and _is_total_within_limit(row_counts, max_rows)
    )


def repartition_for_parallelism(
    df: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition to use idle cores before expensive per-row work, such as JSON parsing.

    Parquet splits only at row group boundaries, so a table with one row group would use
    a single core. Inputs with enough row groups or files are returned unchanged. For a
    streaming DataFrame, pass a batch read of its source table as ``sized_by``.
    """
    files = Files(df.sparkSession)
    uris = input_files_within_limit(
        df if sized_by is None else sized_by, _MAX_INSPECTED_FILES
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, sum(map(files.size, uris)) // _MIN_BYTES_PER_TASK)
    if num_partitions <= 2 * len(uris) or not all(
        uri.endswith(".parquet") for uri in uris
    ):
        return df
    num_row_groups = sum(files.footer(uri).row_groups for uri in uris)
    return df.repartition(num_partitions) if num_partitions > 2 * num_row_groups else df


def _is_total_within_limit(values: Iterable[int], limit: int) -> bool:
    return all(total <= limit for total in accumulate(values))
