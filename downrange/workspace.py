"""Shared scratch storage for intermediate tables and default job outputs.

Lineage is truncated by writing Parquet to storage that every executor can reach, so
intermediate results survive executor loss. A materialized table also gives the optimizer
accurate size statistics, which lets Spark choose broadcast joins automatically.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from downrange.files import Files
from downrange.sizing import is_small

_intermediate_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="downrange-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, which :func:`temporary_steps` may delete."""
    return f"{_intermediate_folder.get() or get_checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate lineage."""
    return _write_intermediate(rows, new_intermediate_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_intermediate_path(spark)
    with temporary_steps(spark):
        return _write_intermediate(build(), path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit. Write persistent results elsewhere."""
    with Files(spark).temporary_folder(get_checkpoint_dir(spark)) as folder:
        token = _intermediate_folder.set(folder)
        try:
            yield
        finally:
            _intermediate_folder.reset(token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _write_intermediate(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
