"""The landing zone: one JSON file per endpoint response, plus a manifest of all responses.

Executors write the files and read them back using the manifest, so the folder is never
listed. Orphaned files from failed task attempts are not in the manifest and are never read.
The manifest also records responses that produced no file, which exposes failed, empty or
missing bodies that a plain file scan would not detect.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.files import Files
from downrange.functions import compute_once
from downrange.functions.json_text import json_array_elements
from downrange.schemas import Table
from downrange.sizing import repartition_for_parallelism
from downrange.sources.endpoints import successful_body, outcome
from downrange.sources.tables import read_table, write_table

MANIFEST = Table(
    "manifest",
    {
        "response_id": "BIGINT",
        "run_id": "BIGINT",
        "feed": "STRING",
        "http_status": "INT",
        "body_bytes": "INT",
        "file": "STRING",
    },
)

_RESPONSE_COLUMNS = ["response_id", "run_id", "feed"]
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20


def write_landing_files(responses: DataFrame, folder: str) -> None:
    """Write each response body with an HTTP status below 400 to its own file, then the manifest."""
    uri = _bodies_uri(responses.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        attempt_id = uuid.uuid4().hex
        fs.create_dir(f"{root}/{attempt_id}")

        def write_body(name: pa.StringScalar, body: pa.BinaryScalar) -> str | None:
            if not body.is_valid:
                return None
            relative_path = f"{attempt_id}/{name}.json"
            with fs.open_output_stream(f"{root}/{relative_path}") as stream:
                stream.write(body.as_buffer())
            return relative_path

        for batch in batches:
            paths = pa.array(map(write_body, batch["name"], batch["body"]), pa.string())
            yield batch.drop_columns(["name", "body"]).append_column("file", paths)

    landing_df = repartition_for_parallelism(responses).select(
        *_RESPONSE_COLUMNS,
        "http_status",
        F.octet_length("body").alias("body_bytes"),
        F.concat_ws(".", F.url_encode("feed"), "run_id", "response_id").alias("name"),
        successful_body().cast("binary").alias("body"),
    )
    write_table(landing_df.mapInArrow(write_files, MANIFEST.ddl), folder, MANIFEST.name)


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in the manifest into a ``body`` column, null if the file is missing."""
    uri = _bodies_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def read_body(relative_path: pa.StringScalar) -> bytes | None:
            try:
                with fs.open_input_file(f"{root}/{relative_path}") as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        for batch in batches:
            max_body_bytes = max(batch["body_bytes"].to_pylist(), default=0)
            chunk_size = _BYTES_PER_BATCH // (max_body_bytes + 1) + 1
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield chunk.append_column(
                    "body", pa.array(map(read_body, chunk["file"]), pa.binary())
                )

    # The manifest is much smaller than the bodies, so size partitions by total body bytes.
    manifest = read_table(spark, folder, MANIFEST).where("file IS NOT NULL")
    total_bytes = manifest.agg(F.sum("body_bytes")).first()[0] or 0
    parallelism = min(
        total_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(parallelism, total_bytes // _MAX_BYTES_PER_TASK + 1)
    return (
        manifest.repartition(num_partitions, "response_id")
        .mapInArrow(read_files, MANIFEST.with_columns(body="BINARY").ddl)
        .select(*_RESPONSE_COLUMNS, F.col("body").cast("string"))
    )


def split_arrays(bodies: DataFrame) -> DataFrame:
    """Split each body into an ordered ``docs`` array, dropping any that is not a valid JSON array."""
    docs = json_array_elements(F.try_validate_utf8("body"))
    return bodies.select(*_RESPONSE_COLUMNS, compute_once(docs).alias("docs")).where(
        "docs IS NOT NULL"
    )


def find_unreadable_responses(folder: str, arrays: DataFrame) -> DataFrame:
    """Return the manifest's responses that are missing from ``arrays``, each with a ``reason``."""
    return (
        read_table(arrays.sparkSession, folder, MANIFEST)
        .join(arrays.select("response_id"), "response_id", "left_anti")
        .withColumn("reason", outcome(is_array=F.lit(False)))
    )


def _bodies_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI of the bodies folder in the format that PyArrow filesystems expect."""
    root = Files(spark).qualified(f"{folder}/bodies")
    return quote(root.replace("s3a://", "s3://", 1), safe="/:@")
