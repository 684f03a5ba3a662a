"""Fetch a DataFrame of URLs from within Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

TIMEOUT_SECONDS = 60.0
_CHUNK_BYTES = 1 << 20


class _Response(NamedTuple):
    status: int | None
    body: bytes | None
    error: str | None


def fetch(
    urls_df: DataFrame,
    open_url: Callable[..., Any] = urlopen,
    timeout: float = TIMEOUT_SECONDS,
    concurrency: int = 16,
) -> DataFrame:
    """Request each row's ``url`` once and add ``http_status``, ``body`` and ``error``.

    The status is null if no complete response arrives within ``timeout`` seconds. Each task
    runs up to ``concurrency`` requests at a time. Pass a ``urlopen``-compatible callable as
    ``open_url`` to set headers or a proxy. Every evaluation of the result repeats the
    requests, so write it to storage before using it.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, concurrency):
                batch_slice = batch.slice(start, concurrency)
                responses = _request_all(
                    batch_slice["url"].to_pylist(), open_url, timeout
                )
                statuses, bodies, errors = zip(*responses, strict=True)
                yield (
                    batch_slice.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    .append_column("body", pa.array(bodies, pa.binary()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    schema = (
        StructType(list(urls_df.schema))
        .add("http_status", IntegerType())
        .add("body", BinaryType())
        .add("error", StringType())
    )
    responses_df = urls_df.mapInArrow(fetch_batches, schema)
    return responses_df.withColumn("body", F.col("body").cast("string"))


def _request_all(
    urls: Sequence[str], open_url: Callable[..., Any], timeout: float
) -> list[_Response]:
    """Request URLs concurrently, returning a timeout response for any that miss the deadline."""
    pool = ThreadPoolExecutor(len(urls))
    futures = [pool.submit(_request, url, open_url, timeout) for url in urls]
    completed = wait(futures, timeout).done
    pool.shutdown(wait=False)
    timeout_response = _Response(
        None, None, f"no complete answer within {timeout:g} seconds"
    )
    return [
        future.result() if future in completed else timeout_response
        for future in futures
    ]


def _request(
    url: str | None, open_url: Callable[..., Any], timeout: float
) -> _Response:
    deadline = time.monotonic() + timeout
    try:
        with open_url(url or "", timeout=timeout) as response:
            chunks = []
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError("the body was still arriving at the deadline")
                chunks.append(chunk)
            # Non-HTTP schemes, such as file://, return no status code.
            return _Response(response.status or 200, b"".join(chunks), None)
    except HTTPError as error:
        with error:
            return _Response(error.code, None, str(error))
    except (OSError, HTTPException, ValueError) as error:
        return _Response(None, None, f"{type(error).__name__}: {error}")


def outcome(is_array: Column) -> Column:
    """Classify a response by its ``http_status`` and whether its body is a JSON array."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status >= HTTPStatus.BAD_REQUEST.value, "http_error")
        .when(is_array, "ok")
        .otherwise("bad_json")
    )


def successful_body() -> Column:
    """Return the response ``body``, or null if the status is missing or indicates an error."""
    return F.when(F.col("http_status") < HTTPStatus.BAD_REQUEST.value, F.col("body"))
