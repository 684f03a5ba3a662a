"""Spark helpers for the operators: size-bounded text batches, model broadcasts and lookup joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from itertools import count
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.llm.arrays import run_start_mask, sizes_to_offsets
from downrange.operators.merge import split_by_keys
from downrange.operators.skew import salted_join

BROADCAST_BYTES_SETTING = "spark.downrange.broadcastBytes"
CHUNK_BYTES = 1 << 20
_DEFAULT_BROADCAST_BYTES = 32 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Columns = Sequence[Any]
Model = TypeVar("Model")


def add_columns(
    documents: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *extra_inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each chunk of texts, without a shuffle.

    Existing columns with the same names are replaced. Only the UDF inputs leave the JVM.
    """
    _limit_arrow_batch_size(documents.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*inputs):
        chunks = (
            compute(*(column[row_slice] for column in inputs))
            for row_slice in _chunk_slices(inputs[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    struct_col = unique_column_name(documents)
    result_df = documents.withColumn(
        struct_col, compute_udf(F.col("text").cast("string"), *extra_inputs)
    )
    return _flatten_struct(result_df, struct_col, spark_schema.names)


def map_chunks(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition, split into chunks of about ``chunk_bytes`` of text."""

    def iter_chunks(batches):
        return (
            batch[row_slice]
            for batch in batches
            for row_slice in _chunk_slices(batch["text"], chunk_bytes)
        )

    _limit_arrow_batch_size(df.sparkSession)
    typed_df = df.withColumn("text", F.col("text").cast("string"))
    return map_batches(typed_df, schema, lambda batches: compute(iter_chunks(batches)))


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``compute`` to each partition's batches. It must yield column arrays in schema order."""
    arrow_schema = _parse_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Apply ``compute`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _parse_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(compute(group), arrow_schema)]
        ),
        schema,
    )


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that tasks call to load it.

    Only field values are broadcast. Classes are serialized with the task, like all other code here.
    """
    model_cls, fields = type(model), vars(model)
    nested_loaders = {
        name: share(spark, value)
        for name, value in fields.items()
        if is_dataclass(value)
    }
    broadcast_fields = spark.sparkContext.broadcast(
        {name: fields[name] for name in fields.keys() - nested_loaders}
    )
    return lambda: model_cls(
        **broadcast_fields.value,
        **{name: load() for name, load in nested_loaders.items()},
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that the operators will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    fact_bytes: Column | int = 32,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, adding its non-key columns.

    ``on`` maps each lookup key column to an expression over ``df``; the join is null-safe.
    Unmatched rows get nulls, and existing columns with the same names are replaced. The lookup
    size is estimated at ``fact_bytes`` per row. If it fits the limit, it is broadcast to avoid
    shuffling ``df``. Otherwise only rows that may match are shuffled, with hot keys salted.
    ``lookup_df`` is read several times, so pass a materialized table.
    """
    struct_col = unique_column_name(df)
    value_cols = [column for column in lookup_df.columns if column not in on]
    struct_df = lookup_df.select(F.struct("*").alias(struct_col))
    lookup_bytes = lookup_df.agg(F.sum(F.lit(fact_bytes))).first()[0] or 0
    if lookup_bytes > broadcast_limit(df.sparkSession):
        return _flatten_struct(
            _join_large_lookup(df, lookup_df, on, struct_col), struct_col, value_cols
        )
    join_conditions = [
        expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in on.items()
    ]
    return _flatten_struct(
        df.join(F.broadcast(struct_df), join_conditions, "left"), struct_col, value_cols
    )


def unique_column_name(df: DataFrame, prefix: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}{suffix}") not in existing_names
    )


def total_text_bytes() -> Column:
    """Return an aggregate of the total ``text`` size in bytes, used to choose shuffle bucket counts."""
    return F.coalesce(F.sum(F.octet_length("text")), F.lit(0))


def _join_large_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], struct_col: str
) -> DataFrame:
    """Add lookup rows as ``struct_col`` via a salted join, using structs to avoid name collisions."""
    key_exprs = (
        expr.cast(lookup_df.schema[key].dataType).alias(key) for key, expr in on.items()
    )
    keyed_df = df.select(F.struct(*key_exprs).alias("key"), F.struct("*").alias("row"))
    keyed_lookup_df = lookup_df.select(
        F.struct(*on).alias("key"), F.struct("*").alias(struct_col)
    )
    candidate_df, unmatched_df = split_by_keys(
        keyed_df, key=keyed_lookup_df.select("key")
    )
    joined_df = salted_join(
        candidate_df,
        keyed_lookup_df,
        "key",
        "left",
        sized_by=keyed_df,
        salted_by=["key"],
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        "row.*", struct_col
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap batch size if unset. Spark's default is too large for text, given several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return slices of whole texts that start within the same ``chunk_bytes`` range of a batch."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(run_start_mask(starts // chunk_bytes)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _flatten_struct(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
