"""Sum the weights of each text's keys using a lookup table of any size.

A bounded number of the most frequent keys are broadcast and looked up map-side. Only the
remaining keys go through a join. The broadcast cutoff does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import RaggedArray, find_sorted_indices, segment_sums
from downrange.llm.frames import (
    add_columns,
    join_lookup,
    broadcast_limit,
    unique_column_name,
)
from downrange.operators.skew import salted_join
from downrange.workspace import materialize

_ENTRY_BYTES = 16
_PARTIAL_TOTALS_SCHEMA = (
    "struct<keys: long, found: long, total: double, others: array<long>>"
)


class Lookup(NamedTuple):
    """A 64-bit key extractor and a materialized table of ``key``, ``count`` and ``weight``.

    At most ``broadcast_keys`` keys are broadcast, subject to the session's broadcast limit.
    """

    keys_of: Callable[[pa.Array], RaggedArray]
    table: DataFrame
    broadcast_keys: int = 2_000_000


def add_totals(
    documents: DataFrame, lookups: Mapping[str, Lookup], keep_text: bool = True
) -> DataFrame:
    """Add a struct per lookup: the number of ``keys``, the number ``found`` and their ``total`` weight.

    All lookups share one pass over the texts. The intermediate rows are materialized once, which
    is much cheaper with ``keep_text=False``.
    """
    row_id_col = unique_column_name(documents, "_row")
    aggregators = [_make_broadcast_aggregator(lookup) for lookup in lookups.values()]
    schema = ", ".join(f"{name} {_PARTIAL_TOTALS_SCHEMA}" for name in lookups)
    aggregated = add_columns(
        documents, schema, lambda texts: [aggregate(texts) for aggregate in aggregators]
    )
    with_row_ids = aggregated.withColumn(row_id_col, F.monotonically_increasing_id())
    result = partial_totals = materialize(
        with_row_ids if keep_text else with_row_ids.drop("text")
    )

    remainder_col = unique_column_name(partial_totals, "_rest")
    sums = F.struct(F.count("*").alias("found"), F.sum("weight").alias("total")).alias(
        remainder_col
    )
    for name, lookup in lookups.items():
        remaining_keys = partial_totals.select(
            row_id_col, F.explode(F.col(name)["others"]).alias("key")
        )
        joined = salted_join(
            remaining_keys, lookup.table.select("key", "weight"), "key"
        )
        merged_fields = (
            (F.col(name)[field] + F.zeroifnull(F.col(remainder_col)[field])).alias(
                field
            )
            for field in ("found", "total")
        )
        result = join_lookup(
            result,
            materialize(joined.groupBy(row_id_col).agg(sums)),
            {row_id_col: F.col(row_id_col)},
        )
        result = result.withColumn(
            name, F.struct(F.col(name)["keys"].alias("keys"), *merged_fields)
        )
    return result.drop(row_id_col, remainder_col)


def _make_broadcast_aggregator(lookup: Lookup) -> Callable[[pa.Array], pa.StructArray]:
    """Build a function that sums each text's broadcast weights and lists unmatched keys in ``others``."""
    spark = lookup.table.sparkSession
    extract_keys = lookup.keys_of
    max_keys = min(lookup.broadcast_keys, broadcast_limit(spark) // _ENTRY_BYTES)
    frequent_keys = (
        _most_frequent_keys(lookup.table, max_keys)
        .select("key", "weight")
        .toArrow()
        .sort_by("key")
    )
    broadcast_table = spark.sparkContext.broadcast(
        (
            frequent_keys["key"].to_numpy(),
            np.append(frequent_keys["weight"].to_numpy(), 0),
        )
    )

    def aggregate(texts):
        sorted_keys, weights = broadcast_table.value
        keys = extract_keys(texts)
        signed_keys = RaggedArray(keys.values.view(np.int64), keys.offsets)
        indices = _find_indices_deduplicated(sorted_keys, signed_keys.values)
        unmatched_keys = signed_keys.where(indices < 0)
        fields = (
            keys.sizes,
            keys.sizes - unmatched_keys.sizes,
            segment_sums(weights[indices], keys.offsets),
            pa.ListArray.from_arrays(unmatched_keys.offsets, unmatched_keys.values),
        )
        return pa.StructArray.from_arrays(fields, ["keys", "found", "total", "others"])

    return aggregate


def _find_indices_deduplicated(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Like ``find_sorted_indices``, but search each key once and in order, which suits large tables."""
    encoded = pa.array(query_keys).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    indices = np.empty(len(distinct), np.int64)
    indices[order] = find_sorted_indices(sorted_keys, distinct[order])
    return indices[encoded.indices.to_numpy()]


def _most_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Filter by the smallest power-of-two count threshold that leaves at most ``max_keys`` keys."""
    magnitude = F.floor(F.log2("count")).alias("magnitude")
    histogram = dict(counts.groupBy(magnitude).count().collect())
    keys_at_or_above = np.cumsum(
        [histogram.get(exponent, 0) for exponent in range(64)][::-1]
    )[::-1]
    return counts.where(magnitude >= int(np.sum(keys_at_or_above > max_keys)))
