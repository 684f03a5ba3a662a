"""Test large-corpus shuffles: thousands of buckets and lookup tables too large to broadcast."""

import numpy as np
from pyspark.sql import functions as F

from downrange.llm.blocks import encode_buffered_blocks
from downrange.llm.frames import BROADCAST_BYTES_SETTING, join_lookup
from tests.support.compare import assert_same_rows


def test_records_are_packed_into_blocks_with_thousands_of_buckets():
    records = np.arange(600_000).reshape(20, -1)
    emitted = list(
        encode_buffered_blocks(
            ((batch % 3_000, batch) for batch in records), buckets=3_000
        )
    )
    assert sum(counts.sum() for _, counts, _ in emitted) == records.size
    assert sum(len(block) for *_, blocks in emitted for block in blocks) < records.size


def test_lookup_join_shuffles_only_matched_rows_and_salts_hot_keys(
    spark, as_if_huge, settings
):
    settings({BROADCAST_BYTES_SETTING: 0, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 300, 1, 10).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id AS _salt"
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (4, "four"), (999, "idle")], "id int, row string"
    )
    joined_df = join_lookup(df, lookup_df, {"id": F.col("key")})
    result = joined_df.withColumn("task", F.spark_partition_id()).collect()

    lookup = dict(lookup_df.collect())
    assert_same_rows(
        [r[:3] for r in result], [(*r, lookup.get(r.key)) for r in df.collect()]
    )
    hot_partitions, unmatched_partitions = (
        {r.task for r in result if r.row == value} for value in ("hot", None)
    )
    assert (
        len(hot_partitions) > 2
        and len(unmatched_partitions) == 10
        and hot_partitions.isdisjoint(unmatched_partitions)
    )
