"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.sizing import is_small, get_max_task_rows

MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 30_000
_SAMPLES_PER_TASK = 20

# Several salt buckets may hash to the same task, so each gets a fraction of the task row limit.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot keys, split into at most about ``MAX_SALT_BUCKETS`` buckets.

    ``pieces`` maps each ``_hot_key`` to its salt bucket count, ``_pieces``. ``most_pieces`` is
    the largest bucket count, and ``piece_rows`` is the approximate number of rows per bucket.
    """

    columns: Sequence[str]
    pieces: DataFrame
    piece_rows: int
    most_pieces: int

    def mark(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``_hot_key`` and ``_pieces``, both null for keys that are not hot."""
        return df.join(
            F.broadcast(self.pieces),
            _key_struct(self.columns) == F.col("_hot_key"),
            how,
        )

    def salt(self, children: DataFrame, hash_columns: Sequence[str] = ()) -> DataFrame:
        """Add ``_salt``: a bucket hashed from ``hash_columns`` (default all) for hot keys, else 0."""
        num_buckets = F.col("_pieces")
        row_hash = row_salt(*(hash_columns or children.columns))
        salt = F.when(num_buckets.isNull(), 0).otherwise(F.pmod(row_hash, num_buckets))
        return self.mark(children).withColumn("_salt", salt).drop("_hot_key", "_pieces")

    def replicate(self, parents: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``_salt`` value of its key."""
        salts = F.sequence(F.lit(0), F.zeroifnull(F.col("_pieces") - 1))
        return self.mark(parents).select(
            *parents.columns, F.explode(salts).alias("_salt")
        )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys | None:
    """Estimate from a sample which keys exceed the task row limit; return None if none do.

    The estimate affects only partitioning, never query results. Any key dropped by the
    ``MAX_HOT_KEYS`` cap accounts for less than 0.01% of the rows.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    max_task_rows = get_max_task_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    hot_key_table = (
        df.select(_key_struct(columns).alias("_hot_key"))
        .sample(fraction, seed=1)
        .groupBy("_hot_key")
        .agg((F.count("*") / fraction).alias("row_count"))
        .where(F.col("row_count") > max_task_rows)
        .orderBy(F.desc("row_count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    row_counts = hot_key_table["row_count"].to_pylist()
    if not row_counts:
        return None
    rows_per_bucket = math.ceil(
        max(max_task_rows / _SALT_BUCKETS_PER_TASK, sum(row_counts) / MAX_SALT_BUCKETS)
    )
    bucket_counts = spark.createDataFrame(hot_key_table).select(
        "_hot_key", F.ceil(F.col("row_count") / rows_per_bucket).alias("_pieces")
    )
    return HotKeys(
        columns,
        bucket_counts,
        rows_per_bucket,
        math.ceil(max(row_counts) / rows_per_bucket),
    )


def salted_join(
    children: DataFrame,
    parents: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    salted_by: Sequence[str] = (),
) -> DataFrame:
    """Join many child rows to few parent rows per key, salting hot keys to mitigate skew.

    For hot keys, child rows are salted and parent rows are replicated once per salt value; other
    keys join as usual. ``how`` must be inner, left, left_semi or left_anti. Hot key detection
    needs an extra scan of the join key, so if ``children`` is expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as ``sized_by``. The salt hashes all
    columns unless ``salted_by`` specifies a subset, which lets Spark prune the others.
    """
    sizing_df = children if sized_by is None else sized_by
    hot_keys = None if is_small(parents) else find_hot_keys(sizing_df, [join_key])
    if hot_keys is None:
        return children.join(parents, join_key, how)
    salted = hot_keys.salt(children, salted_by)
    return salted.join(hot_keys.replicate(parents), [join_key, "_salt"], how).drop(
        "_salt"
    )


def row_salt(*columns: str) -> Column:
    """Return an evenly distributed row hash that is stable across task retries.

    Unlike a random number, it does not depend on row order within a partition. Including
    the partition id separates identical rows that come from different partitions.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)


def _key_struct(columns: Sequence[str]) -> Column:
    """Pack key columns into a struct. Struct equality is null-safe, so null can be a hot key."""
    return F.struct(*columns) if columns else F.lit(True)
