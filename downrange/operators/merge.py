"""Set-based last-write-wins upserts and their cascades to child tables.

Each record has a unique ``seq``. The latest records are identified by aggregating only
the keys and ``seq``, then joined back on ``seq``, so a frequently updated key never
produces a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName
from downrange.operators import union_all
from downrange.operators.skew import salted_join

# A Bloom filter has at most this many 64-bit words, enough for about ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def deduplicate_by_any_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName = "seq"
) -> DataFrame:
    """Drop records that a later record matches on any of the keys. Null keys never match.

    A record supersedes earlier ones even if it is itself superseded: of (a, X), (b, X) and
    (b, Y) only the last is kept. ``order_by`` gives the chronological order and must be unique.
    """

    def get_latest_seqs(key: str) -> DataFrame:
        null_discriminator = F.when(F.col(key).isNull(), F.col("seq"))
        latest_df = df.groupBy(key, null_discriminator).agg(
            F.max_by("seq", order_by).alias("seq")
        )
        return latest_df.select("seq")

    latest_seqs_df = reduce(
        lambda left, right: left.join(right, "seq"), map(get_latest_seqs, keys)
    )
    return df.join(latest_seqs_df, "seq", "left_semi")


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, treating null as a key value."""
    return (
        df.groupBy(*key_columns)
        .agg(F.max_by(F.struct("*"), order_by).alias("row"))
        .select("row.*")
    )


def find_keys_to_delete(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct values of the first (primary) key to delete from the target.

    These are the primary keys of the updates and of target rows that an update matches on
    an alternate key. With several keys, the primary key must not be null in the target.
    """
    primary_key, *alternate_keys = keys
    alternate_matches = [
        target_df.select(primary_key, key)
        .dropna(subset=key)
        .join(updates_df.select(key).distinct(), key, "left_semi")
        for key in alternate_keys
    ]
    return union_all(
        df.select(primary_key) for df in [updates_df, *alternate_matches]
    ).distinct()


def find_first_matches(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the keys of target rows matched by an update, and when each is first matched.

    ``claimed`` is the minimum ``order_by`` of updates matching on any key, and ``<key>_claimed``
    the minimum of those matching on that key. Target keys must be unique and non-null.
    """
    matches_df = target_df.select(*keys)
    for key in keys:
        first_updates_df = updates_df.groupBy(key).agg(
            F.min(order_by).alias(f"{key}_claimed")
        )
        matches_df = matches_df.join(first_updates_df, key, "left")
    earliest_match = F.array_min(F.array(*(f"{key}_claimed" for key in keys)))
    return matches_df.withColumn("claimed", earliest_match).dropna(subset="claimed")


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName = "seq",
) -> DataFrame:
    """Upsert into the target. Each update fully replaces all rows that match it on any key."""
    unchanged_df = delete_matching(
        target_df, find_keys_to_delete(target_df, updates_df, keys), keys[0]
    )
    return unchanged_df.unionByName(
        deduplicate_by_any_key(updates_df, keys, order_by).select(*target_df.columns)
    )


def split_by_keys(df: DataFrame, **keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the given keys and rows that cannot.

    Each keyword maps a column name to a single-column DataFrame of values. These are broadcast
    as bounded-size Bloom filters, to avoid shuffling wide rows that match no key.
    """
    joined_df, may_match = df, F.lit(False)
    for column, values_df in keys.items():
        word_index, mask = _bloom_filter_bits(column)
        bloom_df = values_df.toDF(column).groupBy(word_index).agg(F.bit_or(mask))
        bloom_df = bloom_df.toDF(f"_{column}_word", f"_{column}_bits")
        joined_df = joined_df.join(
            F.broadcast(bloom_df), word_index == F.col(f"_{column}_word"), "left"
        )
        may_match |= F.col(f"_{column}_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).select(*df.columns), joined_df.where(
        ~may_match
    ).select(*df.columns)


def _bloom_filter_bits(column: str) -> tuple[Column, Column]:
    """Return a value's Bloom filter word index and the mask of its three bits in that word."""
    bits = (F.expr(f"shiftleft(1L, hash({probe}, `{column}`))") for probe in range(3))
    return F.pmod(F.xxhash64(column), F.lit(_BLOOM_FILTER_WORDS)), reduce(
        Column.bitwiseOR, bits
    )


def delete_matching(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is in ``keys_df``, a single column of distinct values."""
    return salted_join(df, keys_df.toDF(column), column, "left_anti").select(
        *df.columns
    )


def nullify_matching_keys(
    df: DataFrame, keys_df: DataFrame, column: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Set ``column`` to null where it is in ``keys_df``, a single column of distinct values."""
    tombstones_df = keys_df.toDF(column).withColumn("_gone", F.lit(True))
    return (
        salted_join(df, tombstones_df, column, "left", sized_by=sized_by)
        .withColumn(column, F.when(F.col("_gone").isNull(), F.col(column)))
        .select(*df.columns)
    )
