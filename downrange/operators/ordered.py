"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes each group in a single task. Here the rows of a hot key are
range-partitioned into slices along the sort order. Each slice is windowed independently,
and the result is combined with one summary value from each of the other slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, compute_once, to_column
from downrange.operators.skew import HotKeys, find_hot_keys
from downrange.workspace import materialize

_SAMPLES_PER_SLICE = 10
_SLICE_KEYS = ["_hot_key", "_slice"]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowFunction(ABC):
    """A window function that can be computed per slice and merged across the group."""

    def __init__(self, value: ColumnOrName):
        self.value = to_column(value)

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result within one slice."""

    @abstractmethod
    def summary(self, sort_key: Column, descending: bool) -> Column:
        """Aggregate a slice into the summary value that other slices need."""

    @abstractmethod
    def carried(self, summary_column: str, window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of its group."""

    @abstractmethod
    def combine(self, partial_result: Column, carry_column: str) -> Column:
        """Merge the partial result with the carry-over, which is null for unsliced groups."""


class PreviousValue(WindowFunction):
    """The last non-null value among the preceding rows.

    Wrap the value in a struct to get the previous row's value even if it is null, like ``lag``.
    """

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        )

    def summary(self, sort_key: Column, descending: bool) -> Column:
        last_by = F.min_by if descending else F.max_by
        return last_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, summary_column: str, window: WindowSpec) -> Column:
        return PreviousValue(summary_column).within(window)

    def combine(self, partial_result: Column, carry_column: str) -> Column:
        return F.coalesce(partial_result, carry_column)


class RunningSum(WindowFunction):
    """The inclusive cumulative sum of a non-null value. Summing 1 gives the row number."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_RUNNING_FRAME))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carried(self, summary_column: str, window: WindowSpec) -> Column:
        return F.sum(summary_column).over(window.rowsBetween(*_PRECEDING_FRAME))

    def combine(self, partial_result: Column, carry_column: str) -> Column:
        return partial_result + F.zeroifnull(carry_column)


class GroupSum(WindowFunction):
    """The sum of a non-null value over the row's whole group."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_UNBOUNDED_FRAME))

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carried(self, summary_column: str, window: WindowSpec) -> Column:
        return GroupSum(summary_column).within(window)

    def combine(self, partial_result: Column, carry_column: str) -> Column:
        return F.coalesce(carry_column, partial_result)


def add_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated over ``partition_by`` and ``order_by``.

    ``order_by`` must be unique within a group; null is its lowest value. ``partition_by`` may
    be empty. Large inputs are scanned several times, so pass expensive ones through
    :func:`downrange.workspace.materialize_if_needed` first.
    """
    hot_keys = find_hot_keys(df, partition_by)
    if hot_keys is None:
        window = _build_window(partition_by, order_by, descending)
        return df.withColumns(
            {name: fn.within(window) for name, fn in functions.items()}
        )

    sort_key = F.struct(*order_by)
    sliced_df = assign_slices(df, hot_keys, sort_key)
    summaries_df = (
        sliced_df.where("_hot_key IS NOT NULL")
        .groupBy(*_SLICE_KEYS)
        .agg(
            *(
                fn.summary(sort_key, descending).alias(name)
                for name, fn in functions.items()
            )
        )
    )
    summary_window = _build_window(["_hot_key"], ["_slice"], descending)
    carry_exprs = [
        fn.carried(name, summary_window).alias(f"_carried_{name}")
        for name, fn in functions.items()
    ]
    joined_df = sliced_df.join(
        F.broadcast(summaries_df.select(*_SLICE_KEYS, *carry_exprs)),
        _SLICE_KEYS,
        "left",
    )

    window = _build_window([*partition_by, "_slice"], order_by, descending)
    result_exprs = [
        fn.combine(fn.within(window), f"_carried_{name}").alias(name)
        for name, fn in functions.items()
    ]
    return joined_df.select(*df.columns, *result_exprs)


def assign_slices(df: DataFrame, hot_keys: HotKeys, sort_key: Column) -> DataFrame:
    """Add ``_hot_key`` and a ``_slice`` index that is non-decreasing in each group's sort order."""
    if hot_keys.columns:
        marked_df = hot_keys.mark(df)
        sliced_df = marked_df.join(
            F.broadcast(_cuts(marked_df, hot_keys, sort_key)), "_hot_key", "left"
        )
    else:
        marked_df = df.withColumn("_hot_key", F.lit(True))
        sliced_df = marked_df.withColumn(
            "_cuts", _cuts(marked_df, hot_keys, sort_key).select("_cuts").scalar()
        )

    # A binary search, one projection per step, counts the slice boundaries at or before each row.
    slice_index = F.col("_slice")
    sliced_df = sliced_df.withColumn("_slice", F.lit(0))
    for power in reversed(range((2 * hot_keys.most_pieces).bit_length())):
        candidate = slice_index + 2**power
        can_advance = F.get("_cuts", candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(can_advance, candidate).otherwise(slice_index)
        )
    # If inlined into later expressions, the search expression would triple in size with each step.
    return sliced_df.select(
        *df.columns, "_hot_key", compute_once(slice_index).alias("_slice")
    )


def _cuts(marked_df: DataFrame, hot_keys: HotKeys, sort_key: Column) -> DataFrame:
    """Compute the sorted slice boundaries for each hot key.

    Rows are sampled by hash, so that task retries are deterministic, and every tenth sample in
    sort order starts a new slice. The number of slices is bounded regardless of input size,
    which also bounds the sample, the boundaries and the slice summaries.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, hot_keys.piece_rows)
    sample = F.sort_array(F.collect_set(sort_key))
    return materialize(
        marked_df.where("_hot_key IS NOT NULL")
        .where(
            F.pmod(F.xxhash64(sort_key), F.lit(hot_keys.piece_rows)) < samples_per_slice
        )
        .groupBy("_hot_key")
        .agg(
            F.filter(
                sample, lambda _, index: (index + 1) % samples_per_slice == 0
            ).alias("_cuts")
        )
    )


def _build_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc_nulls_last if descending else F.asc_nulls_first
    return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
