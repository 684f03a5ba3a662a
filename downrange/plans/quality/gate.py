"""Data quality checks that a load must pass before it is published."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators import union_all
from downrange.schemas import STORED_TABLES, Table
from downrange.sources.feeds import FEEDS, Feed, FeedSet
from downrange.workspace import materialize


class IntegrityError(ValueError):
    """Raised when written tables violate a declared constraint and must not be published."""


def validate_record_batches(
    records: FeedSet, errors_df: DataFrame | None = None
) -> DataFrame:
    """Return record counts, rejection ``reasons`` and an ``accepted`` flag for each batch.

    A single record missing a required value rejects its batch, even if a valid version
    follows. ``errors_df`` supplies additional ``batch_id`` and ``reason`` pairs; a null
    reason only registers the batch, so that it is reported even if it has no records.
    """
    violation_dfs = [
        _find_record_violations(feed, df)
        for feed, df in zip(FEEDS, records, strict=True)
    ]
    if errors_df is not None:
        reasons = F.array_compact(F.array("reason")).alias("reasons")
        violation_dfs.append(
            errors_df.select("batch_id", F.lit("").alias("feed"), reasons)
        )

    def count_records(feed: Feed, condition: Column | bool = True) -> Column:
        is_match = (F.col("feed") == feed.name) & condition
        return F.sum(F.when(is_match, F.col("count")).otherwise(0))

    is_invalid = F.size("reasons") > 0
    return (
        union_all(violation_dfs)
        .groupBy("batch_id", "feed", "reasons")
        .count()
        .groupBy("batch_id")
        .agg(
            *(count_records(feed).alias(f"{feed.name}_fetched") for feed in FEEDS),
            *(
                count_records(feed, is_invalid).alias(f"bad_{feed.name}")
                for feed in FEEDS
                if feed.required
            ),
            (~F.bool_or(is_invalid)).alias("accepted"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias(
                "reasons"
            ),
        )
    )


def _find_record_violations(feed: Feed, records_df: DataFrame) -> DataFrame:
    prefix = F.lit(f"{feed.name} record lacks ")
    reasons = F.transform(feed.lacking, lambda field: F.concat(prefix, field))
    return records_df.select(
        "batch_id", F.lit(feed.name).alias("feed"), reasons.alias("reasons")
    )


def audit(tables: Mapping[str, DataFrame]) -> None:
    """Validate the not-null, flag, unique and foreign key constraints of the five tables.

    Only violations involving a loaded row (non-null ``seq``) raise IntegrityError, so
    that existing bad data in adopted tables does not block every later load.
    """
    violation_dfs = [
        _find_row_violations(table, tables[table.name])
        for table in STORED_TABLES
        if table.required or table.flags
    ]
    # Collects at most one row per violated constraint.
    counts = (
        union_all([*violation_dfs, _find_key_violations(tables)])
        .groupBy("finding")
        .count()
        .collect()
    )
    if counts:
        summary = "; ".join(
            f"{violation}: {count}" for violation, count in sorted(counts)
        )
        raise IntegrityError(f"The loaded tables break their rules: {summary}")


def _find_row_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return one ``finding`` for each not-null or flag violation in each loaded row."""
    checks = {f"{name} is null": F.isnull(name) for name in table.required}
    checks |= {f"{name} is no flag": ~F.col(name).isin(0, 1) for name in table.flags}
    violations = F.array(
        *(
            F.when(condition, f"{table.name}.{message}")
            for message, condition in checks.items()
        )
    )
    invalid_df = df.where(F.isnotnull("seq") & reduce(or_, checks.values()))
    return invalid_df.select(F.explode(F.array_compact(violations)).alias("finding"))


def _find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find unique and foreign key values in loaded rows that do not match exactly one stored row.

    The loaded key values are materialized first. As long as that set is small, the stored
    keys are scanned for matches without being shuffled.
    """
    stored_key_dfs, loaded_key_dfs = [], []
    for table in STORED_TABLES:
        df = tables[table.name]
        unique_keys = {key: f"{table.name}.{key}" for key in table.unique}
        stored_key_dfs.append(_unpivot_keys(df, unique_keys))
        loaded_key_dfs.append(
            _unpivot_keys(df.where("seq IS NOT NULL"), unique_keys | table.references)
        )
    stored_df = union_all(stored_key_dfs)
    loaded_df = materialize(union_all(loaded_key_dfs).distinct())
    # Each loaded value counts once, plus once per matching stored row, so a valid key counts 2.
    message_suffix = F.when(F.col("count") == 1, " is missing").otherwise(" repeats")
    return (
        loaded_df.union(stored_df.join(loaded_df, ["key", "value"], "left_semi"))
        .groupBy("key", "value")
        .count()
        .where("count <> 2")
        .select(F.concat("key", message_suffix).alias("finding"))
    )


def _unpivot_keys(df: DataFrame, key_by_column: Mapping[str, str]) -> DataFrame:
    """Unpivot columns into ``key``/``value`` rows using the mapped key names, dropping nulls."""
    pairs = (
        F.struct(F.lit(key).alias("key"), F.col(column).cast("string").alias("value"))
        for column, key in key_by_column.items()
    )
    return df.select(F.inline(F.array(*pairs))).dropna()
