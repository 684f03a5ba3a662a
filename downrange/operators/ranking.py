"""Count and rank labels stored in JSON array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.functions.json_text import string_elements
from downrange.functions.labels import as_label
from downrange.functions.ratios import percent


def explode_labels(
    df: DataFrame, json_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a JSON array into one row per non-blank ``label``, retaining the ``keep`` columns."""
    return (
        df.select(*keep, F.explode(string_elements(json_column)).alias("element"))
        .where(F.trim("element") != "")
        .select(*keep, as_label("element").alias("label"))
    )


def count_labels(
    df: DataFrame, json_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``mentions`` of each ``label`` per group, including duplicate elements and rows.

    Most arrays repeat many times, so identical JSON strings are pre-aggregated and parsed once.
    """
    array_counts = df.groupBy(*group_by, json_column).count()
    return (
        explode_labels(array_counts, json_column, keep=[*group_by, "count"])
        .groupBy(*group_by, "label")
        .agg(F.sum("count").alias("mentions"))
    )


def sort_by_mentions(counts: DataFrame) -> DataFrame:
    """Sort label counts by descending mentions, breaking ties by label in code point order."""
    return counts.orderBy(F.desc("mentions"), "label")


def top_n_with_other(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` labels, rolling up any remaining labels into one ``other`` row.

    Adds ``share_pct`` and ``is_other``, which distinguishes that row from a real "other" label.
    """
    top_row = F.struct("label", "mentions", F.lit(False).alias("is_other"))
    other_row = F.struct(
        F.lit("other").alias("label"),
        (F.col("total") - F.col("covered")).alias("mentions"),
        F.lit(True).alias("is_other"),
    )
    return (
        sort_by_mentions(counts)
        .limit(n)
        .agg(
            F.collect_list(top_row).alias("leaders"), F.sum("mentions").alias("covered")
        )
        .withColumn("total", counts.agg(F.sum("mentions")).scalar())
        .select("total", F.inline(F.array_append("leaders", other_row)))
        .where("mentions > 0")
        .select(
            "label",
            "mentions",
            percent("mentions", "total", 1).alias("share_pct"),
            "is_other",
        )
        .orderBy("is_other", F.desc("mentions"), "label")
    )
