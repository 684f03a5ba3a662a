"""Find strings at edit distance 1, using blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.operators import union_all
from downrange.sizing import repartition_for_parallelism
from downrange.workspace import materialize

_UNEDITED = 0
_TRANSPOSED = -1


def find_one_edit_pairs(
    df: DataFrame, column: str, *, swaps: bool = False
) -> DataFrame:
    """Return all pairs of rows whose distinct ``column`` values are exactly one edit apart.

    An edit is the insertion, deletion or substitution of one code point or, with ``swaps``,
    an adjacent transposition. Rows are returned as structs ``a`` and ``b``, where ``a`` has
    the string that sorts first. Each string gets one blocking key per position: its hash with
    that character deleted. Strings are joined only on blocking keys, so every candidate pair
    is a match apart from hash collisions, which a final comparison removes. All strings in a
    block are within one edit of the hashed string, so block size depends on string length
    and the alphabet, not on the size of the input.
    """
    indexed = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.col(column).alias("text"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    text = F.col("text")
    other_text = F.col("other_text")
    is_one_edit = F.levenshtein(text, other_text, threshold=1) == 1
    if swaps:
        is_one_edit |= F.exists(
            _char_positions(), lambda pos: _transpose_chars(pos) == other_text
        )
    row, other_row = F.col("row"), F.col("other_row")
    return (
        _find_candidate_pairs(
            materialize(
                _build_blocking_keys(repartition_for_parallelism(indexed), swaps)
            )
        )
        .join(indexed, "id")
        .join(indexed.toDF("other_row", "other_text", "other_id"), "other_id")
        .where(is_one_edit)
        .select(
            F.when(text < other_text, row).otherwise(other_row).alias("a"),
            F.when(text < other_text, other_row).otherwise(row).alias("b"),
        )
    )


def _build_blocking_keys(df: DataFrame, swaps: bool) -> DataFrame:
    """Return the blocking keys shared by multiple strings, with each source ``id`` and edit.

    ``at`` is the position of the deleted character, ``_UNEDITED`` or ``_TRANSPOSED``.
    """
    positions = df.where("text <> ''").select(
        "id", "text", F.explode(_char_positions()).alias("at")
    )
    variants = [
        df.select("id", F.lit(_UNEDITED), "text"),
        positions.select("id", "at", F.overlay("text", F.lit(""), "at", 1)),
    ]
    if swaps:
        variants.append(
            positions.select("id", F.lit(_TRANSPOSED), _transpose_chars(F.col("at")))
        )
    key_window = Window.partitionBy("key")
    return (
        union_all(variant.toDF("id", "at", "text") for variant in variants)
        .select("id", "at", F.xxhash64("text").alias("key"))
        .withColumn(
            "is_shared", F.min("id").over(key_window) < F.max("id").over(key_window)
        )
        .where("is_shared")
        .drop("is_shared")
    )


def _find_candidate_pairs(keys: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``other_id``) pairs whose blocking keys indicate a single edit."""
    pos = F.col("at")
    other_keys = keys.withColumnRenamed("id", "other_id")
    substitutions = keys.where(pos > 0).join(other_keys, ["key", "at"])
    deletions_or_swaps = keys.where(pos != _UNEDITED).join(
        other_keys.where(pos == _UNEDITED), "key"
    )
    ordered_ids = (
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )
    pairs = union_all(
        matches.select(*ordered_ids) for matches in (substitutions, deletions_or_swaps)
    )
    return pairs.where("id < other_id").distinct()


def _char_positions() -> Column:
    return F.sequence(F.lit(1), F.length("text"))


def _transpose_chars(pos: Column) -> Column:
    return F.overlay("text", F.reverse(F.substring("text", pos, 2)), pos)
