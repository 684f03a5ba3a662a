"""Resolve spelling variants of organisation names, which the basic rankings count separately."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.json_text import string_elements
from downrange.jobs import job
from downrange.operators.ordered import RunningSum, add_window_columns
from downrange.operators.ranking import count_labels
from downrange.operators.skew import salted_join
from downrange.operators.spelling import find_one_edit_pairs
from downrange.schemas import PAYLOADS
from downrange.sources.tables import read_table
from downrange.workspace import materialize

# Distinct short names often differ by one letter, so typo correction is disabled below
# MIN_TYPO_LENGTH and uses a stricter mention ratio below LONG_NAME_LENGTH.
MIN_TYPO_LENGTH = 5
LONG_NAME_LENGTH = 8

# Maximum ratio of a typo's mentions to those of the correctly spelled name.
SHORT_NAME_MAX_TYPO_RATIO = 0.01
LONG_NAME_MAX_TYPO_RATIO = 0.1

# Legal entity suffixes that are ignored when matching names.
LEGAL_SUFFIXES = (
    "ag",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
)

_WHITESPACE_CHARS = r"\s\p{Z}"
_TRAILING_PARENS_PATTERN = rf"\([^()]*\)[{_WHITESPACE_CHARS}]*\z"
_LEGAL_SUFFIX_PATTERN = (
    rf"[{_WHITESPACE_CHARS},](?:{'|'.join(LEGAL_SUFFIXES)})[{_WHITESPACE_CHARS}.]*\z"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}"

# Maps accented lower-case Latin letters to their ASCII base letters.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii() and letter.islower()
}


@job
def label_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of customer or manufacturer labels at edit distance 1, with their counts."""
    counts = count_labels(_read_name_lists(spark, folder), "names")
    return find_one_edit_pairs(counts, "label").selectExpr(
        "a.label AS label_a",
        "b.label AS label_b",
        "a.mentions AS count_a",
        "b.mentions AS count_b",
    )


@job
def organisation_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map every spelling of a customer or manufacturer to its organisation, for joins and review.

    Spellings resolve to the same organisation if they match ignoring case, accents, whitespace,
    punctuation, a trailing parenthetical and a legal suffix. A rare spelling one edit away
    from a much more frequent one is merged into it and flagged ``is_typo``. An organisation's
    canonical name is its most frequent spelling.
    """
    spellings = _resolve_spellings(spark, folder)
    canonical_names = spellings.groupBy("identity").agg(
        _canonical_spelling().alias("organisation")
    )
    return salted_join(spellings, canonical_names, "identity").select(
        "spelling", "organisation", "is_typo", "mentions"
    )


@job
def resolve_organisation_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Rank organisations by total mentions across all their spellings.

    Spellings are merged as in ``organisation_aliases``.
    """
    organisations = materialize(
        _resolve_spellings(spark, folder)
        .groupBy("identity")
        .agg(
            _canonical_spelling().alias("organisation"),
            F.sum("mentions").alias("mentions"),
            F.sum("as_customer").alias("as_customer"),
            F.sum(F.col("mentions") - F.col("as_customer")).alias("as_manufacturer"),
            F.count("*").alias("spellings"),
        )
        .drop("identity")
    )
    ranked = add_window_columns(
        organisations.withColumn("rarity", -F.col("mentions")),
        [],
        ["rarity", "organisation"],
        place=RunningSum(F.lit(1)),
    )
    return ranked.select("place", *organisations.columns).orderBy("place")


def normalize_name(name: Column) -> Column:
    """Normalize a name into a match key, falling back to the trimmed name if the key is empty."""
    key = F.translate(
        F.lower(name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    for pattern in (
        _TRAILING_PARENS_PATTERN,
        _LEGAL_SUFFIX_PATTERN,
        _NON_ALPHANUMERIC_PATTERN,
    ):
        key = F.regexp_replace(key, pattern, "")
    return F.coalesce(F.nullif(key, F.lit("")), F.trim(name))


def _canonical_spelling() -> Column:
    """Return an aggregate for the most frequent non-typo spelling, with whitespace normalized."""
    spelling = F.min_by("spelling", F.struct("is_typo", -F.col("mentions"), "spelling"))
    return F.trim(F.regexp_replace(spelling, f"[{_WHITESPACE_CHARS}]+", " "))


def _read_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each payload's two JSON name arrays into ``names`` and their source ``column``."""
    json_columns = ["customers_json", "manufacturers_json"]
    return read_table(spark, folder, PAYLOADS).unpivot(
        [], json_columns, "column", "names"
    )


def _resolve_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct ``spelling`` with its counts and its organisation's ``identity``."""
    customer_mentions = F.count_if(F.col("column") == "customers_json")
    spellings = materialize(
        _read_name_lists(spark, folder)
        .groupBy("names")
        .agg(F.count("*").alias("mentions"), customer_mentions.alias("as_customer"))
        .withColumn("spelling", F.explode(string_elements("names")))
        .where(F.col("spelling").rlike(f"[^{_WHITESPACE_CHARS}]"))
        .groupBy("spelling")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("as_customer").alias("as_customer"),
        )
        .withColumn("key", normalize_name(F.col("spelling")))
    )
    key_counts = spellings.groupBy("key").agg(F.sum("mentions").alias("mentions"))
    return materialize(
        salted_join(
            spellings, _find_typo_corrections(key_counts), "key", "left"
        ).select(
            "spelling",
            "mentions",
            "as_customer",
            F.coalesce("meant", "key").alias("identity"),
            F.isnotnull("meant").alias("is_typo"),
        )
    )


def _is_typo(rare: Column, common: Column) -> Column:
    """Check whether ``rare`` is likely a typo of ``common`` rather than a distinct name.

    A single mention is always within the ratio limit for a long name. Names that differ in a
    digit are never treated as typos of each other.
    """
    length = F.length(common["key"])
    mentions = common["mentions"]
    max_typo_mentions = (
        F.when(
            length >= LONG_NAME_LENGTH,
            F.greatest(LONG_NAME_MAX_TYPO_RATIO * mentions, F.lit(1)),
        )
        .when(length >= MIN_TYPO_LENGTH, SHORT_NAME_MAX_TYPO_RATIO * mentions)
        .otherwise(0)
    )
    rare_digits, common_digits = (
        F.regexp_replace(side["key"], r"\D", "") for side in (rare, common)
    )
    is_rare = (rare["mentions"] < mentions) & (rare["mentions"] <= max_typo_mentions)
    return is_rare & (rare_digits == common_digits)


def _find_typo_corrections(key_counts: DataFrame) -> DataFrame:
    """Map each misspelled ``key`` to its correction, ``meant``.

    Each key maps only to its most frequent match, so a typo close to two real names cannot
    merge them.
    """
    most_frequent_first = F.struct(-F.col("common.mentions"), "common.key")
    corrections = materialize(
        find_one_edit_pairs(key_counts, "key", swaps=True)
        .select(F.stack(F.lit(2), "a", "b", "b", "a").alias("rare", "common"))
        .where(_is_typo(F.col("rare"), F.col("common")))
        .groupBy(F.col("rare.key").alias("key"))
        .agg(F.min_by("common.key", most_frequent_first).alias("meant"))
    )
    # Resolve corrections transitively. Mentions increase with each hop, so the loop terminates.
    while True:
        next_hops = salted_join(
            corrections, corrections.toDF("meant", "further"), "meant", "left"
        )
        if next_hops.where("further IS NOT NULL").isEmpty():
            return corrections
        updated = next_hops.select("key", F.coalesce("further", "meant").alias("meant"))
        corrections = materialize(updated)
