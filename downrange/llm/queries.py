"""Report queries that run each operator with its production settings on a corpus folder.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Reports return digests instead of texts, spans and token ids, so that runs are cheap to compare.
Models are trained on a deterministic split of the documents; the rest are flagged ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.llm.context_mixing import (
    build_byte_cost_lookup,
    code_length_columns,
    train_context_mixer,
)
from downrange.llm.decontamination import find_contamination
from downrange.llm.jaccard import near_duplicate_groups
from downrange.llm.language import identify_language, train_language_filters
from downrange.llm.packing import assign_sequence_ids, split_documents, with_checksum
from downrange.llm.pii import detect_pii, train_span_classifier
from downrange.llm.pii_labelers import BASE_KINDS
from downrange.llm.repetition import apply_repetition_rules
from downrange.llm.shingles import SimilarityRule
from downrange.llm.substrings import remove_repeated_passages
from downrange.llm.toxicity import score_toxicity, train_toxicity
from downrange.llm.unigram import unigram_scores
from downrange.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict and score each document's language, training on two thirds of the documents."""
    documents = _read_documents(spark, folder, "lang")
    held_out = _in_fold(1, of=3)
    filters = train_language_filters(documents.where(~held_out))
    return identify_language(documents, filters).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 90% on 3-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, folder), SimilarityRule(shingle_words=3, percent=90)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with supporting examples, training on 2/3 of the labels."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        documents, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "evidence"
        ),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word windows and report word counts and a digest per document."""
    single_spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_passages(_read_documents(spark, folder), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(F.trim(single_spaced), F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's unigram and context-mixing log10 probability, training on 6/7."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, of=7)
    train_df = documents.where(~held_out)
    costs = build_byte_cost_lookup(
        train_context_mixer(train_df), documents.where(held_out)
    )
    scored_df = unigram_scores(documents, train_df, costs=costs)
    return scored_df.withColumns(code_length_columns(F.col("costs"))).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens, with a checksum per chunk."""
    chunks_df = with_checksum(split_documents(_read_documents(spark, folder)))
    return assign_sequence_ids(
        chunks_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether each page is allowed using ``URL_RULES``, falling back to its host's links."""
    classified_df = classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report repetition per document. ``base_failed`` covers length and repeated words only."""
    base_rules = F.lit(["too_short", "repeat_words"])
    return apply_repetition_rules(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the base spans."""

    def format_spans(spans):
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind):
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    documents = _read_documents(spark, folder)
    base_spans = F.filter("spans", lambda span: span.base)
    return detect_pii(documents, train_span_classifier(documents)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return repartition_for_parallelism(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Flag rows whose string ``doc_id`` has ``crc32 % of == fold``. Null ids never match."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
