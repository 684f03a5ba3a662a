"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the other input tables.
Every stage except the last preserves the columns of ``documents``.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.llm.decontamination import drop_contaminated
from downrange.llm.frames import unique_column_name
from downrange.llm.jaccard import drop_near_duplicates
from downrange.llm.language import filter_by_language, train_language_filters
from downrange.llm.packing import pack_documents
from downrange.llm.pii import redact_pii, train_span_classifier
from downrange.llm.queries import read_corpus_table
from downrange.session import build_session
from downrange.workspace import new_scratch_path, temporary_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_by_language(docs, train_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each cluster's min id."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII without dropping rows, updating ``n_chars`` where the text length changes."""
    original_length_col = unique_column_name(docs, "_length")
    text_length = F.length("text")
    redacted = redact_pii(
        docs.withColumn(original_length_col, text_length), train_span_classifier(docs)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            text_length != F.col(original_length_col), text_length
        ).otherwise(F.col("n_chars"))
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into sequences with power-of-two lengths, up to 2,048."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed sequences.

    Each stage's result is written to a new directory under ``output`` (by default a shared scratch
    path) and read back by the next stage. Temporary tables are deleted after each stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output}/{stage_number}-{name}"
        with temporary_steps(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the sequence count per length bucket."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    sequences = run(build_session(), args.tables, args.output)
    sequences.groupBy("length").count().orderBy("length").show()


if __name__ == "__main__":
    main()
