"""End-to-end tests for the report queries and the corpus pipeline."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from downrange.llm import queries, queries_sql
from downrange.llm.tokens import default_tokenizer_file
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import read_rows

TABLES = ("documents", "labels", "benchmark", "pages")
REPORTS = (
    queries.document_languages,
    queries.jaccard_components,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.repetition_verdicts,
    queries.personal_data_spans,
)


def copy_tables(source_dir, target_dir, transform):
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(name, table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.mark.parametrize(
    "report", [r for r in REPORTS if hasattr(queries_sql, r.__name__.upper())]
)
def test_exact_reports_match_reference_sql(spark, sample_data, report):
    data_dir = str(sample_data / "sf0.001")
    sql = getattr(queries_sql, report.__name__.upper())
    assert_matches_sql(report(spark, data_dir), sql, data_dir, TABLES)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, sample_data, tmp_path, report):
    assert (
        report(
            spark, copy_tables(sample_data / "sf0.001", tmp_path, lambda *_: [])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "report", [queries.document_languages, queries.toxicity_scores]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_data, tmp_path, report
):
    def corrupt_held_out_labels(name, rows):
        for row in rows if name in ("documents", "labels") else []:
            if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1:
                row.update(lang="xx", toxic=1)
        return rows

    corrupted_dir = copy_tables(
        sample_data / "sf0.01", tmp_path, corrupt_held_out_labels
    )
    results = (
        report(spark, data_dir)
        for data_dir in (corrupted_dir, str(sample_data / "sf0.01"))
    )
    assert_same_rows(*(result.collect() for result in results))


def test_each_pipeline_stage_consumes_previous_stage_output(spark, sample, tmp_path):
    chunks = (
        corpus_pipeline.run(spark, sample, str(tmp_path))
        .sort("doc_id", "start")
        .collect()
    )
    *stages, _ = (
        pq.read_table(stage_dir).to_pylist() for stage_dir in sorted(tmp_path.iterdir())
    )
    source = read_rows(sample, "documents")
    assert all(list(stage[0]) == list(source[0]) for stage in stages)
    lang_filtered, deduped, decontaminated, redacted = (
        {r["doc_id"]: r["text"] for r in rows} for rows in stages
    )

    assert lang_filtered == {row["doc_id"]: row["text"] for row in source}
    assert set(deduped) == {
        min_id
        for *_, min_id in plain.jaccard_clusters(list(lang_filtered.items()), 5, 80)
    }
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_rows(sample, "benchmark")
    ]
    overlaps = plain.contamination_stats(deduped.items(), benchmark_items)
    assert set(decontaminated) == {
        doc_id for doc_id, num_words, hits, _ in overlaps if 20 * len(hits) < num_words
    }
    assert len(lang_filtered) > len(deduped) > len(decontaminated) == len(redacted)

    assert not any(map(plain.base_spans, redacted.values()))
    assert all(
        redacted[doc_id] == text
        for doc_id, text in decontaminated.items()
        if not re.search(r"\d", text)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stages[-1])
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    ids = defaultdict(list)
    for chunk in chunks:
        ids[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    encodings = tokenizer.encode_batch(
        list(redacted.values()), add_special_tokens=False
    )
    assert ids == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(redacted, encodings)
    }


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [("language_id", 9), ("jaccard_join", 11), ("decontamination", 14), ("pii", 14)],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, sample, stage, rows_left
):
    df = documents(spark, edge_case_rows()).selectExpr(
        "*", "null AS lang", "bigint(null) AS n_chars"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, df, sample)
    rows = result.collect()
    assert result.dtypes == df.dtypes
    assert len(rows) == rows_left and set(rows) <= set(df.collect())
