"""Test benchmark decontamination against a brute-force reference, using synthetic items."""

import re

import pytest

from downrange.llm import decontamination
from downrange.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from downrange.llm.frames import BROADCAST_BYTES_SETTING
from downrange.workspace import materialize
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.compare import assert_same_rows

QUESTION = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, "-".join(QUESTION[10:25]).upper()),
    (9, " ".join(QUESTION[10:25])),
    (2, "Who wrote Émile?"),
    (3, "Solitaire"),
    (None, "an unnamed item"),
    (4, "?!"),
    (5, None),
]
ROWS = [
    (
        1,
        ", ".join(
            random_words(1, 5) + QUESTION[8:24] + random_words(2, 5) + QUESTION[:13]
        ).title(),
    ),
    (2, " ".join(QUESTION[:12])),
    (3, "WHO_wrote...Émile; who wrote émile; who wrote"),
    (4, " ".join(["solitaire", *random_words(4, 19)])),
    (5, " ".join([*random_words(5, 20), "solitaire"])),
    (5, "shares its id"),
    (None, "An unnamed item"),
    (None, "An unnamed item"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "1 AS words")


@pytest.mark.parametrize(
    "broadcast_bytes", [32 << 20, 3_000], ids=["whole", "in shards"]
)
def test_find_contamination_matches_reference(
    spark, benchmark, settings, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: broadcast_bytes})
    rows = [*ROWS, *edge_case_rows(), (6, " ".join(QUESTION * 1_000))]
    result = find_contamination(documents(spark, rows), benchmark).collect()

    def get_hit_positions(row):
        return [position for span in row.hit_spans for position in range(*span)]

    actual = [
        (row.doc_id, row.n_words, get_hit_positions(row), row.item_ids)
        for row in result
    ]
    assert_same_rows(actual, plain.contamination_stats(rows, BENCHMARK_ITEMS))
    assert all(row.n_hit == len(get_hit_positions(row)) for row in result)
    assert {row.doc_id for row in result if row.contaminated} == {1, 3, 4, 6, None}


def test_drops_contaminated_rows_and_preserves_others(spark, benchmark):
    df = documents(spark, ROWS)
    expected = df.where("doc_id IN (2, 5)").collect()
    assert_same_rows(drop_contaminated(df, benchmark).collect(), expected)


def test_removes_benchmark_passages_without_dropping_rows(spark, benchmark):
    rows = [
        (1, "(Say) who wrote Émile? Not solitaire,\nsurely."),
        (2, "Clean."),
        (3, None),
    ]
    result = remove_benchmark_passages(documents(spark, rows), benchmark).sort("doc_id")
    assert [row.text for row in result.collect()] == [
        "(Say? Not,\nsurely.",
        "Clean.",
        None,
    ]


def test_plan_avoids_python_udfs_and_text_shuffles(
    spark, benchmark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    explain_and_materialize(
        find_contamination(materialize(documents(spark, ROWS)), benchmark)
    )
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin|NestedLoop", capsys.readouterr().out
    )
