"""Test the generic operators against brute-force results, on both default and hot-key paths."""

import random
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downrange.operators.graph import shortest_path_lengths
from downrange.operators.merge import split_by_keys, upsert
from downrange.operators.ordered import (
    GroupSum,
    PreviousValue,
    RunningSum,
    add_window_columns,
)
from downrange.operators.percentiles import compute_exact_percentiles
from downrange.operators.ranking import top_n_with_other
from downrange.operators.skew import find_hot_keys, salted_join
from downrange.operators.spelling import find_one_edit_pairs
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def readings():
    """Rows of key, time, id and value, with a hot key, a hot null key, ties and nulls."""
    rng = random.Random(2)
    keys = ["hot"] * 10 + [None] * 6 + [f"k{i}" for i in range(14)]
    times = [None, 5, 5, 5, *range(20)]
    return [
        (
            rng.choice(keys),
            rng.choice(times),
            row_id,
            rng.choice([None, None, -1, 2, 7]),
        )
        for row_id in range(400)
    ]


def frame(spark, readings):
    return spark.createDataFrame(readings, "key STRING, time INT, id INT, value INT")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [["key"], []], ids=["per_key", "overall"])
def test_window_columns_match_python_reference(
    spark, readings, any_size, by, descending
):
    result_df = add_window_columns(
        frame(spark, readings),
        by,
        ["time", "id"],
        descending=descending,
        known=PreviousValue("value"),
        before=PreviousValue(F.struct("value")),
        running=RunningSum(F.zeroifnull("value")),
        size=GroupSum(F.lit(1)),
    )

    expected = []
    for key in {row[0] for row in readings} if by else [None]:
        group = [row for row in readings if not by or row[0] == key]
        group.sort(
            key=lambda row: (row[1] is not None, row[1] or 0, row[2]),
            reverse=descending,
        )
        values = [row[3] for row in group]
        last_non_null = accumulate(
            [None, *values], lambda acc, x: acc if x is None else x
        )
        running_sums = accumulate(value or 0 for value in values)
        for row, *results in zip(group, last_non_null, [None, *values], running_sums):
            expected.append((row[2], *results, len(group)))
    actual_df = result_df.select("id", "known", "before.value", "running", "size")
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, readings, as_if_huge, how):
    left_df = frame(spark, readings + readings[:1] * 50)
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key STRING, extra INT",
    )
    expected_df = left_df.join(right_df, "key", how)
    assert_same_rows(
        salted_join(left_df, right_df, "key", how).collect(), expected_df.collect()
    )


def test_null_can_be_a_hot_key(spark, as_if_huge):
    df = spark.range(90).selectExpr("IF(id < 30, NULL, id) AS key")
    marked_df = find_hot_keys(df, ["key"]).mark(df, "inner")
    assert marked_df.select("key", "_pieces").distinct().collect() == [(None, 15)]
    assert find_hot_keys(df.where("key IS NOT NULL"), ["key"]) is None


def test_split_by_keys_separates_matched_and_unmatched_rows(spark):
    df = spark.range(3_000).selectExpr(
        "nullif(id, 5) AS id", "string(id % 100) AS parent"
    )
    ids_df = spark.range(0, 3_000, 50)
    parents_df = spark.range(7, 8).selectExpr("string(id)")
    matched_df, unmatched_df = split_by_keys(df, id=ids_df, parent=parents_df)
    assert_same_rows(
        matched_df.collect(), df.where("id % 50 = 0 OR parent = '7'").collect()
    )
    assert unmatched_df.count() == 3_000 - 90


def test_shortest_path_prefers_lower_cost_over_fewer_edges(spark, any_size):
    zero_cost_edges = [(node, node + 1, 0) for node in range(1, 20)]
    hub_edges = [(20, node, 1) for node in range(100, 140)]
    edges = [
        (0, 1, 1),
        (0, 20, 5),
        (20, 0, 1),
        (99, 0, 1),
        *zero_cost_edges,
        *hub_edges,
    ]
    edges = spark.createDataFrame(edges, "source INT, target INT, hops INT")
    distances_df = shortest_path_lengths(
        edges, spark.range(1).selectExpr("0 AS node"), cost=F.col("hops")
    )
    expected = (
        {0: 0} | dict.fromkeys(range(1, 21), 1) | dict.fromkeys(range(100, 140), 2)
    )
    assert dict(distances_df.collect()) == expected


def test_percentiles_match_numpy(spark, readings, any_size):
    rows = [*readings, ("no values", None, 0, 0), ("one value", 3, 0, 0)]
    value_col = F.col("time").cast("double")
    result_df = compute_exact_percentiles(
        frame(spark, rows), ["key"], value_col, p50=0.5, p90=0.9
    )

    expected = []
    for key in {row[0] for row in rows}:
        times = [row[1] for row in rows if row[0] == key]
        non_null = [time for time in times if time is not None]
        stats = (
            [np.mean(non_null), *np.percentile(non_null, [50, 90])]
            if non_null
            else [None] * 3
        )
        expected.append((key, len(times), len(non_null), *stats))
    assert_same_rows(result_df.collect(), expected)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("WXYZ"), st.sampled_from([*"abc", None])), max_size=9
    )
)
def test_two_key_upsert_matches_sequential_upserts(spark, pairs):
    existing = [("X", "a", None), ("Y", None, None), ("V", "c", None)]
    updates = [(name, row_id, seq) for seq, (name, row_id) in enumerate(pairs)]
    expected = existing
    for name, row_id, seq in updates:
        expected = [
            r for r in expected if r[0] != name and (row_id is None or r[1] != row_id)
        ]
        expected.append((name, row_id, seq))

    schema = "name STRING, id STRING, seq BIGINT"
    dfs = (
        spark.createDataFrame(rows, schema).coalesce(1) for rows in (existing, updates)
    )
    assert_same_rows(upsert(*dfs, ["name", "id"]).collect(), expected)


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (
            2,
            [
                ("other", 5, 50.0, False),
                ("a", 2, 20.0, False),
                ("other", 3, 30.0, True),
            ],
        ),
        (
            4,
            [
                ("other", 5, 50.0, False),
                ("a", 2, 20.0, False),
                ("b", 2, 20.0, False),
                ("c", 1, 10.0, False),
            ],
        ),
    ],
)
def test_top_n_with_other(spark, size, expected):
    counts = [("b", 2), ("other", 5), ("c", 1), ("a", 2)]
    result_df = top_n_with_other(
        spark.createDataFrame(counts, "label STRING, mentions BIGINT"), size
    )
    assert result_df.collect() == expected


@pytest.mark.parametrize("swaps", [False, True])
def test_one_edit_pairs_match_brute_force(spark, swaps):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé🚀", repeat=size)
    ]
    words += ["x" * 400, "x" * 399 + "y", "x" * 200 + "y" + "x" * 200]

    def is_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) < len(longer):
            return any(
                longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
            )
        mismatches = [i for i in range(len(a)) if a[i] != b[i]]
        first, last = mismatches[0], mismatches[-1]
        is_transposition = last == first + 1 and (a[first], a[last]) == (
            b[last],
            b[first],
        )
        return len(mismatches) == 1 or (swaps and is_transposition)

    pairs_df = find_one_edit_pairs(
        spark.createDataFrame(words, "STRING").toDF("word"), "word", swaps=swaps
    )
    expected = [pair for pair in combinations(sorted(words), 2) if is_one_edit(*pair)]
    assert_same_rows(pairs_df.select("a.word", "b.word").collect(), expected)
