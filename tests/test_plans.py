"""Test physical plans for large tables: scans, broadcasts and partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from downrange.jobs import all_jobs
from downrange.operators.ordered import assign_slices
from downrange.operators.skew import find_hot_keys
from downrange.operators.spelling import find_one_edit_pairs
from downrange.plans.reports.headline import (
    avg_days_between_reuses,
    failure_rate_by_year,
)
from downrange.schemas import LAUNCH_FEED
from downrange.sizing import TASK_ROWS_SETTING, repartition_for_parallelism
from downrange.sources.feeds import LAUNCH_RECORDS
from downrange.sources.tables import read_table, write_table
from downrange.workspace import materialize

_PACKAGES = (
    "downrange.plans.reports",
    "downrange.plans.quality",
    "downrange.plans.ingest.flatten",
)
READ_ONLY_JOBS = [
    job for job in all_jobs().values() if job.__module__.startswith(_PACKAGES)
]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_hot_key(spark, settings):
    """A skewed DataFrame of 90,000 rows, a third of which share the same key and time."""
    settings({TASK_ROWS_SETTING: 1_000})
    return spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", "0 AS time"
    )


def test_failure_rate_prunes_columns_and_pushes_down_filters(
    spark, sample_data, plan_of
):
    plan = plan_of(failure_rate_by_year(spark, str(sample_data / "sf0.001")))
    assert "ReadSchema: struct<year:int,success:int,upcoming:int>" in plan
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(upcoming,0\).*IsNotNull\(success\)", plan
    )


def test_avg_days_between_reuses_avoids_window(
    spark, awkward_tables, as_if_huge, plan_of
):
    assert "Window" not in plan_of(avg_days_between_reuses(spark, awkward_tables))


def test_filters_do_not_reparse_json(spark, awkward_tables, plan_of):
    records_df = LAUNCH_RECORDS.read(spark, awkward_tables).where(
        LAUNCH_RECORDS.is_complete
    )
    assert plan_of(records_df).count("from_json(") == 1


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_jobs_avoid_python_udfs_and_nested_loops(
    spark, awkward_tables, as_if_huge, plan_of, job
):
    plan = plan_of(job(spark, awkward_tables))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


def test_exploded_spellings_are_never_broadcast(spark, plan_of, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr("downrange.operators.spelling.materialize", capture_plan)
    capture_plan(
        find_one_edit_pairs(
            spark.range(10).selectExpr("string(id) AS word"), "word", swaps=True
        )
    )
    explode_plans = [plan for plan in plans if "Generate" in plan]
    assert explode_plans and not any("Broadcast" in plan for plan in explode_plans)


def test_hot_key_is_salted_evenly(one_hot_key):
    counts_df = (
        find_hot_keys(one_hot_key, ["key"])
        .salt(one_hot_key)
        .groupBy("key", "_salt")
        .count()
    )
    assert counts_df.selectExpr("max(count)").first()[0] < 400


def test_hot_key_is_detected_in_highly_compressed_data(spark, tmp_path):
    df = write_table(
        spark.range(20_000_000).selectExpr("'same' AS key"), tmp_path, "repeats"
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1_000_000
    assert find_hot_keys(df, ["key"]).most_pieces > 100


def test_skewed_group_is_sliced_evenly_despite_ties(one_hot_key):
    sliced_df = assign_slices(
        one_hot_key, find_hot_keys(one_hot_key, ["key"]), F.struct("time", "id")
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().selectExpr("max(count)").first()[0]
        < 1_000
    )


def test_only_unsplittable_input_is_repartitioned(spark, sample_data, tmp_path):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("there are no idle cores to deal rows out to")
    single_row_group_df = read_table(spark, sample_data / "sf0.1", LAUNCH_FEED)
    multi_file_df = write_table(single_row_group_df.repartition(4), tmp_path, "parts")
    assert repartition_for_parallelism(single_row_group_df).rdd.getNumPartitions() > 2
    assert repartition_for_parallelism(multi_file_df) is multi_file_df
