"""Tests that clustered tables preserve all rows and support data skipping."""

import pyarrow.parquet as pq
import pytest

from downrange.plans.ingest.layout import write_clustered
from downrange.schemas import LAUNCH_CORES, LAUNCHES, PAYLOADS
from downrange.sources.tables import read_table
from tests.support.compare import assert_same_rows, query
from tests.support.tables import write_tables

SORT_COLUMNS = [
    (LAUNCHES, "date_unix"),
    (LAUNCH_CORES, "launch_id"),
    (PAYLOADS, "launch_id"),
]


@pytest.fixture(scope="module")
def clustered(spark, awkward_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("clustered")
    write_clustered(spark, awkward_tables, str(output_dir))
    return output_dir


@pytest.mark.parametrize(("table", "column"), SORT_COLUMNS)
def test_files_are_sorted_and_preserve_all_rows(
    spark, awkward_tables, clustered, table, column
):
    files = list((clustered / f"{table.name}.parquet").rglob("part-*.parquet"))
    assert files
    for file in files:
        values = pq.ParquetFile(file).read([column])[column].to_pylist()
        assert values == sorted(
            values, key=lambda value: (value is not None, value or 0)
        )

    input_df, output_df = (
        read_table(spark, path, table) for path in (awkward_tables, clustered)
    )
    assert_same_rows(output_df.collect(), input_df.collect())


def test_year_filter_prunes_other_partitions(spark, awkward_tables, tmp_path):
    write_clustered(spark, awkward_tables, str(tmp_path))
    for file in (tmp_path / "launches.parquet").glob("year=*/part-*.parquet"):
        if file.parent.name != "year=2018":
            # Corrupt the file so the read fails unless its partition is pruned.
            file.write_text("no Parquet")

    actual, expected = (
        read_table(spark, path, LAUNCHES).where("year = 2018").collect()
        for path in (tmp_path, awkward_tables)
    )
    assert expected
    assert_same_rows(actual, expected)


def test_core_id_has_bloom_filter_when_too_distinct_for_dictionary_encoding(
    spark, tmp_path
):
    cores = [{"id": i, "launch_id": "a", "core_id": f"C{i}"} for i in range(500)]
    input_dir = write_tables(tmp_path / "in", launch_cores=cores)
    write_clustered(spark, input_dir, str(tmp_path / "out"))

    bloom_filter_sql = f"""SELECT DISTINCT path_in_schema
                   FROM parquet_metadata('{tmp_path}/out/launch_cores.parquet/*.parquet')
                   WHERE bloom_filter_offset IS NOT NULL"""
    assert query(bloom_filter_sql, input_dir).fetchall() == [("core_id",)]
