"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from downrange.jobs import all_jobs
from tests.support.compare import assert_matches_sql


def _find_jobs_with_sql():
    for name, job in all_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            sql = getattr(importlib.import_module(module_name), name.upper(), None)
            if sql:
                yield pytest.param(job, sql, id=name)


pytestmark = pytest.mark.parametrize(("job", "sql"), list(_find_jobs_with_sql()))


def test_matches_sql_on_sample_tables(spark, sample_data, job, sql):
    input_dir = str(sample_data / "sf0.01")
    assert_matches_sql(job(spark, input_dir), sql, input_dir)


def test_matches_sql_on_edge_case_tables(spark, awkward_tables, as_if_huge, job, sql):
    assert_matches_sql(job(spark, awkward_tables), sql, awkward_tables)


def test_matches_sql_on_empty_tables(spark, empty_tables, job, sql):
    assert_matches_sql(job(spark, empty_tables), sql, empty_tables)
