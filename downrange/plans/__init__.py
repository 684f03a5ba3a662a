"""Batch jobs. Each takes a SparkSession and a folder of tables and returns a DataFrame.

Jobs that write accept an ``output`` folder, which defaults to a new folder in the shared
workspace. Each ``*_sql`` module holds DuckDB reference queries for its sibling module;
the tests compare their results with those of the Spark jobs.
"""
