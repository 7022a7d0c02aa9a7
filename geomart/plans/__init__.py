"""Spark jobs. Each has a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it on raw tables.

Each package's ``sql`` module holds equivalent DuckDB queries, which the tests use as reference results.
"""
