"""Predefined queries over a directory of warehouse tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an optional ``output_dir``, which defaults to a new directory under the session's shared directory.
The matching ``*_sql`` modules hold equivalent DuckDB reference queries for the tests.
"""
