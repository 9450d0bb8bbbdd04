"""Predefined queries that run the jobs on a directory of name tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The tables in ``data_dir`` are
treated as read-only; any output is written to a new subdirectory of the shared directory.
Where a result can be expressed in SQL, a constant next to the query holds the equivalent DuckDB
SQL, and the tests compare the two results.
"""
