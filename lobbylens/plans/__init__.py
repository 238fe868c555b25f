"""Runnable jobs: each takes ``(spark, tables_dir)`` plus parameters with defaults.

Modules also hold reference SQL (DuckDB dialect, over the input tables as
views of the same names) that states what a job returns; the tests compare
each job with its SQL.
"""
