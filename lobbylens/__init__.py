"""Spark-native analytics for ranked matches of an eight-player strategy game.

The package turns landed match documents, fetch logs, ladder snapshots and
asset catalogs into flat fact tables and placement reports.  Every job is a
composition of DataFrame operations, so Catalyst prunes the nested columns a
report needs, pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions`` - column expressions (patch parsing, names, rounding, rules).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - table readers and Parquet sinks (lake, facts, reports).
* ``plans``     - runnable jobs of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and reports.
* ``cli``       - ``python -m lobbylens <job>`` for scheduled runs.
"""

__version__ = "0.1.0"
