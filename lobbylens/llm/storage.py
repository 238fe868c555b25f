"""Cut a plan by writing an intermediate table to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lobbylens.sources.workspace import Workspace


def saved(df: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``df`` written once under ``space`` and read back, so that a lost executor costs no recomputation.

    Also for an aggregate that is joined on its own keys: read from a table, both
    sides are plain shuffles, and Spark can split a partition that a hot key fills.
    """
    path = space.table(name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
