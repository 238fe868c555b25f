"""The match lake: landed documents as Parquet partitioned by patch and ingest day.

Writes use dynamic partition overwrite, so writing a day again replaces that
day's partition and leaves every other partition alone; a rerun after a
failure therefore converges to the same lake.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lobbylens.functions.time import as_date
from lobbylens.operators.matches import one_doc_per_match
from lobbylens.schemas import MATCH_DOCS
from lobbylens.sources.workspace import Workspace, path_exists

LAKE_PARTITIONS = ("patch", "ingest_date")
DOCUMENT_COLUMNS = [f.name for f in MATCH_DOCS.fields]


def overwrite_partitions(df: DataFrame, path: str, partition_cols=LAKE_PARTITIONS) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    Rows are first dealt out by partition, so that a day gets a few full files
    rather than one from every task; adaptive execution splits large days.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def overwrite_partition(df: DataFrame, path: str, partition: str, value: str, by: str) -> None:
    """Replace one partition of a table whole, with all that lies under it, by ``df`` partitioned by ``by``."""
    df.drop(partition).hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        by).parquet(f"{path}/{partition}={value}")


def overwrite_games(df: DataFrame, path: str, game: Column, partition_cols=LAKE_PARTITIONS) -> None:
    """Like :func:`overwrite_partitions`, but every game is stored in one partition only.

    A game that lies in a partition which this write doesn't replace stays
    there and is left out of ``df``.  Leaving games out can leave a partition
    without rows, which is then not replaced either, so the choice is repeated
    until it holds.  Only names of partitions reach the driver.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        place = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_cols])
        stored = spark.read.schema(df.schema).parquet(path).select(game.alias("_game"), place.alias("_place"))
        offered, written = df.withColumn("_game", game), None
        while True:
            now = sorted(r[0] for r in df.select(place).distinct().collect())
            if now == written:
                break
            written = now
            elsewhere = stored.where(~F.col("_place").isin(written)).select("_game").distinct()
            df = offered.join(elsewhere, "_game", "left_anti").drop("_game")
    overwrite_partitions(df, path, partition_cols)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def land_documents(docs: DataFrame, path: str) -> None:
    """Land documents (match_docs columns plus ``patch``), each game once, partitioned by patch and ingest day."""
    overwrite_games(docs.select(*DOCUMENT_COLUMNS, "patch"), path, F.col("metadata.match_id"))


LAKE_SCHEMA = StructType(list(MATCH_DOCS.fields) + [StructField("patch", StringType(), True)])


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake written by :func:`land_documents`; partition columns keep their declared types."""
    return spark.read.schema(LAKE_SCHEMA).option("basePath", path).parquet(path)


def scan_daily_batch(lake: DataFrame, ingest_date) -> DataFrame:
    """Rows of one ingest day; the predicate is on a partition column, so only that folder is read."""
    return lake.where(F.col("ingest_date") == F.lit(as_date(ingest_date)))


def partition_counts(lake: DataFrame, count_name: str = "matches") -> DataFrame:
    """Rows per (patch, ingest_date) partition."""
    return lake.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias(count_name))


def retained(lake: DataFrame, patch: str | None, run_date, max_age_days: int) -> DataFrame:
    """The partitions a retention pass keeps: the current patch, no older than ``max_age_days``.

    Where the current patch is not known, everything is kept.
    """
    if patch is None:
        return lake
    oldest = as_date(run_date) - dt.timedelta(days=max_age_days)
    return lake.where((F.col("patch") == F.lit(patch)) & (F.col("ingest_date") >= F.lit(oldest)))


def catalog_lake(spark: SparkSession, path: str) -> str:
    """Name of the session catalog's table over the lake at ``path``, registered if it is new there.

    The catalog lists the lake's partitions, so one can be given up without touching files.
    """
    table = f"match_lake_{zlib.crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({LAKE_SCHEMA.toDDL()}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                  f"PARTITIONED BY ({', '.join(LAKE_PARTITIONS)}) LOCATION '{path}'")
        if path_exists(spark, path):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def land_days(docs: DataFrame, table: str) -> None:
    """Land documents in a table of :func:`catalog_lake`, each game once a day; the days of ``docs`` are replaced."""
    rows = one_doc_per_match(docs, *LAKE_PARTITIONS).hint("rebalance", *LAKE_PARTITIONS)
    rows.select(*docs.sparkSession.table(table).columns).write.mode("overwrite").insertInto(table)


def expire(spark: SparkSession, table: str, patch: str | None, oldest: dt.date) -> list[str]:
    """Take partitions of other patches, or older than ``oldest``, out of a table of :func:`catalog_lake`; returns them.

    The catalog forgets them and readers no longer see them.  Their files stay for the storage's own
    expiry rule.  Where the current patch is not known, nothing is dropped.
    """
    if patch is None:
        return []
    dropped = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        values = dict(x.split("=", 1) for x in row["partition"].split("/"))
        if values["patch"] != patch or as_date(values["ingest_date"]) < oldest:
            spec = ", ".join(f"{name} = '{value}'" for name, value in values.items())
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
            dropped.append(row["partition"])
    return dropped


def drop_expired_partitions(workspace: Workspace, path: str, patch: str | None, run_date, max_age_days: int,
                            partition_cols=LAKE_PARTITIONS) -> list[str]:
    """Delete partition folders of other patches or older than the limit; returns what was dropped.

    Works on folder names only, so it is cheap and safe to repeat: a second
    pass finds nothing more to drop.  Only tables of ``workspace`` are touched.
    Where the current patch is not known, nothing is dropped.
    """
    if patch is None:
        return []
    oldest = as_date(run_date) - dt.timedelta(days=max_age_days)
    dropped = []
    patch_col = partition_cols[0]
    for patch_dir in workspace.list_dirs(path):
        if not patch_dir.startswith(f"{patch_col}="):
            continue
        patch_path = f"{path}/{patch_dir}"
        if patch_dir != f"{patch_col}={patch}":
            workspace.delete(patch_path)
            dropped.append(patch_path)
            continue
        if len(partition_cols) < 2:
            continue
        for day_dir in workspace.list_dirs(patch_path):
            day = day_dir.split("=", 1)[-1]
            if day_dir.startswith(f"{partition_cols[1]}=") and as_date(day) < oldest:
                workspace.delete(f"{patch_path}/{day_dir}")
                dropped.append(f"{patch_path}/{day_dir}")
    return dropped
