"""Exactly-once bookkeeping for ``foreachBatch`` streams.

Games are counted once by keeping the ids of those admitted, in the same release as
what was counted of them (see :mod:`lobbylens.sources.releases`), and anti-joining later batches
against them; so a batch replayed after a failure adds nothing.  Within a batch,
copies of a game are cut with ``row_number() = 1``, which Spark applies inside
each task before the shuffle, so a game with very many copies never lands
whole in one task.  Tables that only collect rows have a partition per batch instead,
which a replay replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.sources import lake
from lobbylens.sources.releases import Releases

SEEN_SCHEMA = "game string"


def init_epoch_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty epoch-partitioned table if it does not exist yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("epoch").parquet(path)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace this batch's partition of an epoch-partitioned table."""
    lake.overwrite_partitions(df.withColumn("epoch", F.lit(epoch_id).cast("bigint")), path, ("epoch",))


def new_games(releases: Releases, batch: DataFrame, game: Column, order: list[Column]) -> DataFrame:
    """Rows of ``batch``, with ``_game``, for games that ``releases`` doesn't hold yet, one row per game (first by ``order``)."""
    keyed = batch.withColumn("_game", game)
    first = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("_game").orderBy(*order)))
    seen = releases.facts("seen", releases.latest()).select(F.col("game").alias("_game"))
    return first.where(F.col("_n") == 1).drop("_n").join(seen, "_game", "left_anti")


def admit(releases: Releases, games: DataFrame, counted: dict[str, DataFrame]) -> None:
    """Record the ids of ``games`` together with the tables that were ``counted`` of them."""
    releases.publish({"seen": games.select(F.col("_game").alias("game")), **counted}, lambda _: {}, None)
