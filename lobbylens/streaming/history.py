"""Deduplicate the match-history listing as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.schemas import MATCH_HISTORY
from lobbylens.sources.releases import Releases
from lobbylens.sources.tables import table_path
from lobbylens.sources.workspace import Workspace
from lobbylens.streaming.common import file_stream, run_available

TABLES = {"changes": "puuid string, match_id string, played_at timestamp"}


def start_history_dedup(spark: SparkSession, history_path: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run the dedup stream: each batch adds its earliest play time per (player, match).

    No state is kept between batches; :func:`deduplicated_history` takes the
    earliest over all of them, so a replayed batch changes nothing.
    """
    releases = Releases(spark, root, TABLES)
    stream = file_stream(spark, history_path, MATCH_HISTORY, max_files_per_trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        earliest = batch.groupBy("puuid", "match_id").agg(F.min("played_at").alias("played_at"))
        releases.publish({"changes": earliest}, lambda _: {}, None)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def deduplicated_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per (puuid, match_id) with the earliest non-NULL play time (NULL if none)."""
    releases = Releases(spark, root, TABLES)
    changes = releases.facts("changes", releases.latest())
    return changes.groupBy("puuid", "match_id").agg(F.min("played_at").alias("played_at"))


def streaming_history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the match history into a deduplicated listing and return it."""
    ws = Workspace(spark, "stream-history")
    start_history_dedup(spark, table_path(tables_dir, "match_history"), ws.table("changes"), ws.table("checkpoint"))
    return deduplicated_history(spark, ws.table("changes"))


STREAMING_HISTORY_DEDUP_SQL = """
SELECT puuid, match_id, min(played_at) AT TIME ZONE 'UTC' AS played_at FROM match_history GROUP BY puuid, match_id
"""
