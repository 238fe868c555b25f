"""Stream fetch responses into a deduplicated lake of accepted match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lobbylens.functions.time import utc_date
from lobbylens.operators import responses
from lobbylens.plans.lake import accepted_cte
from lobbylens.plans.sql_fragments import with_ctes
from lobbylens.rules import CURRENT_PATCH, USE_STATUSES
from lobbylens.schemas import MATCH_RESPONSES
from lobbylens.sources import lake
from lobbylens.sources.tables import table_path
from lobbylens.sources.workspace import Workspace
from lobbylens.streaming.batches import init_epoch_table, write_epoch
from lobbylens.streaming.common import file_stream, run_available

CORRUPT_SCHEMA = "match_id string, status int, fetched_at timestamp, body string, epoch bigint"
STREAM_LAKE_SCHEMA = StructType(list(lake.LAKE_SCHEMA.fields) + [StructField("fetched_at", TimestampType(), True)])


def _landed_ids(spark: SparkSession, lake_path: str, patch: str) -> DataFrame:
    return (spark.read.schema(STREAM_LAKE_SCHEMA).parquet(lake_path)
            .where(F.col("patch") == F.lit(patch)).select("match_id"))


def land_batch(spark: SparkSession, lake_path: str, patch: str, corrupt_path: str | None = None):
    """``foreachBatch`` function: land the batch's new games, each from its earliest accepted response.

    Malformed successful bodies are set aside under ``corrupt_path`` (this
    batch's epoch partition).  Games already in the lake's patch partition are
    skipped, so a replayed batch (after a failure or restart) adds nothing.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        if corrupt_path:
            write_epoch(responses.corrupt_responses(batch), corrupt_path, epoch_id)
        first = responses.earliest_per_match(responses.accepted_documents(batch, patch))
        new = first.join(_landed_ids(spark, lake_path, patch), "match_id", "left_anti")
        docs = new.withColumn("ingest_date", utc_date(F.col("fetched_at")))
        (docs.select(*lake.DOCUMENT_COLUMNS, "fetched_at", "patch").write.mode("append")
             .partitionBy(*lake.LAKE_PARTITIONS).parquet(lake_path))
    return land


def start_match_ingest(spark: SparkSession, responses_path: str, lake_path: str, checkpoint: str,
                       patch: str = CURRENT_PATCH, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available in ``responses_path``."""
    spark.createDataFrame([], STREAM_LAKE_SCHEMA).write.mode("append").partitionBy(
        *lake.LAKE_PARTITIONS).parquet(lake_path)
    corrupt_path = f"{lake_path}_corrupt"
    init_epoch_table(spark, corrupt_path, CORRUPT_SCHEMA)
    stream = file_stream(spark, responses_path, MATCH_RESPONSES, max_files_per_trigger)
    fetched = stream.where(F.col("status").isin(list(USE_STATUSES)))
    run_available(fetched.writeStream.foreachBatch(land_batch(spark, lake_path, patch, corrupt_path)), checkpoint)


def landed_matches(spark: SparkSession, lake_path: str) -> DataFrame:
    """One row per landed game: match_id, patch, first_fetched_at, queue_id, n_participants."""
    landed = spark.read.schema(STREAM_LAKE_SCHEMA).parquet(lake_path)
    return responses.landed_summary(landed)


def streaming_match_ingest(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Stream the fetch log into a fresh lake and return the landed games."""
    ws = Workspace(spark, "stream-ingest")
    start_match_ingest(spark, table_path(tables_dir, "match_responses"), ws.table("lake"), ws.table("checkpoint"), patch)
    return landed_matches(spark, ws.table("lake"))



STREAMING_MATCH_INGEST_SQL = with_ctes(accepted_cte(f"'{CURRENT_PATCH}'")) + f"""
SELECT match_id, '{CURRENT_PATCH}' AS patch, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at, min(queue_id) AS queue_id,
       coalesce(arg_min(n_participants, fetched_at), 0) AS n_participants
FROM accepted GROUP BY match_id
"""
