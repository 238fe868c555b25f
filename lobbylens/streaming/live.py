"""Keep all four reports current from landed documents and fetch responses as they arrive.

Every micro-batch adds its new games to the facts and publishes one release (see
:mod:`lobbylens.sources.releases`).  The facts themselves tell which games are known, so a replayed
batch adds nothing.  They hold the games of the current patch and of patches still to come; those of
an ended patch are forgotten, and later copies of them are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.time import utc_date
from lobbylens.operators import responses, versions
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import with_patch
from lobbylens.plans.facts import REPORTS
from lobbylens.plans.refresh import FACTS, PLAYS, add_games, unknown_games
from lobbylens.rules import RANKED_QUEUE_ID
from lobbylens.schemas import MATCH_DOCS, MATCH_RESPONSES
from lobbylens.sources import lake
from lobbylens.sources.releases import Releases
from lobbylens.sources.tables import read_table, table_path
from lobbylens.sources.workspace import Workspace, checkpoint_root
from lobbylens.streaming.batches import write_epoch
from lobbylens.streaming.common import file_stream, run_available

# The facts, and the fetched documents they come from.  Landed documents stay where they landed.
TABLES = {**FACTS, "documents": lake.LAKE_SCHEMA}

# Columns that name a row of a report: (name, detail).
REPORT_KEYS = {"augment_stats": ("augment", None), "champ_stats": ("champion", "cost"), "trait_stats": ("trait", "style"),
               "top_champion_items": ("champion", "item")}


def patches(feed: DataFrame) -> tuple[str | None, list[str]]:
    """The current patch (listed first on the latest day that lists any) and those that were current before."""
    by_day = versions.current_patch_by_day(feed).where("patch IS NOT NULL AND fetched_on IS NOT NULL")
    listed = [r["patch"] for r in by_day.orderBy("fetched_on").collect()]  # one row per day
    return (listed[-1] if listed else None), sorted({x for x in listed if x != listed[-1]})


def live_batch(releases: Releases, names: NameLookup, patch: str | None, ended: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: add the batch's new games and publish the reports of ``patch``."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        fetched = batch.where("body IS NOT NULL").select(*MATCH_RESPONSES.fieldNames())
        write_epoch(responses.corrupt_responses(fetched), f"{releases.root}/malformed", epoch_id)
        counts = F.col("patch").isNotNull() & ~F.col("patch").isin(ended)
        documents = responses.ranked_documents(fetched).withColumn("ingest_date", utc_date(F.col("fetched_at"))).where(counts)
        landed = with_patch(batch.where(F.col("info.queue_id") == F.lit(RANKED_QUEUE_ID))).where(counts)
        columns = [*lake.DOCUMENT_COLUMNS, "patch"]
        checkpoint_root(releases.spark)
        documents = documents.select(columns).checkpoint()  # bodies are parsed once
        add_games(releases, landed.select(columns).unionByName(documents), patch, names, ended=F.col("patch").isin(ended),
                  more={"documents": unknown_games(releases, documents).select(lake.LAKE_SCHEMA.fieldNames())})
    return load


def start_live_refresh(spark: SparkSession, docs_path: str, responses_path: str, catalog: DataFrame, feed: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> Releases:
    """Process everything that has arrived since the last run, in micro-batches; returns the published tables under ``root``.

    Progress is kept under ``root`` as well, so a stopped run is taken up where it ended.
    """
    patch, ended = patches(feed)
    releases = Releases(spark, root, TABLES)
    arrivals = file_stream(spark, docs_path, MATCH_DOCS, max_files_per_trigger).unionByName(
        file_stream(spark, responses_path, MATCH_RESPONSES, max_files_per_trigger), allowMissingColumns=True)
    load = live_batch(releases, NameLookup(catalog, patch), patch, ended)
    run_available(arrivals.writeStream.foreachBatch(load), f"{releases.root}/checkpoint")
    last = releases.latest()
    if last is None or last.patch != patch:  # the patch changed, and nothing has arrived since
        load(spark.createDataFrame([], arrivals.schema), -1)
    return releases


def report_rows(releases: Releases) -> DataFrame:
    """All reports of the latest release in one table: report, name, detail, avg_placement and times_played."""
    release, parts = releases.latest(), []
    for report in REPORTS:
        name, detail = REPORT_KEYS[report]
        parts.append(releases.report(report, release).select(
            F.lit(report).alias("report"), F.col(name).alias("name"), (F.col(detail).cast("string") if detail else F.lit("")).alias("detail"),
            "avg_placement", F.col(PLAYS.get(report, "times_played")).alias("times_played")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def live_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed documents and fetch responses into the four reports and return their rows."""
    read = lambda name: read_table(spark, tables_dir, name)
    return report_rows(start_live_refresh(
        spark, table_path(tables_dir, "match_docs"), table_path(tables_dir, "match_responses"), read("asset_catalog"), read("version_feed"),
        Workspace(spark, "live-reports").path))
