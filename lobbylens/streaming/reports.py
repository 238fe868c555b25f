"""Reports kept current by streams: augments from fetch responses, champions from landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.metrics import half_up
from lobbylens.operators import boards, reports, responses
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import doc_match_id, ranked_patch_filter
from lobbylens.plans import reports as report_plans
from lobbylens.plans.lake import accepted_cte
from lobbylens.plans.sql_fragments import AUGMENTS_CTE, NAMES_CTE, metrics, with_ctes
from lobbylens.rules import CURRENT_PATCH
from lobbylens.schemas import MATCH_DOCS, MATCH_RESPONSES
from lobbylens.sources.releases import Releases
from lobbylens.sources.tables import read_table, table_path
from lobbylens.sources.workspace import Workspace
from lobbylens.streaming.batches import SEEN_SCHEMA, admit, new_games
from lobbylens.streaming.common import file_stream, run_available


AUGMENT_TABLES = {
    "seen": SEEN_SCHEMA,
    "sums": "augment string, _n bigint, _placed bigint, _placement_sum bigint, _top4 bigint, _top1 bigint",
}
SUM_COLUMNS = ("_n", "_placed", "_placement_sum", "_top4", "_top1")


def augment_batch(spark: SparkSession, names: NameLookup, root: str):
    """``foreachBatch`` function: per-augment partial sums of the batch's new games.

    A game is admitted once, from its earliest accepted response; repeats in
    later batches, and replays of this batch, add nothing.
    """
    releases = Releases(spark, root, AUGMENT_TABLES)

    def write(batch: DataFrame, epoch_id: int) -> None:
        games = new_games(releases, batch, F.col("match_id"), [F.col("fetched_at").asc_nulls_last()])
        admit(releases, games, {"sums": reports.placement_sums(boards.explode_augments(games, names), ["augment"], counted="augment")})
    return write


def start_augment_stats(spark: SparkSession, responses_path: str, catalog: DataFrame, root: str,
                        checkpoint: str, patch: str = CURRENT_PATCH, max_files_per_trigger: int | None = None) -> None:
    """Run the augment report stream over everything available in ``responses_path``."""
    names = NameLookup(catalog, patch)
    stream = file_stream(spark, responses_path, MATCH_RESPONSES, max_files_per_trigger)
    accepted = responses.accepted_documents(stream, patch)
    run_available(accepted.writeStream.foreachBatch(augment_batch(spark, names, root)), checkpoint)


def augment_stats_of_sums(spark: SparkSession, root: str) -> DataFrame:
    """The augment report from the streamed partial sums."""
    releases = Releases(spark, root, AUGMENT_TABLES)
    sums = releases.facts("sums", releases.latest())
    total = sums.groupBy("augment").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return reports.metrics_from_sums(total, ["augment"])


def streaming_augment_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Stream the fetch log into the augment report and return the final report."""
    ws = Workspace(spark, "stream-augments")
    start_augment_stats(spark, table_path(tables_dir, "match_responses"), read_table(spark, tables_dir, "asset_catalog"),
                        ws.table("state"), ws.table("checkpoint"), patch)
    return augment_stats_of_sums(spark, ws.table("state"))


CHAMPION_TABLES = {
    "seen": SEEN_SCHEMA,
    "sums": "champion string, _n bigint, _placed bigint, _placement_sum bigint, _top4 bigint, _top1 bigint, _tier_sum bigint, _tiers bigint",
    "rarity": "unit_name string, unit_rarity bigint",
}


def champion_batch(spark: SparkSession, names: NameLookup, root: str):
    """``foreachBatch`` function: per-champion partial sums and rarity pairs of the batch's new games.

    A game is admitted once, from its earliest landing, so the totals never count a
    game or a batch twice.
    """
    releases = Releases(spark, root, CHAMPION_TABLES)

    def write(batch: DataFrame, epoch_id: int) -> None:
        order = [F.col("ingest_date").asc_nulls_last(), F.col("match_id").asc_nulls_last()]
        games = new_games(releases, batch, doc_match_id(), order)
        keys = boards.loadout_keys(boards.unit_item_rows(games, names))
        sums = reports.placement_sums(keys, ["champion"], extra={"_tier_sum": F.sum("tier"), "_tiers": F.count("tier")})
        admit(releases, games, {"sums": sums, "rarity": boards.unit_rarity(games)})
    return write


def start_champ_stats(spark: SparkSession, docs_path: str, catalog: DataFrame, root: str, checkpoint: str,
                      patch: str = CURRENT_PATCH, max_files_per_trigger: int | None = None) -> None:
    """Run the champion report stream over landed documents."""
    names = NameLookup(catalog, patch)
    stream = file_stream(spark, docs_path, MATCH_DOCS, max_files_per_trigger)
    games = ranked_patch_filter(stream, patch)
    run_available(games.writeStream.foreachBatch(champion_batch(spark, names, root)), checkpoint)


def champ_stats_of_sums(spark: SparkSession, root: str, catalog: DataFrame, patch: str = CURRENT_PATCH) -> DataFrame:
    """The champion report from the streamed partial sums and every rarity seen so far."""
    names = NameLookup(catalog, patch)
    releases = Releases(spark, root, CHAMPION_TABLES)
    release = releases.latest()
    sums = releases.facts("sums", release)
    total = sums.groupBy("champion").agg(*[F.sum(c).alias(c) for c in
                                           ("_n", "_placed", "_placement_sum", "_top4", "_top1", "_tier_sum", "_tiers")])
    rarity = releases.facts("rarity", release).distinct()
    costs = boards.champ_costs(rarity, names).select("champion", F.col("champ_cost").alias("cost"))
    joined = total.join(costs, "champion", "inner")
    return reports.metrics_from_sums(
        joined, ["champion", "cost"],
        extra=[half_up("_tier_sum", "_tiers", scale=0).alias("avg_tier")],
    )


def streaming_champ_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Stream the landed documents into the champion report and return the final report."""
    ws = Workspace(spark, "stream-champions")
    catalog = read_table(spark, tables_dir, "asset_catalog")
    start_champ_stats(spark, table_path(tables_dir, "match_docs"), catalog, ws.table("state"), ws.table("checkpoint"), patch)
    return champ_stats_of_sums(spark, ws.table("state"), catalog, patch)


STREAMING_CHAMP_STATS_SQL = report_plans.CHAMP_STATS_SQL

STREAMING_AUGMENT_STATS_SQL = with_ctes(
    accepted_cte(f"'{CURRENT_PATCH}'"),
    """
games AS (SELECT match_id, arg_min(body, fetched_at) AS body FROM accepted GROUP BY match_id)""",
    """
parts AS (
  SELECT match_id, unnest(from_json(body,
    '{"info": {"participants": [{"placement": "BIGINT", "augments": ["VARCHAR"]}]}}').info.participants) AS p
  FROM games
)""",
    NAMES_CTE.replace("{patch}", CURRENT_PATCH),
    AUGMENTS_CTE,
) + f"""
SELECT augment, {metrics('count(augment)')} FROM augments GROUP BY augment
"""
