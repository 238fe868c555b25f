"""Fact-table jobs: flatten the lake, publish reports, refresh lookups, load incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.game import item_type
from lobbylens.operators import boards, catalog, facts, reports
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import first_landings, one_doc_per_match, ranked_matches, ranked_patch_filter
from lobbylens.plans import reports as report_plans
from lobbylens.plans.sql_fragments import PARTS_CTE, PATCH_EXPR, RANKED_CTE, item_type_expr, with_ctes
from lobbylens.rules import ASSET_KINDS, CURRENT_PATCH
from lobbylens.sources import lake
from lobbylens.sources.tables import read_table
from lobbylens.sources.workspace import Workspace, checkpoint_root, path_exists

FACT_TABLES = {
    "unit_facts": "match_id string, placement bigint, unit_name string, unit_tier bigint, unit_items array<string>, ingest_date date",
    "trait_facts": "match_id string, placement bigint, trait_names array<string>, trait_styles array<bigint>, ingest_date date",
    "augment_facts": "match_id string, placement bigint, augments array<string>, ingest_date date",
}
RARITY_SCHEMA = "unit_name string, unit_rarity bigint"
REPORTS = ("augment_stats", "champ_stats", "trait_stats", "top_champion_items")
PARTICIPANT_FACTS_SCHEMA = "match_id string, placement bigint, n_units bigint, load_date date"


def write_fact_tables(ranked: DataFrame, root: str, patch: str) -> DataFrame:
    """Write unit (without rarity), trait and augment facts and the rarity table of one patch.

    ``ranked`` holds the whole patch, one document per game.  Facts are
    partitioned by patch and ingest day, and the patch is replaced whole, so
    a game whose first landing changed leaves no rows behind under another day.
    Other patches stay as they are.  Returns the documents, checkpointed: the
    four writes read those rows instead of deduplicating four times, and a lost
    executor re-reads them rather than recomputing them.
    """
    checkpoint_root(ranked.sparkSession)
    participants_only = ranked.select(
        "game_id", "ingest_date", F.struct(F.col("info.participants").alias("participants")).alias("info"))
    loaded = participants_only.checkpoint(eager=True)
    day = {"ingest_date": F.col("ingest_date")}
    units = facts.unit_facts(loaded, extra=day).drop("unit_rarity")
    for name, rows in zip(FACT_TABLES, (units, facts.trait_facts(loaded, extra=day), facts.augment_facts(loaded, extra=day))):
        lake.overwrite_partition(rows, f"{root}/{name}", "patch", patch, by="ingest_date")
    lake.overwrite_table(boards.unit_rarity(loaded), f"{root}/unit_rarity/patch={patch}")
    return loaded


def flatten_match_facts(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                        facts_root: str | None = None) -> DataFrame:
    """Flatten the ranked documents of ``patch`` into fact tables; returns the unit facts with rarity."""
    root = facts_root or Workspace(spark, "facts").path
    loaded = write_fact_tables(ranked_matches(read_table(spark, tables_dir, "match_docs"), patch), root, patch)
    return facts.unit_facts(loaded).select(
        "match_id", "placement", "unit_name", "unit_tier", "unit_rarity", "unit_items")


def read_facts(spark: SparkSession, facts_root: str, name: str, patch: str) -> DataFrame:
    """One patch's rows of a fact table or of ``unit_rarity``."""
    return spark.read.schema(FACT_TABLES.get(name, RARITY_SCHEMA)).parquet(f"{facts_root}/{name}/patch={patch}")


def build_reports(spark: SparkSession, facts_root: str, names: NameLookup, patch: str) -> dict[str, DataFrame]:
    """The four published reports of ``patch``, computed from its partitions of the fact tables under ``facts_root``."""
    inputs = facts.report_inputs(*[read_facts(spark, facts_root, name, patch) for name in (*FACT_TABLES, "unit_rarity")], names)
    return {
        "augment_stats": reports.augment_stats(inputs["augments"]),
        "champ_stats": reports.champ_stats(inputs["costed_loadouts"]),
        "trait_stats": reports.trait_stats(inputs["active_traits"], ordered=True),
        "top_champion_items": reports.top_champion_items(reports.champion_item_sums(inputs["equipped"])),
    }


def write_reports(built: dict[str, DataFrame], reports_root: str) -> None:
    """Replace each report table in full, rows in the report's published order."""
    for name, df in built.items():
        lake.overwrite_table(reports.order_report(name, df), f"{reports_root}/{name}")


def report_row_counts(spark: SparkSession, reports_root: str, names=REPORTS) -> DataFrame:
    """(report, rows) of the written report tables."""
    parts = [spark.read.parquet(f"{reports_root}/{n}").select(F.lit(n).alias("report")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))


def publish_reports(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Flatten, then rebuild the four report tables from the fact tables once all facts are written."""
    ws = Workspace(spark, "publish")
    ranked = ranked_matches(read_table(spark, tables_dir, "match_docs"), patch)
    write_fact_tables(ranked, ws.table("facts"), patch)
    names = NameLookup(read_table(spark, tables_dir, "asset_catalog"), patch)
    write_reports(build_reports(spark, ws.table("facts"), names, patch), ws.table("reports"))
    return report_row_counts(spark, ws.table("reports"))


def catalog_lookups(catalog_table: DataFrame, version: str) -> DataFrame:
    """kind, id, name, item_type (items only) of every entry of one catalog version."""
    entries = catalog.catalog_entries(catalog_table.where(F.col("catalog_version") == F.lit(version)))
    typed = F.when(F.col("kind") == "item", item_type(F.col("id"), F.col("name")))
    return entries.select("kind", "id", "name", typed.alias("item_type"))


def refresh_catalog_lookups(spark: SparkSession, tables_dir: str, catalog_version: str = CURRENT_PATCH,
                            lookups_root: str | None = None) -> DataFrame:
    """Write one id-to-name table per asset kind, each replaced in full; returns their rows."""
    root = lookups_root or Workspace(spark, "lookups").path
    lookups = catalog_lookups(read_table(spark, tables_dir, "asset_catalog"), catalog_version)
    for kind in ASSET_KINDS:
        lake.overwrite_table(lookups.where(F.col("kind") == F.lit(kind)), f"{root}/{kind}_id_to_name")
    parts = [spark.read.parquet(f"{root}/{kind}_id_to_name") for kind in ASSET_KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_match_load(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                           facts_root: str | None = None) -> DataFrame:
    """Add the ranked games not loaded yet to the participant facts, each once, partitioned by first ingest day.

    The table itself records progress: a run looks up which landed games it
    lacks, and rewrites the days on which those first landed, all in one pass.
    Loading day by day, several days at once, a finished day again with late
    games, or restarting after a failure gives the same rows.
    """
    table = f"{facts_root or Workspace(spark, 'incremental').path}/participants"
    ranked = ranked_patch_filter(read_table(spark, tables_dir, "match_docs"), patch).where("ingest_date IS NOT NULL")
    landed = first_landings(ranked)
    if path_exists(spark, table):
        loaded = spark.read.schema(PARTICIPANT_FACTS_SCHEMA).parquet(table).select("match_id").distinct()
        landed = landed.join(loaded, "match_id", "left_anti")
    # One entry per ingest day.
    days = [r[0] for r in landed.select("first_ingest_date").distinct().collect()]
    games = one_doc_per_match(ranked).where(F.col("ingest_date").isin(days))
    rows = boards.participants(games, "placement", "units", extra={"load_date": F.col("ingest_date")}).select(
        "match_id", "placement", F.coalesce(F.size("units"), F.lit(0)).cast("bigint").alias("n_units"), "load_date")
    if days:
        lake.overwrite_games(rows, table, F.col("match_id"), ("load_date",))
    elif not path_exists(spark, table):
        return rows.select("match_id", "placement", F.col("load_date").alias("first_ingest_date"), "n_units")
    facts_table = spark.read.schema(PARTICIPANT_FACTS_SCHEMA).parquet(table)
    return facts_table.select("match_id", "placement", F.col("load_date").alias("first_ingest_date"), "n_units")


_BASE = with_ctes(RANKED_CTE, PARTS_CTE).replace("{patch}", CURRENT_PATCH)

FLATTEN_MATCH_FACTS_SQL = _BASE + """
SELECT match_id, placement, u.character_id AS unit_name, u.tier AS unit_tier, u.rarity AS unit_rarity,
       u.itemNames AS unit_items
FROM (SELECT match_id, p.placement AS placement, unnest(p.units) AS u FROM parts)
"""

PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({getattr(report_plans, name.upper() + '_SQL')})) AS rows"
    for name in REPORTS
)

REFRESH_CATALOG_LOOKUPS_SQL = f"""
SELECT kind, e.id AS id, e.name AS name,
       CASE WHEN kind = 'item' THEN {item_type_expr('e.id', 'e.name')} END AS item_type
FROM (SELECT kind, unnest(map_values(data)) AS e FROM asset_catalog WHERE catalog_version = '{CURRENT_PATCH}')
"""

INCREMENTAL_MATCH_LOAD_SQL = with_ctes(RANKED_CTE).replace("{patch}", CURRENT_PATCH) + f""",
first AS (
  SELECT metadata.match_id AS match_id, min(ingest_date) AS first_ingest_date FROM match_docs
  WHERE info.queue_id = 1100 AND """ + PATCH_EXPR.format(v="info.game_version") + f""" = '{CURRENT_PATCH}'
  GROUP BY metadata.match_id
)
SELECT r.metadata.match_id AS match_id, p.placement AS placement, f.first_ingest_date,
       coalesce(len(p.units), 0) AS n_units
FROM (SELECT metadata, unnest(info.participants) AS p FROM ranked) r
JOIN first f ON f.match_id = r.metadata.match_id
"""
