"""The steps behind the reports as SQL views in the session's catalog, beside the report tables.

The views read the facts of the latest release (see :mod:`lobbylens.sources.releases`), so newly loaded games show
at once.  Report tables show what was published last.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.metrics import half_up_sql
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_matches
from lobbylens.plans.facts import catalog_lookups
from lobbylens.plans.refresh import FACTS, add_games
from lobbylens.rules import (CHAMPION_ALIASES, CURRENT_PATCH, EMPTY_BAG, INACTIVE_STYLE, MIN_EQUIP_COUNT_EXCLUSIVE, RARITY_COSTS,
                             STYLE_LABELS, TOP_ITEMS_PER_CHAMPION, TOP_PLACEMENT, UNKNOWN_STYLE, UNSTABLE_CONCOCTION, WIN_PLACEMENT)
from lobbylens.sources import lake
from lobbylens.sources.releases import SLOTS, Releases, together
from lobbylens.sources.tables import read_table
from lobbylens.sources.workspace import Workspace


def _case(value: str, results: Mapping, otherwise: str) -> str:
    return f"CASE {value} {' '.join(f'WHEN {k!r} THEN {v!r}' for k, v in results.items())} ELSE {otherwise} END"


def _champion(unit: str, name: str) -> str:
    return _case(f"substring_index({unit}, '_', -1)", CHAMPION_ALIASES, f"coalesce({name}, {unit})")


def _metrics(count: str = "count(*)") -> str:
    share = lambda test: half_up_sql(f"count_if({test})", count, multiplier=100)
    return (f"{half_up_sql('sum(placement)', 'count(placement)')} AS avg_placement, {share(f'placement <= {TOP_PLACEMENT}')} AS top_4_pct, "
            f"{share(f'placement = {WIN_PLACEMENT}')} AS top_1_pct, {count} AS times_played")


# Views over the fact views unit_facts and player_facts and over asset_names.
STAGING = {
    "augments_played_all": """
        SELECT match_id, placement, coalesce(name, augment_id) AS augment
        FROM (SELECT match_id, placement, explode(augments) AS augment_id FROM player_facts)
        LEFT JOIN asset_names ON kind = 'augment' AND id = augment_id""",
    "traits_played_all": "SELECT match_id, placement, trait_names, trait_styles FROM player_facts",
    "champs_played_all": f"""
        SELECT match_id, placement, {_champion('unit_name', 'c.name')} AS champ_name, unit_tier AS champ_tier,
               coalesce(i.name, item_id) AS item
        FROM (SELECT match_id, placement, unit_name, unit_tier, explode_outer(unit_items) AS item_id FROM unit_facts)
        LEFT JOIN asset_names c ON c.kind = 'champion' AND c.id = unit_name
        LEFT JOIN asset_names i ON i.kind = 'item' AND i.id = item_id""",
    "champ_costs": f"""
        SELECT DISTINCT {_champion('unit_name', 'name')} AS champion, {_case('unit_rarity', RARITY_COSTS, 'unit_rarity')} AS champ_cost
        FROM (SELECT DISTINCT unit_name, unit_rarity FROM unit_facts)
        LEFT JOIN asset_names ON kind = 'champion' AND id = unit_name""",
}
INTERMEDIATE = {
    "int_champs_played_all": f"""
        SELECT match_id, placement, champ_name AS champion, champ_tier AS tier, sort_array(collect_list(item)) AS items
        FROM champs_played_all WHERE NOT item <=> '{EMPTY_BAG}' GROUP BY match_id, placement, champ_name, champ_tier""",
    "int_traits_all": f"""
        SELECT match_id, placement, trait, {_case('code', dict(enumerate(STYLE_LABELS)), repr(UNKNOWN_STYLE))} AS style,
               CASE WHEN code BETWEEN 0 AND {len(STYLE_LABELS) - 1} THEN concat(trait, code) ELSE trait END AS trait_with_style
        FROM (SELECT match_id, placement, coalesce(name, trait_names) AS trait, trait_styles AS code
              FROM (SELECT match_id, placement, inline(arrays_zip(trait_names, trait_styles)) FROM traits_played_all)
              LEFT JOIN asset_names ON kind = 'trait' AND id = trait_names)""",
    "int_champ_items": f"""
        SELECT champion, item, equip_count, avg_placement
        FROM (SELECT champ_name AS champion, item, count(*) AS equip_count,
                     {half_up_sql('sum(placement)', 'count(placement)')} AS avg_placement,
                     dense_rank() OVER (PARTITION BY champ_name ORDER BY count(*) DESC) AS item_rank
              FROM champs_played_all WHERE item NOT IN ('{EMPTY_BAG}', '{UNSTABLE_CONCOCTION}') GROUP BY champ_name, item)
        WHERE item_rank <= {TOP_ITEMS_PER_CHAMPION} AND equip_count > {MIN_EQUIP_COUNT_EXCLUSIVE}""",
}
# The report tables as queries on the views.
CORE = {
    "augment_stats": f"SELECT augment, {_metrics('count(augment)')} FROM augments_played_all GROUP BY augment",
    "champ_stats": f"""
        SELECT champion, champ_cost AS cost, {half_up_sql('sum(tier)', 'count(tier)', scale=0)} AS avg_tier, {_metrics()}
        FROM int_champs_played_all JOIN champ_costs USING (champion) GROUP BY champion, champ_cost""",
    "trait_stats": f"""
        SELECT trait, style, {_metrics('count(trait_with_style)')}
        FROM int_traits_all WHERE style <> '{INACTIVE_STYLE}' GROUP BY trait_with_style, trait, style""",
}


def create_views(releases: Releases, database: str, patch: str = CURRENT_PATCH) -> None:
    """Create or replace the views of ``patch`` in ``database``, and point its report tables at the latest release.

    ``<root>/lookups`` holds the catalog names (:func:`catalog_lookups`).  Repeating this changes nothing else.
    """
    spark, root, release = releases.spark, releases.root, releases.latest()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.asset_names AS
        SELECT kind, id, min(name) AS name FROM parquet.`{root}/lookups` WHERE id IS NOT NULL GROUP BY kind, id""")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.latest_release AS SELECT max_by(parts, number) AS parts FROM parquet.`{root}/releases`""")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)  # so that views find each other
    try:
        for name in ("unit_facts", "player_facts"):
            spark.sql(f"""
                CREATE OR REPLACE VIEW {name} AS
                SELECT f.* FROM parquet.`{releases.fact_path(name)}` f JOIN latest_release r ON shiftright(r.parts, f.part) % 2 = 1
                WHERE patch = '{patch}'""")
        for name, query in {**STAGING, **INTERMEDIATE}.items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        for name in CORE:
            path = f"{releases.report_path(name)}/slot={release.number % SLOTS}"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
    finally:
        spark.catalog.setCurrentDatabase(before)


def published(spark: SparkSession, database: str) -> DataFrame:
    """layer, name, kind, rows and distinct games (NULL without match_id) of everything :func:`create_views` publishes."""
    layers = [("staging", "view", STAGING), ("intermediate", "view", INTERMEDIATE), ("core", "table", CORE)]

    def counted(layer: str, kind: str, name: str) -> tuple:
        rows = spark.table(f"{database}.{name}")
        games = F.count_distinct("match_id") if "match_id" in rows.columns else F.lit(None)
        return (layer, name, kind, *rows.agg(F.count(F.lit(1)), games).first())

    found = together([lambda x=(layer, kind, name): counted(*x) for layer, kind, names in layers for name in names], spark)
    return spark.createDataFrame(found, "layer string, name string, kind string, rows long, games long")


def publish_report_views(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH, root: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Load the ranked games of ``patch``, publish the reports, and create the views and tables of every step.

    They lie in ``database`` of the session's catalog, by default a new one.  Returns what was published.
    """
    releases = Releases(spark, root or Workspace(spark, "report-views").path, FACTS)
    catalog = read_table(spark, tables_dir, "asset_catalog")
    lake.overwrite_table(catalog_lookups(catalog, patch), f"{releases.root}/lookups")
    add_games(releases, ranked_matches(read_table(spark, tables_dir, "match_docs"), patch), patch, NameLookup(catalog, patch))
    database = database or f"lobbylens_{uuid.uuid4().hex[:12]}"
    create_views(releases, database, patch)
    return published(spark, database)
