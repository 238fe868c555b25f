"""Catalog jobs: flatten, classify, resolve board ids to names, audit coverage, format ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.operators import assets, catalog, versions
from lobbylens.plans.common import name_lookup, ranked_docs
from lobbylens.plans.sql_fragments import NAMES_CTE, PARTS_CTE, RANKED_CTE, item_type_expr, with_ctes
from lobbylens.rules import CURRENT_PATCH
from lobbylens.sources.tables import read_table

STORED_PATCH = "31.9.1"


def parse_asset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (kind, version, id, name) row per catalog entry, map keys dropped."""
    return catalog.catalog_entries(read_table(spark, tables_dir, "asset_catalog"))


def classify_items(spark: SparkSession, tables_dir: str, catalog_version: str = CURRENT_PATCH) -> DataFrame:
    """Item type of each item entry of one catalog version."""
    entries = catalog.catalog_entries(read_table(spark, tables_dir, "asset_catalog"))
    items = entries.where((F.col("kind") == "item") & (F.col("catalog_version") == F.lit(catalog_version)))
    return catalog.classify_items(items).select("id", "name", "item_type")


def resolve_display_names(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Every champion, item, trait and augment occurrence on ranked boards with its display name."""
    ranked = ranked_docs(spark, tables_dir, patch)
    return assets.resolve_display_names(assets.asset_occurrences(ranked), name_lookup(spark, tables_dir, patch))


def catalog_coverage(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Board ids that the patch's catalog does not list, with how often each occurs."""
    ranked = ranked_docs(spark, tables_dir, patch)
    return assets.catalog_coverage(assets.asset_occurrences(ranked), name_lookup(spark, tables_dir, patch))


def strip_asset_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board ids of every landed participant without their set or type prefix."""
    return assets.strip_asset_prefixes(read_table(spark, tables_dir, "match_docs"))


def split_camel_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped board ids turned into spaced words."""
    return assets.split_camel_case_ids(read_table(spark, tables_dir, "match_docs"))


def detect_patch_change(spark: SparkSession, tables_dir: str, stored_patch: str = STORED_PATCH) -> DataFrame:
    """Per feed day: the current patch, the one before it, and whether it changed."""
    return versions.detect_patch_change(read_table(spark, tables_dir, "version_feed"), stored_patch)


_ENTRIES = "SELECT kind, catalog_version, unnest(map_values(data)) AS e FROM asset_catalog"

PARSE_ASSET_CATALOG_SQL = f"""
SELECT kind, catalog_version, e.id AS id, e.name AS name FROM ({_ENTRIES})
"""

CLASSIFY_ITEMS_SQL = f"""
SELECT e.id AS id, e.name AS name, {item_type_expr('e.id', 'e.name')} AS item_type
FROM ({_ENTRIES}) WHERE kind = 'item' AND catalog_version = '{CURRENT_PATCH}'
"""

_OCCURRENCES = """,
occ AS (
  SELECT match_id, p.placement AS placement, 'champion' AS kind, u.character_id AS id
    FROM (SELECT match_id, p, unnest(p.units) AS u FROM parts)
  UNION ALL
  SELECT match_id, placement, 'item', id FROM (
    SELECT match_id, p.placement AS placement, unnest(u.itemNames) AS id
    FROM (SELECT match_id, p, unnest(p.units) AS u FROM parts)) WHERE id IS NOT NULL
  UNION ALL
  SELECT match_id, p.placement, 'trait', unnest([t.name FOR t IN p.traits]) FROM parts
  UNION ALL
  SELECT match_id, placement, 'augment', id FROM (
    SELECT match_id, p.placement AS placement, unnest(p.augments) AS id FROM parts) WHERE id IS NOT NULL
)"""

RESOLVE_DISPLAY_NAMES_SQL = with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE).replace("{patch}", CURRENT_PATCH) + \
    _OCCURRENCES + """
SELECT o.match_id, o.placement, o.kind, o.id, coalesce(n.name, o.id) AS name
FROM occ o LEFT JOIN names n ON n.kind = o.kind AND n.id = o.id
"""

CATALOG_COVERAGE_SQL = with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE).replace("{patch}", CURRENT_PATCH) + \
    _OCCURRENCES + """
SELECT o.kind, o.id, count(*) AS occurrences
FROM occ o WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.kind = o.kind AND n.id = o.id)
GROUP BY o.kind, o.id
"""

_STRIP = "string_split({x}, '_')[-1]"
_SPLIT = "regexp_replace(" + _STRIP + ", '([a-z])([A-Z0-9])|([0-9])([a-z])', '\\1\\3 \\2\\4', 'g')"


def _ids_sql(fmt: str) -> str:
    one = fmt.format(x="x")
    return f"""
SELECT match_id, p.placement AS placement,
       [{one} FOR x IN p.augments] AS augments,
       [{fmt.format(x='u.character_id')} FOR u IN p.units] AS unit_names,
       [[{one} FOR x IN u.itemNames] FOR u IN p.units] AS unit_items
FROM (SELECT match_id, unnest(info.participants) AS p FROM match_docs)
"""


STRIP_ASSET_PREFIX_SQL = _ids_sql(_STRIP)
SPLIT_CAMEL_CASE_SQL = _ids_sql(_SPLIT)

DETECT_PATCH_CHANGE_SQL = f"""
SELECT fetched_on, patch,
       CASE WHEN row_number() OVER (ORDER BY fetched_on) = 1 THEN '{STORED_PATCH}'
            ELSE lag(patch) OVER (ORDER BY fetched_on) END AS previous,
       patch IS DISTINCT FROM CASE WHEN row_number() OVER (ORDER BY fetched_on) = 1 THEN '{STORED_PATCH}'
            ELSE lag(patch) OVER (ORDER BY fetched_on) END AS changed
FROM (SELECT fetched_on, min(versions[1]) AS patch FROM version_feed GROUP BY fetched_on)
"""
