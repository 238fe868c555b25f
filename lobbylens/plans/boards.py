"""Jobs that flatten ranked boards into participant, augment, trait, unit and item rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.time import utc_date
from lobbylens.operators import boards
from lobbylens.plans.common import name_lookup, ranked_copies, ranked_docs
from lobbylens.plans.sql_fragments import (
    AUGMENTS_CTE, COSTS_CTE, EQUIPPED_CTE, LOADOUTS_CTE, NAMES_CTE, PARTS_CTE, RANKED_CTE, TRAITS_CTE,
    UNIT_ITEMS_CTE, CHAMPION_NAME_EXPR, with_ctes,
)
from lobbylens.rules import CURRENT_PATCH


def _ranked_and_names(spark, tables_dir, patch):
    return ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch)


def explode_participants(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """One row per participant of each ranked game, boards as parallel arrays of raw ids."""
    return boards.explode_participants(ranked_docs(spark, tables_dir, patch))


def explode_augments(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """One row per augment pick of a ranked participant, under display names."""
    ranked, names = _ranked_and_names(spark, tables_dir, patch)
    return boards.explode_augments(ranked, names)


def explode_traits(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """One row per trait on each ranked board, name paired with the style at its position."""
    ranked, names = _ranked_and_names(spark, tables_dir, patch)
    return boards.explode_traits(ranked, names)


def label_trait_styles(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Trait rows with style labels and the trait-with-style report key."""
    return boards.label_trait_styles(explode_traits(spark, tables_dir, patch))


def active_traits(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Labelled trait rows that are active (unknown styles included)."""
    return boards.active_traits(label_trait_styles(spark, tables_dir, patch))


def explode_unit_items(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """One row per item copy on each ranked unit, or one empty-item row, under report names."""
    ranked, names = _ranked_and_names(spark, tables_dir, patch)
    return boards.explode_unit_items(ranked, names)


def champion_loadouts(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Per board: each champion and tier with its pooled, sorted items."""
    return boards.champion_loadouts(explode_unit_items(spark, tables_dir, patch))


def equipped_items(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Item copies that count as real equipment."""
    return boards.equipped_items(explode_unit_items(spark, tables_dir, patch))


def unit_rarity(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Distinct raw champion id and rarity pairs over the whole patch."""
    return boards.unit_rarity(ranked_copies(spark, tables_dir, patch))


def champ_costs(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Distinct champion report names and shop costs."""
    names = name_lookup(spark, tables_dir, patch)
    return boards.champ_costs(boards.unit_rarity(ranked_copies(spark, tables_dir, patch)), names)


def attach_champion_cost(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Loadout keys with each matching champion cost; champions without a cost drop out."""
    ranked, names = _ranked_and_names(spark, tables_dir, patch)
    keys = boards.loadout_keys(boards.unit_item_rows(ranked, names))
    # The cost table is a set of pairs, so it is taken from all landed copies without deduplication.
    costs = boards.champ_costs(boards.unit_rarity(ranked_copies(spark, tables_dir, patch)), names)
    return boards.attach_champion_cost(keys, costs).select("match_id", "placement", "champion", "tier", "cost")


def canonical_champion_name(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Report name of every champion id seen on ranked boards."""
    names = name_lookup(spark, tables_dir, patch)
    return boards.canonical_champion_names(ranked_copies(spark, tables_dir, patch), names)


def game_day_loadouts(ranked: DataFrame, names) -> DataFrame:
    """Loadout keys carrying the UTC game day of their match."""
    rows = boards.unit_item_rows(ranked, names, extra={"game_date": utc_date(F.col("info.game_datetime"))})
    return boards.loadout_keys(rows, extra=("game_date",))


def _base(patch: str, *ctes: str) -> str:
    return with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE, *ctes).replace("{patch}", patch)


EXPLODE_PARTICIPANTS_SQL = with_ctes(RANKED_CTE).replace("{patch}", CURRENT_PATCH) + """
SELECT metadata.match_id AS match_id, p.placement AS placement, p.augments AS augments,
       [t.name FOR t IN p.traits] AS trait_names, [t.style FOR t IN p.traits] AS trait_styles,
       [u.character_id FOR u IN p.units] AS unit_names, [u.rarity FOR u IN p.units] AS unit_rarities,
       [u.tier FOR u IN p.units] AS unit_tiers, [u.itemNames FOR u IN p.units] AS unit_items
FROM (SELECT metadata, unnest(info.participants) AS p FROM ranked)
"""

EXPLODE_AUGMENTS_SQL = _base(CURRENT_PATCH, AUGMENTS_CTE) + """
SELECT match_id, placement, augment FROM augments
"""

EXPLODE_TRAITS_SQL = _base(CURRENT_PATCH, TRAITS_CTE) + """
SELECT match_id, placement, position, trait, style_code FROM traits
"""

LABEL_TRAIT_STYLES_SQL = _base(CURRENT_PATCH, TRAITS_CTE) + """
SELECT match_id, placement, trait, style, trait_with_style FROM labelled
"""

ACTIVE_TRAITS_SQL = _base(CURRENT_PATCH, TRAITS_CTE) + """
SELECT match_id, placement, trait, style, trait_with_style FROM labelled WHERE style <> 'No style'
"""

EXPLODE_UNIT_ITEMS_SQL = _base(CURRENT_PATCH, UNIT_ITEMS_CTE) + """
SELECT match_id, placement, champ_name, champ_tier, item FROM unit_items
"""

CHAMPION_LOADOUTS_SQL = _base(CURRENT_PATCH, UNIT_ITEMS_CTE, LOADOUTS_CTE) + """
SELECT match_id, placement, champion, tier, items FROM loadouts
"""

EQUIPPED_ITEMS_SQL = _base(CURRENT_PATCH, UNIT_ITEMS_CTE, EQUIPPED_CTE) + """
SELECT match_id, placement, champ_name, champ_tier, item FROM equipped
"""

UNIT_RARITY_SQL = _base(CURRENT_PATCH, COSTS_CTE) + """
SELECT unit_name, unit_rarity FROM rarity
"""

CHAMP_COSTS_SQL = _base(CURRENT_PATCH, COSTS_CTE) + """
SELECT champion, champ_cost FROM costs
"""

ATTACH_CHAMPION_COST_SQL = _base(CURRENT_PATCH, UNIT_ITEMS_CTE, LOADOUTS_CTE, COSTS_CTE) + """
SELECT l.match_id, l.placement, l.champion, l.tier, c.champ_cost AS cost
FROM loadouts l JOIN costs c ON c.champion = l.champion
"""

CANONICAL_CHAMPION_NAME_SQL = _base(CURRENT_PATCH) + """
SELECT DISTINCT cid AS character_id, """ + CHAMPION_NAME_EXPR.format(cid="cid", name="n.name") + """ AS champion
FROM (SELECT DISTINCT u.character_id AS cid FROM (SELECT unnest(p.units) AS u FROM parts))
LEFT JOIN names n ON n.kind = 'champion' AND n.id = cid
"""
