"""Placement report jobs over the ranked boards of a patch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.game import item_type
from lobbylens.operators import boards, reports
from lobbylens.plans.boards import game_day_loadouts
from lobbylens.plans.common import name_lookup, ranked_copies, ranked_docs
from lobbylens.plans.sql_fragments import (
    AUGMENTS_CTE, COSTS_CTE, EQUIPPED_CTE, LOADOUTS_CTE, NAMES_CTE, PARTS_CTE, RANKED_CTE, TRAITS_CTE,
    UNIT_ITEMS_CTE, half_up, item_type_expr, metrics, with_ctes,
)
from lobbylens.rules import CURRENT_PATCH


def _inputs(spark, tables_dir, patch):
    return ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch)


def typed_equipped_items(ranked: DataFrame, names) -> DataFrame:
    """Equipped item copies with the item type of their id (unlisted ids typed by the id)."""
    rows = boards.equipped_items(boards.unit_item_rows(ranked, names))
    return rows.withColumn("item_type", item_type(F.col("item_id"), F.col("item")))


def augment_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Average placement, top-four and win rates and pick count of every augment."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.augment_stats(boards.explode_augments(ranked, names))


def augment_pick_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Augment metrics split by pick order (first, second, third choice)."""
    ranked, names = _inputs(spark, tables_dir, patch)
    picks = names.attach(boards.augment_picks(ranked), "augment", "augment_id", "augment")
    return reports.augment_pick_stats(picks)


def champ_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Cost, typical star level and placement metrics of each champion.

    Computed in one pass over the boards: costs are attached after the
    per-champion aggregation rather than joined to every loadout.
    """
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champ_stats_of_sums(boards.champion_sums_with_costs(boards.unit_item_rows(ranked, names)))


def trait_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics of each active trait and style."""
    ranked, names = _inputs(spark, tables_dir, patch)
    labelled = boards.label_trait_styles(boards.explode_traits(ranked, names))
    return reports.trait_stats(boards.active_traits(labelled))


def trait_style_mix(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How often boards reach each style of each trait, inactive ones included."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.trait_style_mix(boards.label_trait_styles(boards.explode_traits(ranked, names)))


def _item_sums(spark, tables_dir, patch):
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champion_item_sums(boards.equipped_items(boards.unit_item_rows(ranked, names)))


def champion_item_usage(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How often each champion carries each real item, and the mean placement of those copies."""
    return reports.champion_item_usage(_item_sums(spark, tables_dir, patch))


def rank_champion_items(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Each champion's items ranked by equip count, ties sharing a rank."""
    return reports.rank_items(champion_item_usage(spark, tables_dir, patch))


def top_champion_items(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Each champion's top three items by equip count, keeping ties and dropping rare items."""
    return reports.top_champion_items(_item_sums(spark, tables_dir, patch))


def champion_item_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics of every champion and item pair."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champion_item_stats(boards.equipped_items(boards.unit_item_rows(ranked, names)))


def item_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics of every real item, with its item type."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.item_stats(typed_equipped_items(ranked, names))


def item_type_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per item type."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.item_type_stats(typed_equipped_items(ranked, names))


def champion_tier_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per champion and star level."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champion_tier_stats(boards.loadout_keys(boards.unit_item_rows(ranked, names)))


def placement_distribution(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How many of each champion's loadouts finished in each placement."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.placement_distribution(boards.loadout_keys(boards.unit_item_rows(ranked, names)))


def champion_daily_trend(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics of each champion per UTC game day."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champion_daily_trend(game_day_loadouts(ranked, names))


def level_placement_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per final player level on ranked boards."""
    return reports.level_placement_stats(boards.participants(ranked_docs(spark, tables_dir, patch), "placement", "level"))


def placement_profile(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Average end-of-game level, gold, round, eliminations and damage of each placement."""
    players = boards.participants(ranked_docs(spark, tables_dir, patch), "placement", *reports.PROFILE_FIELDS)
    return reports.placement_profile(players)


def champion_item_count_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per champion and number of real items held, to show how much itemizing matters."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.champion_item_count_stats(boards.champion_loadouts(boards.unit_item_rows(ranked, names)))


def champion_star_upgrade_rate(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Share of each champion's loadouts that reach star levels 2 and 3, per cost, to show how attainable upgrades are."""
    ranked, names = _inputs(spark, tables_dir, patch)
    costs = boards.champ_costs(boards.unit_rarity(ranked_copies(spark, tables_dir, patch)), names)
    return reports.champion_star_upgrade_rate(boards.loadout_keys(boards.unit_item_rows(ranked, names)), costs)


def trait_breakpoint_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per trait and number of its units fielded, to find the breakpoints that pay off."""
    ranked, names = _inputs(spark, tables_dir, patch)
    traits = names.attach(boards.trait_rows(ranked), "trait", "trait_id", "trait")
    return reports.trait_breakpoint_stats(traits)


def augment_tier_stats(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Placement metrics per augment tier, comparing the three tiers across augment families."""
    ranked, names = _inputs(spark, tables_dir, patch)
    return reports.augment_tier_stats(boards.explode_augments(ranked, names))


def _base(*ctes: str) -> str:
    return with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE, *ctes).replace("{patch}", CURRENT_PATCH)


AUGMENT_STATS_SQL = _base(AUGMENTS_CTE) + f"""
SELECT augment, {metrics('count(augment)')} FROM augments GROUP BY augment
"""

AUGMENT_PICK_STATS_SQL = _base(AUGMENTS_CTE) + f"""
SELECT augment, pick, {metrics()} FROM augments WHERE augment IS NOT NULL GROUP BY augment, pick
"""

CHAMP_STATS_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE, COSTS_CTE) + f"""
SELECT l.champion, c.champ_cost AS cost, {half_up('sum(tier)', 'count(tier)', scale=0)} AS avg_tier, {metrics()}
FROM loadouts l JOIN costs c ON c.champion = l.champion
GROUP BY l.champion, c.champ_cost
"""

TRAIT_STATS_SQL = _base(TRAITS_CTE) + f"""
SELECT trait, style, {metrics('count(trait_with_style)')}
FROM labelled WHERE style <> 'No style' GROUP BY trait_with_style, trait, style
"""

TRAIT_STYLE_MIX_SQL = _base(TRAITS_CTE) + """
SELECT trait, style, count(*) AS boards,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY trait) AS share
FROM labelled GROUP BY trait, style
"""

_ITEM_SUMS = """
item_sums AS (
  SELECT champ_name AS champion, item, count(*) AS equip_count, sum(placement) AS s, count(placement) AS c
  FROM equipped GROUP BY champ_name, item
)"""

CHAMPION_ITEM_USAGE_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE, _ITEM_SUMS) + """
SELECT champion, item, equip_count, s::DOUBLE / nullif(c, 0) AS avg_placement FROM item_sums
"""

RANK_CHAMPION_ITEMS_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE, _ITEM_SUMS) + """
SELECT champion, item, equip_count, s::DOUBLE / nullif(c, 0) AS avg_placement,
       dense_rank() OVER (PARTITION BY champion ORDER BY equip_count DESC)::INTEGER AS item_rank
FROM item_sums
"""

TOP_CHAMPION_ITEMS_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE, _ITEM_SUMS) + f"""
SELECT champion, item, equip_count, avg_placement FROM (
  SELECT champion, item, equip_count, {half_up('s', 'c')} AS avg_placement,
         dense_rank() OVER (PARTITION BY champion ORDER BY equip_count DESC) AS item_rank
  FROM item_sums)
WHERE item_rank <= 3 AND equip_count > 3
"""

CHAMPION_ITEM_STATS_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE) + f"""
SELECT champ_name AS champion, item, {metrics()} FROM equipped GROUP BY champ_name, item
"""

_TYPED = f"""
typed AS (
  SELECT *, {item_type_expr('item_id', 'item')} AS item_type
  FROM equipped
)"""

ITEM_STATS_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE, _TYPED) + f"""
SELECT item, item_type, {metrics()} FROM typed GROUP BY item, item_type
"""

ITEM_TYPE_STATS_SQL = _base(UNIT_ITEMS_CTE, EQUIPPED_CTE, _TYPED) + f"""
SELECT item_type, {metrics()} FROM typed GROUP BY item_type
"""

CHAMPION_TIER_STATS_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE) + f"""
SELECT champion, tier, {metrics()} FROM loadouts GROUP BY champion, tier
"""

PLACEMENT_DISTRIBUTION_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE) + """
SELECT champion, placement, count(*) AS loadouts,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY champion) AS share
FROM loadouts GROUP BY champion, placement
"""

CHAMPION_DAILY_TREND_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE) + f"""
SELECT champion, (game_datetime AT TIME ZONE 'UTC')::DATE AS game_date, {metrics()}
FROM loadouts GROUP BY champion, (game_datetime AT TIME ZONE 'UTC')::DATE
"""

LEVEL_PLACEMENT_STATS_SQL = _base() + f"""
SELECT p.level AS level, {metrics()} FROM (SELECT p, p.placement AS placement FROM parts) GROUP BY p.level
"""

PLACEMENT_PROFILE_SQL = _base() + f"""
SELECT placement, count(*) AS boards,
       {half_up('sum(p.level)', 'count(p.level)')} AS avg_level,
       {half_up('sum(p.gold_left)', 'count(p.gold_left)')} AS avg_gold_left,
       {half_up('sum(p.last_round)', 'count(p.last_round)')} AS avg_last_round,
       {half_up('sum(p.players_eliminated)', 'count(p.players_eliminated)')} AS avg_players_eliminated,
       {half_up('sum(p.total_damage_to_players)', 'count(p.total_damage_to_players)')} AS avg_total_damage_to_players
FROM (SELECT p, p.placement AS placement FROM parts) GROUP BY placement
"""

CHAMPION_ITEM_COUNT_STATS_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE) + f"""
SELECT champion, len(list_filter(items, lambda x: x <> 'Unstable Concoction'))::INTEGER AS item_count, {metrics()}
FROM loadouts GROUP BY champion, len(list_filter(items, lambda x: x <> 'Unstable Concoction'))
"""

CHAMPION_STAR_UPGRADE_RATE_SQL = _base(UNIT_ITEMS_CTE, LOADOUTS_CTE, COSTS_CTE) + f"""
SELECT l.champion, c.champ_cost AS cost, count(*) AS loadouts,
       {half_up('count(*) FILTER (WHERE tier >= 2)', 'count(*)', multiplier=100)} AS star_2_pct,
       {half_up('count(*) FILTER (WHERE tier >= 3)', 'count(*)', multiplier=100)} AS star_3_pct
FROM loadouts l JOIN costs c ON c.champion = l.champion
GROUP BY l.champion, c.champ_cost
"""

TRAIT_BREAKPOINT_STATS_SQL = _base() + f"""
SELECT coalesce(n.name, t.name) AS trait, t.num_units AS num_units, {metrics()}
FROM (SELECT p.placement AS placement, unnest(p.traits) AS t FROM parts) x
LEFT JOIN names n ON n.kind = 'trait' AND n.id = t.name
GROUP BY coalesce(n.name, t.name), t.num_units
"""

AUGMENT_TIER_STATS_SQL = _base(AUGMENTS_CTE) + f"""
SELECT CASE WHEN regexp_extract(augment, '[a-z ](I{{1,3}})$', 1) <> ''
            THEN length(regexp_extract(augment, '[a-z ](I{{1,3}})$', 1)) END::INTEGER AS tier,
       {metrics()}
FROM augments WHERE augment IS NOT NULL
GROUP BY 1
"""
