"""Jobs on what boards have in common: champion pairs, champion effects, and shifts between patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.operators import meta
from lobbylens.operators.matches import one_doc_per_match, with_patch
from lobbylens.plans.common import name_lookup, ranked_docs
from lobbylens.plans.sql_fragments import CHAMPION_NAME_EXPR, NAMES_CTE, PARTS_CTE, PATCH_EXPR, RANKED_CTE, half_up, with_ctes
from lobbylens.rules import CURRENT_PATCH, PREVIOUS_PATCH, RANKED_QUEUE_ID
from lobbylens.sources.tables import read_table


def _boards(spark: SparkSession, tables_dir: str, patch: str) -> DataFrame:
    return meta.board_champions(ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch))


def champion_pair_synergy(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How much more often than by chance two champions are fielded together, and how such boards place."""
    return meta.champion_pair_synergy(_boards(spark, tables_dir, patch))


def champion_placement_impact(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How much each champion moves a board's placement, the other champions on the board accounted for."""
    return meta.champion_placement_impact(_boards(spark, tables_dir, patch))


def patch_meta_shift(spark: SparkSession, tables_dir: str, old_patch: str = PREVIOUS_PATCH,
                     new_patch: str = CURRENT_PATCH) -> DataFrame:
    """How often and how well every champion, item, trait and augment did before and after a patch change."""
    docs = read_table(spark, tables_dir, "match_docs").where(F.col("info.queue_id") == F.lit(RANKED_QUEUE_ID))
    ranked = one_doc_per_match(with_patch(docs).where(F.col("patch").isin(old_patch, new_patch)), "patch")
    return meta.patch_meta_shift(ranked, old_patch, new_patch, name_lookup(spark, tables_dir, old_patch),
                                 name_lookup(spark, tables_dir, new_patch))


def champion_item_builds(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """How each champion places with each whole set of items that one unit of it carried."""
    return meta.champion_item_builds(ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch))


def composition_cores(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH, percent: int = 2) -> DataFrame:
    """The groups of champions that popular compositions are built around, and how boards with each group place."""
    return meta.composition_cores(_boards(spark, tables_dir, patch), percent)


def top_player_edge(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """What top-ladder players and their opponents field in the same games, and how it places."""
    return meta.top_player_edge(ranked_docs(spark, tables_dir, patch), read_table(spark, tables_dir, "ladder_snapshots"),
                                read_table(spark, tables_dir, "summoner_accounts"), name_lookup(spark, tables_dir, patch))


CHAMPION_PAIR_SYNERGY_SQL = with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE).replace("{patch}", CURRENT_PATCH) + """,
boards AS (SELECT row_number() OVER () AS board, p FROM parts),
fielded AS (
  SELECT DISTINCT board, placement, champion FROM (
    SELECT board, placement, """ + CHAMPION_NAME_EXPR.format(cid="u.character_id", name="n.name") + """ AS champion
    FROM (SELECT board, p.placement AS placement, unnest(p.units) AS u FROM boards)
    LEFT JOIN names n ON n.kind = 'champion' AND n.id = u.character_id)
  WHERE champion IS NOT NULL
),
own AS (SELECT champion, count(*) AS n FROM fielded GROUP BY champion),
pairs AS (
  SELECT a.champion AS champion_a, b.champion AS champion_b, a.placement AS placement
  FROM fielded a JOIN fielded b ON a.board = b.board AND a.champion < b.champion
)
SELECT champion_a, champion_b, count(*) AS boards,
       count(*)::DOUBLE * (SELECT count(*) FROM boards) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift,
""" + f"""
       {half_up('sum(placement)', 'count(placement)')} AS avg_placement,
       {half_up('count(*) FILTER (WHERE placement <= 4)', 'count(*)', multiplier=100)} AS top_4_pct,
       {half_up('count(*) FILTER (WHERE placement = 1)', 'count(*)', multiplier=100)} AS top_1_pct
FROM pairs JOIN own x ON x.champion = champion_a JOIN own y ON y.champion = champion_b
GROUP BY champion_a, champion_b
"""

_PATCH = PATCH_EXPR.format(v="info.game_version")
PATCH_META_SHIFT_SQL = f"""
WITH docs AS (
  SELECT *, {_PATCH} = '{CURRENT_PATCH}' AS is_new FROM match_docs
  WHERE info.queue_id = 1100 AND {_PATCH} IN ('{PREVIOUS_PATCH}', '{CURRENT_PATCH}')
  QUALIFY row_number() OVER (PARTITION BY is_new, metadata.match_id ORDER BY ingest_date NULLS LAST, match_id NULLS LAST) = 1
),
boards AS (SELECT row_number() OVER () AS board, is_new, p FROM (SELECT is_new, unnest(info.participants) AS p FROM docs)),
units AS (SELECT board, unnest(p.units) AS u FROM boards),
assets AS (
  SELECT board, 'champion' AS kind, u.character_id AS id FROM units
  UNION SELECT board, 'item', unnest(u.itemNames) FROM units
  UNION SELECT board, 'trait', t.name FROM (SELECT board, unnest(p.traits) AS t FROM boards) WHERE t.style IS DISTINCT FROM 0
  UNION SELECT board, 'augment', unnest(p.augments) FROM boards
),
sums AS (
  SELECT kind, id, count(*) FILTER (WHERE NOT is_new) AS old_boards, count(*) FILTER (WHERE is_new) AS new_boards,
         {half_up('sum(p.placement) FILTER (WHERE NOT is_new)', 'count(p.placement) FILTER (WHERE NOT is_new)')} AS old_avg_placement,
         {half_up('sum(p.placement) FILTER (WHERE is_new)', 'count(p.placement) FILTER (WHERE is_new)')} AS new_avg_placement
  FROM assets JOIN boards USING (board) WHERE id IS NOT NULL GROUP BY kind, id
),
listed AS (
  SELECT kind, e.id AS id, min(e.name) FILTER (WHERE catalog_version = '{CURRENT_PATCH}') AS new_name,
         min(e.name) FILTER (WHERE catalog_version = '{PREVIOUS_PATCH}') AS old_name
  FROM (SELECT kind, catalog_version, unnest(map_values(data)) AS e FROM asset_catalog) GROUP BY kind, e.id
),
named AS (
  SELECT s.*, coalesce(new_name, old_name) AS found FROM sums s LEFT JOIN listed l ON l.kind = s.kind AND l.id = s.id
),
total AS (SELECT count(*) FILTER (WHERE NOT is_new) AS old_all, count(*) FILTER (WHERE is_new) AS new_all FROM boards)
SELECT kind, id, CASE WHEN kind = 'champion' THEN {CHAMPION_NAME_EXPR.format(cid='id', name='found')} ELSE coalesce(found, id) END AS name,
       old_boards, new_boards, {half_up('old_boards', 'old_all', multiplier=100)} AS old_play_pct,
       {half_up('new_boards', 'new_all', multiplier=100)} AS new_play_pct, old_avg_placement, new_avg_placement,
       round(new_avg_placement - old_avg_placement, 2) AS placement_change
FROM named, total
WHERE kind <> 'item' OR coalesce(found, id) NOT IN ('Empty Bag', 'Unstable Concoction')
"""

_BASE = with_ctes(RANKED_CTE, PARTS_CTE, NAMES_CTE).replace("{patch}", CURRENT_PATCH)
_METRICS = f"""{half_up('sum(placement)', 'count(placement)')} AS avg_placement,
       {half_up('count(*) FILTER (WHERE placement <= 4)', 'count(*)', multiplier=100)} AS top_4_pct,
       {half_up('count(*) FILTER (WHERE placement = 1)', 'count(*)', multiplier=100)} AS top_1_pct"""

CHAMPION_ITEM_BUILDS_SQL = _BASE + f""",
units AS (SELECT row_number() OVER () AS unit, placement, u FROM (SELECT p.placement AS placement, unnest(p.units) AS u FROM parts)),
items AS (
  SELECT unit, coalesce(n.name, item_id) AS item FROM (SELECT unit, unnest(u.itemNames) AS item_id FROM units)
  LEFT JOIN names n ON n.kind = 'item' AND n.id = item_id
),
builds AS (
  SELECT unit, string_agg(item, ' + ' ORDER BY item) AS build, count(*) AS items
  FROM items WHERE item NOT IN ('Empty Bag', 'Unstable Concoction') GROUP BY unit
)
SELECT champion, build, items, {_METRICS}, count(*) AS times_played
FROM (SELECT {CHAMPION_NAME_EXPR.format(cid='u.character_id', name='n.name')} AS champion, build, items, placement
      FROM units JOIN builds USING (unit) LEFT JOIN names n ON n.kind = 'champion' AND n.id = u.character_id)
GROUP BY champion, build, items
"""

# Sets of champions grow by one champion at a time from common ones.
COMPOSITION_CORES_SQL = _BASE.replace("WITH", "WITH RECURSIVE", 1) + f""",
boards AS (SELECT row_number() OVER () AS board, p.placement AS placement, p.units AS units FROM parts),
fielded AS (
  SELECT DISTINCT board, {CHAMPION_NAME_EXPR.format(cid='u.character_id', name='n.name')} AS champion
  FROM (SELECT board, unnest(units) AS u FROM boards) LEFT JOIN names n ON n.kind = 'champion' AND n.id = u.character_id
),
comps AS (SELECT board, list_sort(list(champion)) AS champions FROM fielded WHERE champion IS NOT NULL GROUP BY board),
common AS (
  SELECT [champion] AS core FROM fielded WHERE champion IS NOT NULL GROUP BY champion
  HAVING 100 * count(*) >= 2 * (SELECT count(*) FROM boards)
  UNION ALL
  SELECT core FROM (
    SELECT list_append(core, c) AS core FROM (
      SELECT common.core AS core, unnest(champions) AS c FROM common JOIN comps ON list_has_all(champions, common.core))
    WHERE c > core[-1])
  GROUP BY core HAVING 100 * count(*) >= 2 * (SELECT count(*) FROM boards)
),
cores AS (SELECT core FROM common c WHERE NOT EXISTS (SELECT 1 FROM common d WHERE len(d.core) > len(c.core) AND list_has_all(d.core, c.core)))
SELECT array_to_string(core, ' + ') AS core, len(any_value(cores.core)) AS size, count(*) AS boards,
       {half_up('count(*)', '(SELECT count(*) FROM boards)', multiplier=100)} AS play_pct, {_METRICS}
FROM cores JOIN comps ON list_has_all(champions, core) JOIN boards USING (board) GROUP BY cores.core
"""

TOP_PLAYER_EDGE_SQL = _BASE + f""",
snaps AS (SELECT * FROM ladder_snapshots WHERE region = 'NA1' AND tier IN ('challenger', 'grandmaster')),
tops AS (
  SELECT DISTINCT fetched_on, a.puuid AS puuid
  FROM (SELECT fetched_on, region, unnest(entries).summonerId AS summoner_id FROM snaps) s
  JOIN summoner_accounts a ON a.region = s.region AND a.summoner_id = s.summoner_id
),
players AS (
  SELECT row_number() OVER () AS board, match_id, p,
         (SELECT max(fetched_on) FROM snaps WHERE fetched_on <= (game_datetime AT TIME ZONE 'UTC')::DATE) AS ladder_day
  FROM parts
),
flagged AS (SELECT players.*, t.puuid IS NOT NULL AS top FROM players LEFT JOIN tops t ON t.fetched_on = ladder_day AND t.puuid = p.puuid),
boards AS (SELECT * FROM flagged WHERE match_id IN (SELECT match_id FROM flagged WHERE top)),
units AS (SELECT board, unnest(p.units) AS u FROM boards),
assets AS (
  SELECT board, 'champion' AS kind, u.character_id AS id FROM units
  UNION SELECT board, 'item', unnest(u.itemNames) FROM units
  UNION SELECT board, 'trait', t.name FROM (SELECT board, unnest(p.traits) AS t FROM boards) WHERE t.style IS DISTINCT FROM 0
  UNION SELECT board, 'augment', unnest(p.augments) FROM boards
),
total AS (SELECT count(*) FILTER (WHERE top) AS top_all, count(*) FILTER (WHERE NOT top) AS other_all FROM boards),
found AS (
  SELECT a.kind AS kind, a.id AS id, CASE WHEN a.kind = 'champion' THEN {CHAMPION_NAME_EXPR.format(cid='a.id', name='any_value(n.name)')}
                                          ELSE coalesce(any_value(n.name), a.id) END AS name,
         count(*) FILTER (WHERE top) AS top_boards, count(*) FILTER (WHERE NOT top) AS other_boards,
         {half_up('sum(p.placement) FILTER (WHERE top)', 'count(p.placement) FILTER (WHERE top)')} AS top_avg_placement,
         {half_up('sum(p.placement) FILTER (WHERE NOT top)', 'count(p.placement) FILTER (WHERE NOT top)')} AS other_avg_placement
  FROM assets a JOIN boards USING (board) LEFT JOIN names n ON n.kind = a.kind AND n.id = a.id
  WHERE a.id IS NOT NULL GROUP BY a.kind, a.id
)
SELECT kind, id, name, top_boards, other_boards, {half_up('top_boards', 'top_all', multiplier=100)} AS top_play_pct,
       {half_up('other_boards', 'other_all', multiplier=100)} AS other_play_pct, top_avg_placement, other_avg_placement
FROM found, total WHERE kind <> 'item' OR name NOT IN ('Empty Bag', 'Unstable Concoction')
"""
