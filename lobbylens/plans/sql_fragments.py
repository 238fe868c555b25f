"""Reference SQL pieces shared by the jobs' reference queries (DuckDB dialect).

Each fragment is a common table expression over the input tables.  The
patch literal and catalog version are filled in with ``str.format``.
"""

from __future__ import annotations

# Patch of a game version: the first "digits.digits" plus ".1", NULL if none.
PATCH_EXPR = (
    "CASE WHEN regexp_matches({v}, '\\d+\\.\\d+') "
    "THEN regexp_extract({v}, '\\d+\\.\\d+') || '.1' END"
)

# Ranked documents of the patch, one per game: the earliest landing, then the smallest requested id.
RANKED_CTE = """
ranked AS (
  SELECT * FROM match_docs
  WHERE info.queue_id = 1100
    AND """ + PATCH_EXPR.format(v="info.game_version") + """ = '{patch}'
  QUALIFY row_number() OVER (
    PARTITION BY metadata.match_id ORDER BY ingest_date NULLS LAST, match_id NULLS LAST) = 1
)"""

# One row per participant element of the ranked documents.
PARTS_CTE = """
parts AS (
  SELECT metadata.match_id AS match_id, info.game_datetime AS game_datetime,
         unnest(info.participants) AS p
  FROM ranked
)"""

# One display name per (kind, id) of the patch's catalog.
NAMES_CTE = """
names AS (
  SELECT kind, e.id AS id, min(e.name) AS name
  FROM (SELECT kind, unnest(map_values(data)) AS e FROM asset_catalog WHERE catalog_version = '{patch}')
  WHERE e.id IS NOT NULL
  GROUP BY kind, e.id
)"""

# Report name of a champion id column.
CHAMPION_NAME_EXPR = (
    "CASE WHEN string_split({cid}, '_')[-1] = 'Akali' THEN 'K/DA Akali' "
    "WHEN string_split({cid}, '_')[-1] = 'TrueDamage' THEN 'True Damage Akali' "
    "ELSE coalesce({name}, {cid}) END"
)

def item_type_expr(item_id: str, name: str) -> str:
    """Type of an item: support items by name, then by the first two parts of the id."""
    return f"""CASE
    WHEN {name} IN ('Aegis of the Legion', 'Zephyr', 'Zeke''s Herald', 'Locket of the Iron Solari',
                    'Shroud of Stillness', 'Obsidian cleaver', 'Chalice of Power', 'Bashee''s Veil',
                    'Virtue of the Martyr', 'Randuin''s Omen', 'Zz''Rot Portal', 'Needlessly Big Gem')
      THEN 'Support Item'
    ELSE CASE array_to_string(string_split({item_id}, '_')[1:2], '_')
      WHEN 'TFT_Item' THEN 'Normal Item' WHEN 'TFT5_Item' THEN 'Radiant Item' WHEN 'TFT7_Item' THEN 'Shimmerscale Item'
      WHEN 'TFT4_Item' THEN 'Ornn Item' WHEN 'TFT9_Item' THEN 'Ornn Item' WHEN 'TFT10_Item' THEN 'Emblem' ELSE 'Other' END
    END"""


# Units with report names, then one row per item copy (or one NULL row), with item names.
UNIT_ITEMS_CTE = """
units AS (
  SELECT match_id, game_datetime, p.placement AS placement, unnest(p.units) AS u FROM parts
),
named_units AS (
  SELECT units.*, """ + CHAMPION_NAME_EXPR.format(cid="u.character_id", name="cn.name") + """ AS champ_name
  FROM units LEFT JOIN names cn ON cn.kind = 'champion' AND cn.id = u.character_id
),
unit_item_ids AS (
  SELECT match_id, game_datetime, placement, u.character_id AS character_id, champ_name, u.tier AS champ_tier,
         unnest(CASE WHEN len(u.itemNames) > 0 THEN u.itemNames ELSE [NULL::VARCHAR] END) AS item_id
  FROM named_units
),
unit_items AS (
  SELECT x.*, coalesce(n.name, x.item_id) AS item
  FROM unit_item_ids x LEFT JOIN names n ON n.kind = 'item' AND n.id = x.item_id
)"""

# Loadouts: Empty Bag rows dropped, then one row per board, champion and tier.
LOADOUTS_CTE = """
loadouts AS (
  SELECT match_id, placement, champ_name AS champion, champ_tier AS tier,
         min(game_datetime) AS game_datetime,
         list_sort(coalesce(list(item) FILTER (WHERE item IS NOT NULL), [])) AS items
  FROM unit_items
  WHERE item IS DISTINCT FROM 'Empty Bag'
  GROUP BY match_id, placement, champ_name, champ_tier
)"""

# Item copies that count as equipment.
EQUIPPED_CTE = """
equipped AS (
  SELECT * FROM unit_items
  WHERE item IS NOT NULL AND item NOT IN ('Empty Bag', 'Unstable Concoction')
)"""

# Trait rows with names and labels.
TRAITS_CTE = """
trait_elems AS (
  SELECT match_id, p.placement AS placement, unnest(p.traits) AS t,
         unnest(range(0, len(p.traits))) AS position
  FROM parts
),
traits AS (
  SELECT match_id, placement, position::INTEGER AS position, coalesce(n.name, t.name) AS trait,
         t.style AS style_code
  FROM trait_elems LEFT JOIN names n ON n.kind = 'trait' AND n.id = t.name
),
labelled AS (
  SELECT match_id, placement, trait,
         CASE style_code WHEN 0 THEN 'No style' WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver'
              WHEN 3 THEN 'Gold' WHEN 4 THEN 'Prismatic' ELSE '-' END AS style,
         CASE WHEN style_code BETWEEN 0 AND 4 THEN trait || style_code::VARCHAR ELSE trait END
           AS trait_with_style
  FROM traits
)"""

# Augment picks with positions and names.
AUGMENTS_CTE = """
aug_elems AS (
  SELECT match_id, p.placement AS placement, unnest(p.augments) AS augment_id,
         unnest(range(1, len(p.augments) + 1)) AS pick
  FROM parts
),
augments AS (
  SELECT match_id, placement, pick::INTEGER AS pick, augment_id, coalesce(n.name, augment_id) AS augment
  FROM aug_elems LEFT JOIN names n ON n.kind = 'augment' AND n.id = augment_id
)"""

# Distinct champion and rarity pairs, and costs under report names.
COSTS_CTE = """
rarity AS (
  SELECT DISTINCT u.character_id AS unit_name, u.rarity AS unit_rarity
  FROM (SELECT unnest(p.units) AS u FROM parts)
),
costs AS (
  SELECT DISTINCT """ + CHAMPION_NAME_EXPR.format(cid="unit_name", name="n.name") + """ AS champion,
         CASE unit_rarity WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 6 THEN 5 ELSE unit_rarity END
           AS champ_cost
  FROM rarity LEFT JOIN names n ON n.kind = 'champion' AND n.id = unit_name
)"""


def half_up(num: str, den: str, scale: int = 2, multiplier: int = 1) -> str:
    """Exact half-up rounding of ``multiplier * num / den`` in integers (NULL when den is 0)."""
    f = 10**scale
    core = f"((({2 * f * multiplier} * ({num}) + ({den})) // nullif(2 * ({den}), 0)))"
    return f"CAST({core} AS BIGINT)" if scale == 0 else f"({core} / {f}.0)"


def metrics(n: str = "count(*)") -> str:
    """The four report metrics over a group; ``n`` is the play count expression."""
    return (
        f"{half_up('sum(placement)', 'count(placement)')} AS avg_placement, "
        f"{half_up('count(*) FILTER (WHERE placement <= 4)', n, multiplier=100)} AS top_4_pct, "
        f"{half_up('count(*) FILTER (WHERE placement = 1)', n, multiplier=100)} AS top_1_pct, "
        f"{n} AS times_played"
    )


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause of the given fragments."""
    return "WITH " + ",".join(ctes)
