"""Jobs that find tracked top-ladder players and the matches to fetch for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lobbylens.functions.time import as_date
from lobbylens.operators import discovery
from lobbylens.operators.matches import doc_match_id, ranked_patch_filter
from lobbylens.plans.sql_fragments import RANKED_CTE, with_ctes
from lobbylens.rules import CURRENT_PATCH, HISTORY_LIMIT, LADDER_REGION, LADDER_TIERS
from lobbylens.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2026, 5, 20)


def top_ladder_players(spark: SparkSession, tables_dir: str, region: str = LADDER_REGION,
                       tiers=LADDER_TIERS, fetched_on=DEFAULT_RUN_DATE) -> DataFrame:
    """Summoner ids of the top tiers of one region's ladder on one day, repeats kept."""
    return discovery.top_ladder_players(read_table(spark, tables_dir, "ladder_snapshots"), fetched_on, region, tiers)


def resolve_player_ids(spark: SparkSession, tables_dir: str, region: str = LADDER_REGION,
                       tiers=LADDER_TIERS, fetched_on=DEFAULT_RUN_DATE) -> DataFrame:
    """Global player ids of the top-ladder summoners."""
    players = top_ladder_players(spark, tables_dir, region, tiers, fetched_on)
    return discovery.resolve_player_ids(players, read_table(spark, tables_dir, "summoner_accounts"))


def missing_summoners(spark: SparkSession, tables_dir: str, region: str = LADDER_REGION,
                      tiers=LADDER_TIERS, fetched_on=DEFAULT_RUN_DATE) -> DataFrame:
    """Top-ladder summoners without a resolvable account, reported instead of failing the run."""
    players = top_ladder_players(spark, tables_dir, region, tiers, fetched_on)
    return discovery.missing_summoners(players, read_table(spark, tables_dir, "summoner_accounts"))


def previous_day_window(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, tz: str = "UTC") -> DataFrame:
    """Match-history rows whose game started on the day before ``run_date`` in ``tz``."""
    history = read_table(spark, tables_dir, "match_history")
    return discovery.previous_day_window(history, run_date, tz).select("puuid", "match_id", "played_at")


def player_match_history(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, tz: str = "UTC",
                         limit: int = HISTORY_LIMIT) -> DataFrame:
    """Each tracked player's latest listings of the previous day, at most ``limit``."""
    puuids = resolve_player_ids(spark, tables_dir, fetched_on=as_date(run_date))
    history = read_table(spark, tables_dir, "match_history")
    return discovery.player_match_history(history, puuids, run_date, tz, limit)


def unique_match_ids(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct match ids to fetch, however many tracked players list each."""
    return discovery.unique_match_ids(player_match_history(spark, tables_dir, run_date))


def tracked_player_activity(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                            region: str = LADDER_REGION) -> DataFrame:
    """Per tracked player and day: listed matches and how many are in the ranked lake."""
    # A set of ids needs no per-game deduplication: copies give the same id.
    copies = ranked_patch_filter(read_table(spark, tables_dir, "match_docs"), patch)
    ranked_ids = copies.select(doc_match_id().alias("match_id"))
    return discovery.tracked_player_activity(
        read_table(spark, tables_dir, "summoner_accounts"), read_table(spark, tables_dir, "match_history"),
        ranked_ids, region,
    )


_PLAYERS = """
players AS (
  SELECT region, tier, e.summonerId AS summoner_id, e.leaguePoints AS league_points
  FROM (SELECT region, tier, unnest(entries) AS e FROM ladder_snapshots
        WHERE region = 'NA1' AND tier IN ('challenger', 'grandmaster') AND fetched_on = DATE '{day}')
),
resolved AS (
  SELECT DISTINCT s.summoner_id, a.puuid
  FROM (SELECT DISTINCT region, summoner_id FROM players) s
  JOIN summoner_accounts a ON a.region = s.region AND a.summoner_id = s.summoner_id AND a.puuid IS NOT NULL
)"""

_WINDOW = """
windowed AS (
  SELECT DISTINCT puuid, match_id, played_at FROM match_history
  WHERE played_at >= TIMESTAMPTZ '{start} 00:00:00+00' AND played_at < TIMESTAMPTZ '{end} 00:00:00+00'
),
listed AS (
  SELECT puuid, match_id, played_at FROM windowed
  WHERE puuid IN (SELECT puuid FROM resolved)
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY played_at DESC, match_id ASC) <= 20
)"""


def _fill(sql: str, day: dt.date = DEFAULT_RUN_DATE) -> str:
    return sql.replace("{day}", day.isoformat()).replace(
        "{start}", (day - dt.timedelta(days=1)).isoformat()).replace("{end}", day.isoformat())


TOP_LADDER_PLAYERS_SQL = _fill(with_ctes(_PLAYERS) + "\nSELECT region, tier, summoner_id, league_points FROM players\n")

RESOLVE_PLAYER_IDS_SQL = _fill(with_ctes(_PLAYERS) + "\nSELECT summoner_id, puuid FROM resolved\n")

MISSING_SUMMONERS_SQL = _fill(with_ctes(_PLAYERS) + """
SELECT summoner_id, min(tier) AS tier FROM players p
WHERE NOT EXISTS (SELECT 1 FROM summoner_accounts a
                  WHERE a.region = p.region AND a.summoner_id = p.summoner_id AND a.puuid IS NOT NULL)
GROUP BY region, summoner_id
""")

PREVIOUS_DAY_WINDOW_SQL = _fill("""
SELECT puuid, match_id, played_at AT TIME ZONE 'UTC' AS played_at FROM match_history
WHERE played_at >= TIMESTAMPTZ '{start} 00:00:00+00' AND played_at < TIMESTAMPTZ '{end} 00:00:00+00'
""")

PLAYER_MATCH_HISTORY_SQL = _fill(with_ctes(_PLAYERS, _WINDOW) + "\nSELECT puuid, match_id, played_at AT TIME ZONE 'UTC' AS played_at FROM listed\n")

UNIQUE_MATCH_IDS_SQL = _fill(with_ctes(_PLAYERS, _WINDOW) + """
SELECT match_id, count(DISTINCT puuid) AS tracked_players FROM listed GROUP BY match_id
""")

TRACKED_PLAYER_ACTIVITY_SQL = with_ctes(RANKED_CTE).replace("{patch}", CURRENT_PATCH) + """,
tracked AS (SELECT DISTINCT puuid FROM summoner_accounts WHERE region = 'NA1' AND puuid IS NOT NULL),
rows AS (
  SELECT DISTINCT puuid, match_id, played_at FROM match_history
  WHERE played_at IS NOT NULL AND puuid IN (SELECT puuid FROM tracked)
),
landed AS (SELECT DISTINCT metadata.match_id AS match_id FROM ranked)
SELECT puuid, (played_at AT TIME ZONE 'UTC')::DATE AS play_date, count(DISTINCT r.match_id) AS listed,
       count(DISTINCT CASE WHEN r.match_id IN (SELECT match_id FROM landed) THEN r.match_id END) AS landed
FROM rows r GROUP BY puuid, (played_at AT TIME ZONE 'UTC')::DATE
"""
