"""Landing jobs: the match lake, daily scans, fetch-log ingest, backfill and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.text import patch_of
from lobbylens.functions.time import as_date, utc_date
from lobbylens.operators import audits, discovery, responses, versions
from lobbylens.operators.joins import join_dimension
from lobbylens.operators.matches import ranked_matches
from lobbylens.plans.sql_fragments import PATCH_EXPR, RANKED_CTE, with_ctes
from lobbylens.rules import CURRENT_PATCH, HISTORY_LIMIT, LADDER_REGION, LADDER_TIERS, RETENTION_DAYS
from lobbylens.sources import lake
from lobbylens.sources.tables import read_table
from lobbylens.sources.workspace import Workspace, checkpoint_root

DEFAULT_SCAN_DATE = dt.date(2026, 5, 10)
DEFAULT_INGEST_DATE = dt.date(2026, 5, 26)
DEFAULT_RETENTION_DATE = dt.date(2026, 5, 28)


def write_match_lake(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                     lake_path: str | None = None) -> DataFrame:
    """Land the ranked documents of ``patch``, one per game under its first landing day.

    Into a lake that exists, days are replaced, and a game that an untouched
    day holds stays there.  Returns the lake's partitions with their document counts.
    """
    path = lake_path or Workspace(spark, "match-lake").table("lake")
    docs = ranked_matches(read_table(spark, tables_dir, "match_docs"), patch)
    lake.land_documents(docs, path)
    return lake.partition_counts(lake.read_lake(spark, path), "matches")


def scan_daily_batch(spark: SparkSession, tables_dir: str, ingest_date=DEFAULT_SCAN_DATE) -> DataFrame:
    """The documents landed on one day; the scan reads no other day's rows."""
    return audits.daily_batch_rows(lake.scan_daily_batch(read_table(spark, tables_dir, "match_docs"), ingest_date))


def feed_patch(spark: SparkSession, tables_dir: str, day) -> str | None:
    """The patch that the version feed names for ``day``; None if the feed has no such day."""
    current = versions.patch_on(read_table(spark, tables_dir, "version_feed"), as_date(day)).first()
    return current["patch"] if current else None


def patch_rollover_retention(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RETENTION_DATE,
                             max_age_days: int = RETENTION_DAYS) -> DataFrame:
    """Partitions of the landed documents that retention keeps on ``run_date``, with their rows.

    Kept are those of the patch live on that day, no older than ``max_age_days``;
    all of them, if the feed names no patch.  Nothing is copied or deleted: the
    jobs read the lake through the same filter (``lake.retained``).
    """
    docs = read_table(spark, tables_dir, "match_docs").withColumn("patch", patch_of(F.col("info.game_version")))
    return lake.partition_counts(
        lake.retained(docs, feed_patch(spark, tables_dir, run_date), run_date, max_age_days), "rows")


def backfill_match_lake(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                        lake_path: str | None = None) -> DataFrame:
    """Load every accepted response of the fetch log into the lake at once.

    Each game lands once, from its earliest accepted response, under the UTC
    day of that fetch; a game that the lake holds under another day stays
    there.  Malformed bodies go to ``<lake_path>_corrupt``.  Returns the
    accepted games, landed before or now.
    """
    path = lake_path or Workspace(spark, "backfill").table("lake")
    fetched = read_table(spark, tables_dir, "match_responses")
    lake.overwrite_table(responses.corrupt_responses(fetched), f"{path}_corrupt")
    first = responses.earliest_per_match(responses.accepted_documents(fetched, patch))
    first = first.withColumn("ingest_date", utc_date(F.col("fetched_at")))
    lake.land_documents(first, path)
    return responses.landed_summary(first, extra=["ingest_date"])


def daily_match_ingest(spark: SparkSession, tables_dir: str, run_date=DEFAULT_INGEST_DATE, tz: str = "UTC",
                       region: str = LADDER_REGION, tiers=LADDER_TIERS, limit: int = HISTORY_LIMIT,
                       lake_path: str | None = None, patch: str | None = None) -> DataFrame:
    """One daily run: players, their previous-day matches, fetch results, landed documents.

    Beside the lake, under ``<lake_path>_missing_summoners``, ``_fetch_outcomes``
    and ``_corrupt``, the run writes ladder summoners without an account, the
    outcome of every fetch, and malformed bodies.  The candidate list is a
    ladder's worth of players times ``limit`` matches, so it is joined to the
    growing fetch log behind a size check; the responses found are checkpointed
    and read three times.  ``patch`` defaults to the one the feed names for the day.
    """
    day = as_date(run_date)
    path = lake_path or Workspace(spark, "daily-ingest").table("lake")
    players = discovery.top_ladder_players(read_table(spark, tables_dir, "ladder_snapshots"), day, region, tiers)
    accounts = read_table(spark, tables_dir, "summoner_accounts")
    lake.overwrite_table(discovery.missing_summoners(players, accounts), f"{path}_missing_summoners")
    puuids = discovery.resolve_player_ids(players, accounts)
    listings = discovery.player_match_history(read_table(spark, tables_dir, "match_history"), puuids, day, tz, limit)
    candidates = discovery.unique_match_ids(listings).select("match_id")
    checkpoint_root(spark)
    candidates = candidates.checkpoint()
    fetched = join_dimension(read_table(spark, tables_dir, "match_responses"), candidates, "match_id", "left_semi").checkpoint()
    lake.overwrite_table(responses.triage_responses(fetched), f"{path}_fetch_outcomes")
    lake.overwrite_table(responses.corrupt_responses(fetched), f"{path}_corrupt")
    patch = patch or feed_patch(spark, tables_dir, day)
    accepted = responses.earliest_per_match(responses.accepted_documents(fetched, patch))
    lake.land_documents(accepted.withColumn("ingest_date", F.lit(day)), path)
    landed = lake.scan_daily_batch(lake.read_lake(spark, path), day)
    return landed.select(
        "match_id", "patch", F.col("info.game_datetime").alias("game_datetime"),
        F.col("info.queue_id").alias("queue_id"), audits.n_participants().alias("n_participants"), "ingest_date",
    )


_RANKED = with_ctes(RANKED_CTE).replace("{patch}", CURRENT_PATCH)

WRITE_MATCH_LAKE_SQL = _RANKED + f"""
SELECT '{CURRENT_PATCH}' AS patch, ingest_date, count(*) AS matches FROM ranked GROUP BY ingest_date
"""

SCAN_DAILY_BATCH_SQL = f"""
SELECT match_id, metadata.match_id AS doc_match_id, info.queue_id AS queue_id, info.game_version AS game_version,
       coalesce(len(info.participants), 0) AS n_participants
FROM match_docs WHERE ingest_date = DATE '{DEFAULT_SCAN_DATE.isoformat()}'
"""

PATCH_ROLLOVER_RETENTION_SQL = f"""
WITH cur AS (SELECT min(versions[1]) AS patch FROM version_feed
             WHERE fetched_on = DATE '{DEFAULT_RETENTION_DATE.isoformat()}')
SELECT {PATCH_EXPR.format(v='info.game_version')} AS patch, ingest_date, count(*) AS rows
FROM match_docs
WHERE {PATCH_EXPR.format(v='info.game_version')} = (SELECT patch FROM cur)
  AND ingest_date >= DATE '{DEFAULT_RETENTION_DATE.isoformat()}' - INTERVAL {RETENTION_DAYS} DAY
GROUP BY ALL
"""

# Accepted responses of the fetch log, as parsed by DuckDB's JSON functions.
ACCEPTED_CTE = """
accepted AS (
  SELECT match_id, fetched_at, body, json_extract(body, '$.info.game_version') ->> '$' AS game_version,
         CAST(json_extract(body, '$.info.queue_id') AS BIGINT) AS queue_id,
         CAST(json_array_length(body, '$.info.participants') AS BIGINT) AS n_participants,
         CAST(json_extract(body, '$.info.game_datetime') AS BIGINT) AS game_ms
  FROM match_responses
  WHERE status = 200 AND json_valid(body)
    AND json_extract_string(body, '$.metadata.match_id') = match_id
    AND CAST(json_extract(body, '$.info.queue_id') AS BIGINT) = 1100
    AND """ + PATCH_EXPR.format(v="json_extract_string(body, '$.info.game_version')") + """ = {patch_sql}
)"""


def accepted_cte(patch_sql: str) -> str:
    """The accepted-responses fragment for a patch given as a SQL expression."""
    return ACCEPTED_CTE.replace("{patch_sql}", patch_sql)

BACKFILL_MATCH_LAKE_SQL = with_ctes(accepted_cte(f"'{CURRENT_PATCH}'")) + f"""
SELECT match_id, '{CURRENT_PATCH}' AS patch, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at, min(queue_id) AS queue_id,
       coalesce(arg_min(n_participants, fetched_at), 0) AS n_participants,
       (min(fetched_at) AT TIME ZONE 'UTC')::DATE AS ingest_date
FROM accepted GROUP BY match_id
"""

_D = DEFAULT_INGEST_DATE
_FEED_PATCH = f"(SELECT min(versions[1]) FROM version_feed WHERE fetched_on = DATE '{_D.isoformat()}')"
DAILY_MATCH_INGEST_SQL = with_ctes(accepted_cte(_FEED_PATCH)) + f""",
players AS (
  SELECT DISTINCT region, e.summonerId AS summoner_id
  FROM (SELECT region, unnest(entries) AS e FROM ladder_snapshots
        WHERE region = 'NA1' AND tier IN ('challenger', 'grandmaster') AND fetched_on = DATE '{_D.isoformat()}')
),
puuids AS (
  SELECT DISTINCT a.puuid FROM players p
  JOIN summoner_accounts a ON a.region = p.region AND a.summoner_id = p.summoner_id AND a.puuid IS NOT NULL
),
listed AS (
  SELECT DISTINCT match_id FROM (
    SELECT puuid, match_id, played_at FROM (
      SELECT DISTINCT puuid, match_id, played_at FROM match_history
      WHERE played_at >= TIMESTAMPTZ '{(_D - dt.timedelta(days=1)).isoformat()} 00:00:00+00'
        AND played_at < TIMESTAMPTZ '{_D.isoformat()} 00:00:00+00'
        AND puuid IN (SELECT puuid FROM puuids))
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY played_at DESC, match_id) <= 20)
)
SELECT a.match_id, {_FEED_PATCH} AS patch, arg_min(to_timestamp(a.game_ms / 1000.0), a.fetched_at) AT TIME ZONE 'UTC'
         AS game_datetime, min(a.queue_id) AS queue_id, coalesce(arg_min(a.n_participants, a.fetched_at), 0)
         AS n_participants, DATE '{_D.isoformat()}' AS ingest_date
FROM accepted a WHERE a.match_id IN (SELECT match_id FROM listed)
GROUP BY a.match_id
"""
