"""Landing and lobby audits over the raw match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators import audits
from lobbylens.operators.matches import one_doc_per_match, ranked_patch_filter
from lobbylens.plans.sql_fragments import PATCH_EXPR, RANKED_CTE, with_ctes
from lobbylens.rules import CURRENT_PATCH
from lobbylens.sources.tables import read_table


def extract_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's patch, derived from its free-text game version."""
    return audits.extract_patch(read_table(spark, tables_dir, "match_docs"))


def ranked_current_patch(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """The ranked games of ``patch``, one per game, with their first landing day."""
    kept = ranked_patch_filter(read_table(spark, tables_dir, "match_docs"), patch)
    return audits.ranked_match_summary(one_doc_per_match(kept))


def lobby_size_audit(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Ranked games whose lobby is not eight players or whose placements are not 1..n."""
    kept = ranked_patch_filter(read_table(spark, tables_dir, "match_docs"), patch)
    return audits.lobby_size_audit(one_doc_per_match(kept))


def duplicate_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games landed more than once, or under another game's requested id."""
    return audits.duplicate_landing_audit(read_table(spark, tables_dir, "match_docs"))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the game each landing arrived, per ingest day."""
    return audits.late_landing_report(read_table(spark, tables_dir, "match_docs"))


def patch_queue_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed games per patch and queue."""
    return audits.patch_queue_volume(read_table(spark, tables_dir, "match_docs"))


_RANKED = with_ctes(RANKED_CTE).replace("{patch}", CURRENT_PATCH)

EXTRACT_PATCH_SQL = f"""
SELECT match_id, info.game_version AS game_version, {PATCH_EXPR.format(v='info.game_version')} AS patch
FROM match_docs
"""

RANKED_CURRENT_PATCH_SQL = _RANKED + """
SELECT r.metadata.match_id AS match_id, r.info.game_datetime AT TIME ZONE 'UTC' AS game_datetime, r.info.game_length AS game_length,
       coalesce(len(r.info.participants), 0) AS n_participants,
       (SELECT min(d.ingest_date) FROM match_docs d
        WHERE d.metadata.match_id = r.metadata.match_id AND d.info.queue_id = 1100
          AND """ + PATCH_EXPR.format(v="d.info.game_version") + f""" = '{CURRENT_PATCH}') AS first_ingest_date
FROM ranked r
"""

LOBBY_SIZE_AUDIT_SQL = _RANKED + """
SELECT match_id, n_participants, null_placements, distinct_placements FROM (
  SELECT metadata.match_id AS match_id, coalesce(len(info.participants), 0) AS n_participants,
         coalesce(len(info.participants), 0)
           - coalesce(len(list_filter([p.placement FOR p IN info.participants], lambda x: x IS NOT NULL)), 0)
           AS null_placements,
         coalesce(len(list_distinct([p.placement FOR p IN info.participants])), 0) AS distinct_placements,
         list_sort(list_distinct([p.placement FOR p IN info.participants])) AS seen
  FROM ranked)
WHERE n_participants <> 8 OR null_placements > 0
   OR seen IS DISTINCT FROM range(1, n_participants + 1)
"""

DUPLICATE_LANDING_AUDIT_SQL = """
SELECT metadata.match_id AS doc_match_id, count(*) AS landings, count(DISTINCT ingest_date) AS distinct_days,
       count(*) FILTER (WHERE match_id IS DISTINCT FROM metadata.match_id) AS mismatched
FROM match_docs GROUP BY metadata.match_id
HAVING count(*) > 1 OR count(*) FILTER (WHERE match_id IS DISTINCT FROM metadata.match_id) > 0
"""

LATE_LANDING_REPORT_SQL = """
SELECT ingest_date, (ingest_date - (info.game_datetime AT TIME ZONE 'UTC')::DATE)::INTEGER AS lag_days,
       count(*) AS landings
FROM match_docs GROUP BY ALL
"""

PATCH_QUEUE_VOLUME_SQL = f"""
SELECT {PATCH_EXPR.format(v='info.game_version')} AS patch, info.queue_id AS queue_id, count(*) AS matches,
       CAST(sum(coalesce(len(info.participants), 0)) AS BIGINT) AS participants
FROM (SELECT * FROM match_docs QUALIFY row_number() OVER (
        PARTITION BY metadata.match_id ORDER BY ingest_date NULLS LAST, match_id NULLS LAST) = 1)
GROUP BY ALL
"""
