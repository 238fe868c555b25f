"""Jobs over the fetch log of match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators import responses
from lobbylens.plans.sql_fragments import PATCH_EXPR
from lobbylens.rules import CURRENT_PATCH
from lobbylens.sources.tables import read_table


def triage_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every fetch response by status."""
    return responses.triage_responses(read_table(spark, tables_dir, "match_responses"))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ids that still need a fetch: only retryable attempts so far."""
    return responses.retry_queue(read_table(spark, tables_dir, "match_responses"))


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per UTC day and status, for watching rate limits and lost matches."""
    return responses.response_status_summary(read_table(spark, tables_dir, "match_responses"))


def trace_listed_matches(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """What became of every listed game, so that lost ones can be fetched again."""
    history, fetched, docs = (read_table(spark, tables_dir, t) for t in ("match_history", "match_responses", "match_docs"))
    return responses.trace_listed_matches(history, fetched, docs, patch)


TRIAGE_RESPONSES_SQL = """
SELECT match_id, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN status = 200 THEN 'use' WHEN status = 403 THEN 'skip'
            WHEN status IN (429, 500) THEN 'retry' ELSE 'fatal' END AS outcome
FROM match_responses
"""

RETRY_QUEUE_SQL = """
SELECT match_id, count(*) AS attempts, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM match_responses GROUP BY match_id
HAVING count(*) FILTER (WHERE status NOT IN (429, 500)) = 0
"""

RESPONSE_STATUS_SUMMARY_SQL = """
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, status, count(*) AS responses,
       count(DISTINCT match_id) AS distinct_matches,
       count(*) FILTER (WHERE status = 200 AND NOT json_valid(body)) AS malformed
FROM match_responses GROUP BY ALL
"""

TRACE_LISTED_MATCHES_SQL = f"""
WITH bodies AS (
  SELECT match_id, CASE WHEN json_valid(body) THEN body END AS body FROM match_responses WHERE status = 200
),
documents AS (
  SELECT metadata.match_id AS match_id, info.queue_id AS queue, info.game_version AS version FROM match_docs
  UNION ALL
  SELECT match_id, CAST(json_extract(body, '$.info.queue_id') AS BIGINT), json_extract_string(body, '$.info.game_version')
  FROM bodies WHERE json_extract_string(body, '$.metadata.match_id') = match_id
),
landed AS (
  SELECT match_id, coalesce(bool_or(queue = 1100 AND {PATCH_EXPR.format(v='version')} = '{CURRENT_PATCH}'), false) AS reported,
         coalesce(bool_or(queue = 1100), false) AS ranked
  FROM documents GROUP BY match_id
),
asked AS (
  SELECT match_id, bool_or(status = 200) AS used, bool_or(status = 403) AS skipped,
         bool_or(status NOT IN (200, 403, 429, 500)) AS failed
  FROM match_responses GROUP BY match_id
),
listed AS (SELECT match_id, (min(played_at) AT TIME ZONE 'UTC')::DATE AS played_on FROM match_history GROUP BY match_id)
SELECT h.match_id, played_on,
       CASE WHEN reported THEN 'reported' WHEN ranked THEN 'other patch' WHEN l.match_id IS NOT NULL THEN 'other queue'
            WHEN used THEN 'bad body' WHEN skipped THEN 'skip' WHEN failed THEN 'fatal'
            WHEN a.match_id IS NOT NULL THEN 'retry' ELSE 'never fetched' END AS outcome
FROM listed h LEFT JOIN landed l ON l.match_id = h.match_id LEFT JOIN asked a ON a.match_id = h.match_id
"""
