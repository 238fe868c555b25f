"""Data-quality audits of the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions.text import patch_of
from lobbylens.functions.time import utc_date
from lobbylens.operators.matches import doc_match_id, one_doc_per_match


def n_participants():
    """Participant elements present in a document (0 when the list is missing)."""
    return F.coalesce(F.size("info.participants"), F.lit(0)).cast("bigint")


def extract_patch(docs: DataFrame) -> DataFrame:
    """Each landed row's requested id, game version and derived patch."""
    return docs.select("match_id", F.col("info.game_version").alias("game_version"),
                       patch_of(F.col("info.game_version")).alias("patch"))


def ranked_match_summary(ranked: DataFrame) -> DataFrame:
    """One row per kept game: id, game time, length, participants and first landing day.

    The kept copy of each game is its earliest landing, so its ``ingest_date``
    is the game's first landing day.
    """
    return ranked.select(
        doc_match_id().alias("match_id"), F.col("info.game_datetime").alias("game_datetime"),
        F.col("info.game_length").alias("game_length"), n_participants().alias("n_participants"),
        F.col("ingest_date").alias("first_ingest_date"),
    )


def lobby_size_audit(ranked: DataFrame, lobby_size: int = 8) -> DataFrame:
    """Games whose lobby is not ``lobby_size``, or whose placements are not exactly 1..n."""
    placements = F.col("info.participants.placement")
    present = F.filter(placements, lambda p: p.isNotNull())
    audit = ranked.select(
        doc_match_id().alias("match_id"),
        n_participants().alias("n_participants"),
        (n_participants() - F.coalesce(F.size(present), F.lit(0))).cast("bigint").alias("null_placements"),
        F.coalesce(F.size(F.array_distinct(present)), F.lit(0)).cast("bigint").alias("distinct_placements"),
        F.coalesce(F.array_sort(F.array_distinct(present)), F.array().cast("array<bigint>")).alias("_seen"),
    )
    expected = F.sequence(F.lit(1).cast("bigint"), F.col("n_participants"))
    ok_places = (F.col("n_participants") > 0) & (F.col("_seen") == expected) & \
        (F.coalesce(F.size(present), F.lit(0)) == F.col("n_participants"))
    flagged = audit.where(
        (F.col("n_participants") != F.lit(lobby_size)) | (F.col("null_placements") > 0) | ~ok_places
    )
    return flagged.drop("_seen")


def duplicate_landing_audit(docs: DataFrame) -> DataFrame:
    """Game ids landed more than once, or landed under another requested id."""
    per_doc = docs.groupBy(doc_match_id().alias("doc_match_id")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.countDistinct("ingest_date").alias("distinct_days"),
        F.count_if(~F.col("match_id").eqNullSafe(F.col("metadata.match_id"))).alias("mismatched"),
    )
    return per_doc.where((F.col("landings") > 1) | (F.col("mismatched") > 0))


def late_landing_report(docs: DataFrame) -> DataFrame:
    """Landings per ingest day and days elapsed since the game (UTC)."""
    lag = F.datediff(F.col("ingest_date"), utc_date(F.col("info.game_datetime")))
    return docs.groupBy("ingest_date", lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("landings"))


def patch_queue_volume(docs: DataFrame) -> DataFrame:
    """Distinct games and their participants per patch and queue, over one document per game."""
    one = one_doc_per_match(docs)
    return one.groupBy(patch_of(F.col("info.game_version")).alias("patch"),
                       F.col("info.queue_id").alias("queue_id")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum(n_participants()).alias("participants")
    )


def daily_batch_rows(day_docs: DataFrame) -> DataFrame:
    """Summary columns of one day's landed rows."""
    return day_docs.select(
        "match_id", doc_match_id().alias("doc_match_id"), F.col("info.queue_id").alias("queue_id"),
        F.col("info.game_version").alias("game_version"), n_participants().alias("n_participants"),
    )
