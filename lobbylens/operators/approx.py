"""Approximate counts and quantiles from mergeable sketches.

Each estimate is a partial sketch per task merged after a small shuffle, so
the cost is one pass over the data whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions.text import patch_of
from lobbylens.functions.time import utc_date
from lobbylens.operators.boards import name_champions
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import one_doc_per_match

# Relative standard error of the distinct-player sketch; the reported bound is 5 %.
PLAYERS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy; the reported bound is n / 100.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(ranked: DataFrame, rsd: float = PLAYERS_RSD) -> DataFrame:
    """Estimated distinct non-NULL player ids per UTC game day; 0 for a day of empty lobbies only."""
    players = ranked.select(
        utc_date(F.col("info.game_datetime")).alias("game_date"),
        F.explode_outer("info.participants.puuid").alias("puuid"),
    )
    return players.groupBy("game_date").agg(
        F.approx_count_distinct("puuid", rsd).cast("double").alias("players_estimate")
    )


def approx_game_length_quantiles(docs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile game length per patch and queue, one document per game."""
    games = one_doc_per_match(docs).select(
        patch_of(F.col("info.game_version")).alias("patch"), F.col("info.queue_id").alias("queue_id"),
        F.col("info.game_length").alias("game_length"),
    ).where(F.col("game_length").isNotNull())
    q = F.percentile_approx("game_length", [0.5, 0.9, 0.99], accuracy)
    return games.groupBy("patch", "queue_id").agg(q.alias("_q")).select(
        "patch", "queue_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_champion_play_counts(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """Units per champion report name.

    Units are counted per champion id inside each task, so only a row per id is
    shuffled.  That is cheaper than any sketch of unit keys, and exact.
    """
    units = ranked.select(F.explode("info.participants.units").alias("units")).select(
        F.explode("units.character_id").alias("character_id"))
    named = name_champions(units.groupBy("character_id").agg(F.count("*").alias("n")), names, name_col="champion")
    return named.groupBy("champion").agg(F.sum("n").cast("double").alias("units_estimate"))
