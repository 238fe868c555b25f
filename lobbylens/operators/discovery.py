"""Find tracked top-ladder players and the matches they played."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions.time import as_date, day_window, utc_date
from lobbylens.operators.joins import join_dimension
from lobbylens.rules import HISTORY_LIMIT, LADDER_REGION, LADDER_TIERS


def top_ladder_players(ladders: DataFrame, fetched_on, region: str = LADDER_REGION,
                       tiers: Sequence[str] = LADDER_TIERS) -> DataFrame:
    """Every entry of the matching snapshots, repeats kept: region, tier, summoner_id, league_points."""
    day = as_date(fetched_on)
    snaps = ladders.where(
        (F.col("region") == F.lit(region)) & F.col("tier").isin(list(tiers)) & (F.col("fetched_on") == F.lit(day))
    )
    return snaps.select("region", "tier", F.inline("entries")).select(
        "region", "tier", F.col("summonerId").alias("summoner_id"), F.col("leaguePoints").alias("league_points")
    )


def _accounts_with_puuid(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("puuid").isNotNull()).select("region", "summoner_id", "puuid")


def ladder_summoners(players: DataFrame) -> DataFrame:
    """Distinct (region, summoner_id) of ladder entries."""
    return players.select("region", "summoner_id").distinct()


def resolve_player_ids(players: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (summoner_id, puuid) found for the ladder's summoners, matched within their region."""
    summoners = ladder_summoners(players)
    found = summoners.join(_accounts_with_puuid(accounts), ["region", "summoner_id"], "inner")
    return found.select("summoner_id", "puuid").distinct()


def missing_summoners(players: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ladder summoners without an account with a player id: summoner_id and its first tier."""
    listed = players.groupBy("region", "summoner_id").agg(F.min("tier").alias("tier"))
    missing = listed.join(_accounts_with_puuid(accounts), ["region", "summoner_id"], "left_anti")
    return missing.select("summoner_id", "tier")


def previous_day_window(history: DataFrame, run_date, tz: str = "UTC") -> DataFrame:
    """History rows whose game started on the day before ``run_date`` in ``tz``.

    The bounds are instants fixed on the driver from the parameters, so the
    filter is a plain range on ``played_at`` that reaches the Parquet reader.
    """
    start, end = day_window(as_date(run_date) - dt.timedelta(days=1), tz)
    return history.where((F.col("played_at") >= F.lit(start)) & (F.col("played_at") < F.lit(end)))


def player_match_history(history: DataFrame, puuids: DataFrame, run_date, tz: str = "UTC",
                         limit: int = HISTORY_LIMIT) -> DataFrame:
    """Each tracked player's latest ``limit`` distinct listings of the previous day.

    The tracked players are a ladder's worth of ids, joined behind a size
    check.  Ranking by ``row_number() <= limit`` lets Spark keep at most
    ``limit`` rows per player in every task before the shuffle, so a player
    listed in a large share of all rows does not overload one task.
    """
    players = puuids.select("puuid").distinct()
    listed = join_dimension(previous_day_window(history, run_date, tz), players, "puuid", "left_semi")
    distinct_rows = listed.select("puuid", "match_id", "played_at").distinct()
    order = Window.partitionBy("puuid").orderBy(F.col("played_at").desc(), F.col("match_id").asc())
    latest = distinct_rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.lit(limit))
    return latest.drop("_rank")


def unique_match_ids(listings: DataFrame) -> DataFrame:
    """Distinct match ids to fetch, with how many tracked players list each."""
    return listings.groupBy("match_id").agg(F.countDistinct("puuid").alias("tracked_players"))


def tracked_player_activity(accounts: DataFrame, history: DataFrame, ranked_ids: DataFrame,
                            region: str = LADDER_REGION) -> DataFrame:
    """Per tracked player and UTC play day: listed matches and those present in the ranked lake.

    Listings are first reduced to distinct (player, day, match) rows with a
    landed flag, then counted; both steps aggregate map-side, so a player with
    a large share of the listings is combined within each task.
    """
    players = accounts.where((F.col("region") == F.lit(region)) & F.col("puuid").isNotNull()).select("puuid").distinct()
    rows = join_dimension(history.where(F.col("played_at").isNotNull()), players, "puuid", "left_semi")
    rows = rows.select("puuid", "match_id", "played_at").distinct()
    landed_ids = ranked_ids.select(F.col("match_id").alias("_landed_id")).distinct()
    flagged = rows.join(landed_ids, F.col("match_id") == F.col("_landed_id"), "left").select(
        "puuid", utc_date(F.col("played_at")).alias("play_date"), "match_id",
        F.col("_landed_id").isNotNull().alias("landed"),
    )
    per_match = flagged.groupBy("puuid", "play_date", "match_id").agg(F.max("landed").alias("landed"))
    return per_match.groupBy("puuid", "play_date").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("landed").alias("landed")
    )
