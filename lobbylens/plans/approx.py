"""Approximate reports for quick charts: distinct players, game-length quantiles, champion popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators import approx
from lobbylens.plans.common import name_lookup, ranked_docs
from lobbylens.rules import CURRENT_PATCH
from lobbylens.sources.tables import read_table


def approx_distinct_players(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Estimated distinct players per game day in ranked games of ``patch`` (within 5 %)."""
    return approx.approx_distinct_players(ranked_docs(spark, tables_dir, patch))


def approx_game_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 game length per patch and queue (rank error within 1 %)."""
    return approx.approx_game_length_quantiles(read_table(spark, tables_dir, "match_docs"))


def approx_champion_play_counts(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Estimated units fielded per champion on ranked boards of ``patch``."""
    return approx.approx_champion_play_counts(ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch))
