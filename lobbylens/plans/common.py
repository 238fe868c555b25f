"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_matches, ranked_patch_filter
from lobbylens.rules import CURRENT_PATCH
from lobbylens.sources.tables import read_table


def ranked_docs(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Ranked documents of ``patch`` in ``tables_dir``'s match_docs, one per game."""
    return ranked_matches(read_table(spark, tables_dir, "match_docs"), patch)


def name_lookup(spark: SparkSession, tables_dir: str, version: str = CURRENT_PATCH) -> NameLookup:
    """Display names of catalog ``version`` in ``tables_dir``'s asset_catalog."""
    return NameLookup(read_table(spark, tables_dir, "asset_catalog"), version)


def ranked_copies(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH) -> DataFrame:
    """Every landed row of a ranked game of ``patch``, copies included.

    For results that are sets (distinct ids, distinct pairs) copies change
    nothing, so these jobs skip the per-game deduplication and its shuffle.
    """
    return ranked_patch_filter(read_table(spark, tables_dir, "match_docs"), patch)
