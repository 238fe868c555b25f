"""Team-composition archetypes of ranked boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators import clusters
from lobbylens.plans.common import name_lookup, ranked_docs
from lobbylens.rules import CURRENT_PATCH


def composition_clusters(spark: SparkSession, tables_dir: str, patch: str = CURRENT_PATCH,
                         k: int = clusters.DEFAULT_ARCHETYPES) -> DataFrame:
    """Group ranked boards into ``k`` trait archetypes and report each one's placement metrics."""
    ranked, names = ranked_docs(spark, tables_dir, patch), name_lookup(spark, tables_dir, patch)
    return clusters.composition_clusters(ranked, names, k)
