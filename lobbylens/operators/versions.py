"""Patch detection from the daily version feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.rules import CURRENT_PATCH


def current_patch_by_day(feed: DataFrame) -> DataFrame:
    """The current patch (first listed version, not the largest) of each fetch day."""
    return feed.groupBy("fetched_on").agg(F.min(F.get(F.col("versions"), 0)).alias("patch"))


def detect_patch_change(feed: DataFrame, stored_patch: str | None = CURRENT_PATCH) -> DataFrame:
    """Per fetch day: patch, the previous day's patch (``stored_patch`` first) and whether it changed.

    The feed has one row per day, so ordering it in a single window is cheap.
    """
    daily = current_patch_by_day(feed)
    order = Window.orderBy("fetched_on")
    prev = F.lag("patch", 1).over(order)
    first = F.row_number().over(order) == 1
    with_prev = daily.withColumn("previous", F.when(first, F.lit(stored_patch)).otherwise(prev))
    return with_prev.withColumn("changed", ~F.col("patch").eqNullSafe(F.col("previous")))


def patch_on(feed: DataFrame, day) -> DataFrame:
    """One-row frame with the current patch fetched on ``day``."""
    return current_patch_by_day(feed.where(F.col("fetched_on") == F.lit(day))).select("patch")
