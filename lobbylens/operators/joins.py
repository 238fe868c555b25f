"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(dim: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint for a dimension whose size was checked; otherwise a normal join side."""
    return F.broadcast(dim) if small else dim


def checked_dimension(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """A table read from fixed-size inputs, and whether it may be broadcast.

    Meant for tables that are cheap to count (catalogs, ladders): counting
    them again is cheaper than caching them.  Tables derived from the growing
    match data are joined without a hint instead, so that adaptive execution
    measures them once they are computed and broadcasts them only below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    return dim, is_small(dim, max_rows)


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   small: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``; ``dim`` is broadcast only when its row count is within bounds.

    Beyond the bound the join falls back to whatever Spark plans: a shuffle
    join that adaptive execution re-plans at runtime, splitting a partition
    that a hot key (such as one very active player) makes much larger than
    the others.
    """
    if small is None:
        dim, small = checked_dimension(dim, max_rows)
    return fact.join(sized_broadcast(dim, small), on, how)
