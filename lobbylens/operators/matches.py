"""Select the ranked matches of a patch, one document per game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions.text import patch_of
from lobbylens.rules import CURRENT_PATCH, PATCH_SUFFIX, RANKED_QUEUE_ID


GAME_ID = "game_id"


def doc_match_id() -> Column:
    """Id of the game a landed document describes (not the id that was requested)."""
    return F.col("metadata.match_id")


def game_id(docs: DataFrame) -> Column:
    """The game id of document rows: the ``game_id`` column when present, else the document's own id."""
    return F.col(GAME_ID) if GAME_ID in docs.columns else doc_match_id()


def with_patch(docs: DataFrame, suffix: str = PATCH_SUFFIX) -> DataFrame:
    """Add ``patch``, derived from ``info.game_version``."""
    return docs.withColumn("patch", patch_of(F.col("info.game_version"), suffix))


def ranked_patch_filter(docs: DataFrame, patch: str = CURRENT_PATCH, queue_id: int = RANKED_QUEUE_ID,
                        suffix: str = PATCH_SUFFIX) -> DataFrame:
    """Keep ranked-queue documents of ``patch``; NULL patches never match.

    The queue test is a plain comparison on a nested field, which the Parquet
    reader receives as a pushed filter.
    """
    return docs.where(F.col("info.queue_id") == F.lit(queue_id)).where(
        patch_of(F.col("info.game_version"), suffix) == F.lit(patch)
    )


def one_doc_per_match(docs: DataFrame, *within: str) -> DataFrame:
    """Keep one landed copy per game (and value of ``within``): the earliest landing, then the smallest requested id.

    Copies of a game share ``metadata.match_id``.  The ``row_number() = 1``
    filter lets Spark drop copies inside each input partition before the
    shuffle on the game id, and only the columns later steps reference are
    carried through it.  The id is kept as the ``game_id`` column that the
    shuffle partitions on, so later per-board groupings (which all include
    the game id) see that rows are already clustered and add no shuffle.
    """
    keyed = docs.withColumn(GAME_ID, doc_match_id())
    order = Window.partitionBy(GAME_ID, *within).orderBy(
        F.col("ingest_date").asc_nulls_last(), F.col("match_id").asc_nulls_last()
    )
    return keyed.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") == 1).drop("_copy")


def ranked_matches(docs: DataFrame, patch: str = CURRENT_PATCH, queue_id: int = RANKED_QUEUE_ID,
                   suffix: str = PATCH_SUFFIX) -> DataFrame:
    """Ranked documents of ``patch``, one per game, with a ``patch`` column."""
    kept = ranked_patch_filter(docs, patch, queue_id, suffix)
    return one_doc_per_match(kept).withColumn("patch", F.lit(patch))


def first_landings(docs: DataFrame) -> DataFrame:
    """Earliest ``ingest_date`` of each game id among ``docs``."""
    return docs.groupBy(doc_match_id().alias("match_id")).agg(F.min("ingest_date").alias("first_ingest_date"))
