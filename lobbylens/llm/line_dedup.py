"""Drop lines that many documents share, such as menus, banners and licence text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case (ASCII only, so keys don't depend on a locale)."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, space: Workspace, min_documents: int = 5, min_length: int = 40) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) with the text that is left of every document.

    Lines are exploded with their positions and hashed.  A key of at least
    ``min_length`` code points that occurs in at least ``min_documents``
    documents stays only in the document with the largest doc_id among them.
    The count per hash is combined before the shuffle, so a line that is in every
    document costs one row per task.  The positions to drop return to their
    document, where the remaining lines are joined again.

    A null or empty text is one empty line.  A row without a doc_id keeps all its
    lines and counts for none.  Repeated rows of a doc_id count once.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    docs = docs.select("doc_id", lines.alias("lines"))
    keyed = (docs.where("doc_id IS NOT NULL")
             .select("doc_id", F.posexplode("lines").alias("position", "line"))
             .select("doc_id", "position", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("doc_id", "position", F.unhex(F.md5("key")).alias("hash")))
    shared = (keyed.select("doc_id", "hash").distinct().groupBy("hash")
              .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= min_documents))
    dropped = (keyed.join(saved(shared, space, "shared-lines"), "hash").where("doc_id != keeper")
               .groupBy("doc_id").agg(F.collect_set("position").alias("dropped")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")  # by hash, in linear time
    kept = F.transform(stay, lambda i: F.get("lines", i))
    return (docs.join(dropped, "doc_id", "left")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                    F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept")))
