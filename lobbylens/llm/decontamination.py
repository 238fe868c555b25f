"""Find the items of a benchmark inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.operators.joins import is_small, sized_broadcast
from lobbylens.sources.workspace import Workspace

WORDS = 5
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _runs(text: Column, size: int, make) -> Column:
    """``make(words, i)`` for the start i of every run of ``size`` words; none in a shorter or null text."""
    starts = lambda w: F.when(F.size(w) >= size, F.sequence(F.lit(1), F.size(w) - F.lit(size - 1))).otherwise(
        F.array().cast("array<int>"))
    # The one-element array binds the words to a variable: they are split once, not once per run.
    return F.transform(F.array(words(text)), lambda w: F.transform(starts(w), lambda i: make(w, i)))[0]


def hashed_shingles(text: Column, size: int = WORDS) -> Column:
    return _runs(text, size, lambda w, i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(size)]))


def shingle_texts(text: Column, size: int = WORDS) -> Column:
    return _runs(text, size, lambda w, i: F.concat_ws(" ", F.slice(w, i, size)))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item_id, hash): the smallest shingle hashes of every item.

    Items are partitioned by size, in powers of two.  A document that holds the
    share ``containment`` of an item's shingles lacks at most
    ``(1 - containment) * size`` of them, so one more than that many minima can't
    all be missing: each partition takes that number for its largest size.
    """
    hashes = F.array_sort(F.array_distinct(hashed_shingles(F.col("text"))))
    sized = items.select("item_id", hashes.alias("hashes")).where(F.size("hashes") > 0)
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    minima = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)).cast("int") + 1
    return sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), minima)).alias("hash")).distinct()


def benchmark_leaks(docs: DataFrame, items: DataFrame, space: Workspace, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) of every document that holds at least that share of an item's five-word shingles.

    The search looks up each shingle of a document among the items' minima
    (``item_sketches``), whatever the length of the document; it misses no pair.
    The pairs found are then verified on the shingles' texts.  The minima, and the
    documents with a hit, are broadcast only if their counted rows are few, and
    joined by a shuffle otherwise.

    Items and documents of fewer than five words, null and empty ones match
    nothing.  Of items that share an item_id each text is checked, and the best
    containment counts; repeated documents give one row.
    """
    items = items.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = saved(item_sketches(items, containment), space, "item-sketches")
    hits = (docs.select("doc_id", F.explode(hashed_shingles(F.col("text"))).alias("hash"))
            .join(sized_broadcast(sketches, is_small(sketches)), "hash")
            .select("doc_id", "item_id").distinct())
    hits = saved(hits, space, "hits")
    wanted = hits.join(items.select("item_id", F.array_distinct(shingle_texts(F.col("text"))).alias("item")), "item_id")
    held = (docs.join(sized_broadcast(hits.select("doc_id").distinct(), is_small(hits)), "doc_id", "left_semi")
            .select("doc_id", F.array_distinct(shingle_texts(F.col("text"))).alias("held")))
    share = F.size(F.array_intersect("item", "held")) / F.size("item")
    return (held.join(wanted, "doc_id").where(F.size("item") > 0)
            .select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= containment - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
