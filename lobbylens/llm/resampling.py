"""Choose raw documents that read like a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.fingerprints import mix, word_hashes
from lobbylens.llm.storage import saved
from lobbylens.operators.joins import join_dimension
from lobbylens.sources.workspace import Workspace

BUCKETS = 10_000
# A document's weight is its mean log ratio per n-gram times this many n-grams.
REFERENCE_LENGTH = 100


def grams(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of the hashed words and word pairs of ``text``."""
    words = word_hashes(text)
    pairs = mix(words[:-1] + np.uint64(1)) + words[1:]
    return (np.concatenate([words, mix(pairs)]) % np.uint64(buckets)).astype(np.int64)


def _counts(buckets: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                found = np.bincount(grams(text, buckets), minlength=buckets)
                sums[0] += found
                if target:
                    sums[1] += found
        yield pd.DataFrame({"bucket": np.arange(buckets), "raw": sums[0], "target": sums[1]})
    return count


def log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """log p(n-gram | target) - log p(n-gram | all documents) by bucket, each count plus one.

    Every task sums its documents into two arrays of ``buckets`` counts; only
    those are shuffled, and their totals reach the driver.
    """
    marked = join_dimension(docs.select("doc_id", "text"),
                            target_ids.select("doc_id").distinct().withColumn("target", F.lit(True)), "doc_id")
    sums = (marked.select("text", F.col("target").isNotNull().alias("target")).mapInPandas(_counts(buckets), "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(buckets), np.ones(buckets)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _score(ratios: np.ndarray):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (grams(text, len(ratios)) for text in batch["text"])
            weights = [float(ratios[g].mean() * REFERENCE_LENGTH) if len(g) else None for g in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "log_weight": pd.Series(weights, dtype="Float64")})
    return score


def kth_largest(df: DataFrame, value: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest number in a column, exactly, by counting rows in ever finer bins."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1:
        return float("inf")
    while True:
        width = (high - low) / bins
        within = df.where(F.col(value).between(low, high))
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        counts = sorted(within.groupBy(place.alias("place")).agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True)
        for _, n, least, most in counts:
            if k <= n:
                break
            k -= n
        else:
            return low
        if n <= bins:
            rows = df.where(F.col(value).between(least, most)).select(value).collect()
            return sorted((r[0] for r in rows), reverse=True)[k - 1]
        low, high = least, most


def resample(docs: DataFrame, target_ids: DataFrame, space: Workspace, share: float = 0.5, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, log_weight, draw, selected): which documents an importance resample of ``share`` of the corpus takes.

    Two generative models of hashed words and word pairs are counted, one over the
    documents in ``target_ids`` and one over all.  A document's weight is the ratio
    of its probabilities under them, per n-gram, so that length alone neither
    selects nor rejects.  Adding Gumbel noise to the log weight and taking the
    largest sums draws without replacement in proportion to the weights; the noise
    depends on doc_id and ``seed``.

    Documents without words (null, empty or blank) have no weight and are never
    selected.  Without target documents both models agree and the draw is uniform
    but for smoothing.  Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ratios = log_ratios(docs, target_ids, buckets)
    scored = docs.mapInPandas(_score(ratios), "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    scored = saved(scored.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), space, "scored")
    weighted = scored.where("log_weight IS NOT NULL")
    least = kth_largest(weighted, "draw", round(share * weighted.count()))
    return scored.withColumn("selected", F.coalesce(F.col("draw") >= least, F.lit(False)))
