"""Predict the language of documents with a string kernel."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.llm.fingerprints import mix, utf8
from lobbylens.operators.joins import join_dimension

ORDERS = (2, 3, 4)
BUCKETS = 1 << 14
UNKNOWN = "und"
BATCH = 128


def presence(text: str | None) -> np.ndarray:
    """Sorted buckets of the byte n-grams that occur in ``text``; each order of n-gram has buckets of its own."""
    values = np.frombuffer(utf8(" ".join((text or "").lower().split())), np.uint8).astype(np.uint64)
    there = np.zeros(len(ORDERS) * BUCKETS, bool)
    for i, n in enumerate(ORDERS):
        if len(values) >= n:
            codes = values[:len(values) - n + 1]
            for k in range(1, n):
                codes = (codes << np.uint64(8)) | values[k:len(values) - n + 1 + k]
            there[(mix(codes) >> np.uint64(50)).astype(np.int64) + i * BUCKETS] = True
    return np.flatnonzero(there)


def feature_rows(found: list[np.ndarray]) -> np.ndarray:
    """Presence rows scaled so that the product of two rows is their kernel.

    The kernel of two texts is the mean, over the n-gram orders, of the number of
    n-grams they share over the geometric mean of the numbers they have.
    """
    rows = np.zeros((len(found), len(ORDERS) * BUCKETS), np.float32)
    for row, buckets in zip(rows, found):
        for i in range(len(ORDERS)):
            own = buckets[np.searchsorted(buckets, i * BUCKETS):np.searchsorted(buckets, (i + 1) * BUCKETS)]
            row[own] = 1 / np.sqrt(max(len(own), 1) * len(ORDERS))
    return rows


@dataclass
class LanguageModel:
    """One weight column per language over the n-gram buckets, and the languages."""

    weights: np.ndarray
    languages: list[str]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score from 0 to 1) of each text; UNKNOWN for null and for texts without a letter."""
        out = []
        for start in range(0, len(texts), BATCH):
            part = texts[start:start + BATCH]
            scores = feature_rows([presence(x) for x in part]) @ self.weights
            for text, row in zip(part, scores):
                known = text is not None and len(row) and any(map(str.isalpha, text))
                best = int(row.argmax()) if known else -1
                out.append((self.languages[best], float(np.clip((row[best] + 1) / 2, 0, 1))) if known else (UNKNOWN, 0.0))
        return out


def fit(found: list[np.ndarray], labels: list[str], landmarks: int = 400, ridge: float = 1e-2, seed: int = 7) -> LanguageModel:
    """One-versus-rest kernel ridge regression on a Nyström approximation.

    ``landmarks`` training texts are drawn at random.  A text's features are its
    kernels with them, whitened by the landmarks' own kernel matrix.  The kernel is
    a product of presence rows, so landmarks, whitening and regression fold into one
    weight matrix, and scoring is one matrix product per batch.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel(np.zeros((len(ORDERS) * BUCKETS, 0), np.float32), [])
    chosen = np.random.default_rng(seed).permutation(len(found))[:landmarks]
    marks = feature_rows([found[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.concatenate([feature_rows(found[i:i + BATCH]) @ marks.T for i in range(0, len(found), BATCH)]) @ whiten
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(found) * np.eye(features.shape[1]) / 100, features.T @ wanted)
    return LanguageModel((marks.T @ (whiten @ solved)).astype(np.float32), languages)


def train(docs: DataFrame, may_learn: Column, per_language: int = 500, most_languages: int = 200) -> LanguageModel:
    """Fit on at most ``per_language`` labelled documents of each language, drawn by a hash of doc_id.

    The model knows the ``most_languages`` languages with the most documents, ties by name, so
    a column full of odd values can't make it, or the sample, large.
    Only rows where ``may_learn`` holds and ``lang`` and ``text`` are not null are
    read.  The draw sees ids and languages alone; the texts drawn are then reduced
    to their n-gram buckets in tasks, and those reach the driver.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(most_languages)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52))
    # Of a large language, only about four times the rows wanted are sorted.
    likely = (join_dimension(labelled.select("doc_id", "lang", place.alias("place")), sizes, "lang", "inner")
              .where(F.col("place") / F.lit(float(1 << 52)) * F.col("size") <= 4 * per_language))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    drawn = likely.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "found": [presence(x).astype(np.int32).tobytes() for x in batch["text"]]})

    rows = (labelled.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "lang")), "doc_id")
            .select("doc_id", "lang", "text").mapInPandas(reduce, "doc_id long, lang string, found binary").toPandas())
    rows = rows.sort_values(["doc_id", "lang"])
    return fit([np.frombuffer(x, np.int32) for x in rows["found"]], list(rows["lang"]))


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A function that gives, for a text column, a struct of lang_pred and score.

    Used as a column it keeps the other columns of a row without a join.  It is
    marked as not deterministic only so that Spark never computes it twice.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang_pred", "score"])

    return F.pandas_udf(score, "lang_pred string, score double").asNondeterministic()


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    UNKNOWN with score 0 where the text is null, has no letter, or the model knows
    no language.  Ties go to the language that sorts first.
    """
    found = predictor(docs.sparkSession, model)("text").alias("found")
    return docs.select(F.col("doc_id").cast("long"), found).select("doc_id", "found.lang_pred", "found.score")
