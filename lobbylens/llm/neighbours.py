"""Approximate nearest neighbours by largest inner product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

SAMPLE = 8192
MAX_LISTS = 1024
BLOCK = 4096
COLUMNS = 16
CONFIDENCE = 2.1


@dataclass
class Index:
    """What is fitted on the sample: small, and sent to every task."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    norm: float
    sample: np.ndarray
    sample_ids: np.ndarray
    k: int

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with one more dimension that gives them all the same length, rotated.

        With 0 there for queries, the nearest by distance is the largest by inner product.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm - (vectors ** 2).sum(1), 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each row, nearest first."""
        distance = (self.centroids ** 2).sum(1) - 2 * rotated @ self.centroids.T
        return np.argsort(distance, axis=1, kind="stable")[:, :n]


def fit(ids: np.ndarray, sample: np.ndarray, total: int, norm: float, k: int, recall: float, seed: int = 7) -> Index:
    """Rotation, k-means lists and the number of lists to probe.

    The probes are the fewest with which sample vectors find the share ``recall``
    of their ``k`` nearest in the sample.  Over all vectors the nearest are nearer,
    so the share found there is no smaller on like data.
    """
    rng = np.random.default_rng(seed)
    dim = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    index = Index(rotation, np.zeros((1, dim), np.float32), 1, norm, sample, ids, k)
    if not len(sample):
        return index
    points = index.rotated(sample)
    n = int(np.clip(round(np.sqrt(total) / 2), 1, min(MAX_LISTS, len(points))))
    index.centroids = points[rng.permutation(len(points))[:n]]
    for _ in range(10):
        own = index.lists(points, 1)[:, 0]
        sums = np.zeros((n, dim))
        np.add.at(sums, own, points)
        count = np.bincount(own, minlength=n)
        index.centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], index.centroids).astype(np.float32)
    own = index.lists(points, 1)[:, 0]
    tried = rng.permutation(len(sample))[:256]
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -np.inf
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :min(k, max(len(sample) - 1, 1))]
    place = np.argsort(index.lists(index.rotated(sample[tried], query=True), n), axis=1)
    index.probes = int(np.quantile(np.take_along_axis(place, own[nearest], 1), recall, method="higher")) + 1
    return index


def scan(index: Index, candidates: np.ndarray, queries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) positions whose inner product may reach the query's bound.

    Distances grow block of columns by block of columns.  After each block a pair
    is abandoned when its distance so far, scaled to all dimensions, is further
    above the bound than chance allows for a random rotation.  Rows and columns
    without a live pair leave the matrices, so later blocks are smaller.
    """
    c, q = index.rotated(candidates), index.rotated(queries, query=True)
    dim = c.shape[1]
    limit = (queries ** 2).sum(1) + index.norm - 2 * bounds
    limit = limit + 1e-5 * (1 + np.abs(limit))
    qs, cs = np.arange(len(q)), np.arange(len(c))
    distance = np.zeros((len(q), len(c)), np.float32)
    for start in range(0, dim, COLUMNS):
        end = min(start + COLUMNS, dim)
        a, b = q[qs, start:end], c[cs, start:end]
        distance += (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T
        slack = 1.0 if end == dim else (1 + CONFIDENCE / np.sqrt(end)) ** 2 * end / dim
        live = distance <= (limit[qs] * slack)[:, None]
        if end == dim:
            i, j = np.nonzero(live)
            return qs[i], cs[j]
        rows, columns = live.any(1), live.any(0)
        distance = np.where(live, distance, np.float32(np.inf))[np.ix_(rows, columns)]
        qs, cs = qs[rows], cs[columns]
    raise AssertionError("vectors have at least one dimension")


def sample_neighbours(index: Index, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vec_ids, scores) of the k nearest sample vectors of each query, nearest first; ties go to the smaller id."""
    rough = queries @ index.sample.T
    rough[ids[:, None] == index.sample_ids] = -np.inf
    for query, row in zip(queries, rough):
        last = np.partition(row, -index.k)[-index.k] if len(row) > index.k else -np.inf
        # Products of equal vectors may differ in their last digits here.
        near = np.flatnonzero((row >= last - 1e-9 * (1 + abs(last)) if np.isfinite(last) else True) & (row > -np.inf))
        scores = (query * index.sample[near]).sum(1)
        order = np.lexsort((index.sample_ids[near], -scores))[:index.k]
        yield index.sample_ids[near][order], scores[order]


def _best(index: Index, found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """The k best candidates of a block for each query of a block."""
    columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    if found.empty or asked.empty:
        return pd.DataFrame({k: pd.Series(dtype=v) for k, v in columns.items()})
    # Of equal vectors only the k + 1 smallest ids can be in a result.
    found = found.sort_values("vec_id")
    found = found[found.groupby("vector").cumcount() <= index.k]
    vectors = np.frombuffer(b"".join(found["vector"]), float).reshape(len(found), -1)
    queries = np.frombuffer(b"".join(asked["query"]), float).reshape(len(asked), -1)
    ids, query_ids = found["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    parts = []
    for start in range(0, len(queries), 512):
        rows = slice(start, start + 512)
        q, c = scan(index, vectors, queries[rows], asked["bound"].to_numpy()[rows])
        q = q + start
        keep = query_ids[q] != ids[c]
        q, c = q[keep], c[keep]
        score = np.concatenate([np.empty(0), *((queries[q[i:i + BLOCK]] * vectors[c[i:i + BLOCK]]).sum(1)
                                               for i in range(0, len(q), BLOCK))])
        part = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": score})
        part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        parts.append(part[part.groupby("query_id").cumcount() < index.k])
    return pd.concat(parts)


def nearest_neighbours(vectors: DataFrame, is_query: Column, space: Workspace, k: int = 20, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of every row where ``is_query`` holds, by inner product.

    ``vectors`` has vec_id and embedding.  The index (rotation, lists, number of
    lists to probe) is fitted on about SAMPLE vectors chosen by a hash of their id;
    every query is compared with all of them, so it has ``k`` neighbours whichever
    lists it probes, and the last of these is the bound for all other vectors, which
    are looked up in the lists.  Queries and lists meet in blocks of about BLOCK rows,
    so a list that holds a large share of all vectors is spread over many tasks.
    Within a block candidates are scanned adaptively (see ``scan``); scores are then
    exact, in double precision, on the original vectors.

    Vectors that are null, zero, of another length than most, or hold a null or
    non-finite number take no part.  Ties go to the smaller vec_id.  A query with
    fewer than ``k`` candidates gets them all.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
              .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                      is_query.alias("asks"))
              .where(finite).withColumn("squares", squares).where("squares > 0"))
    sizes = usable.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"), F.max("squares").alias("norm"))
    size = sizes.orderBy(F.desc("n"), "dim").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == size["dim"]).select("vec_id", "vector", "asks")
    one_in = max(1, round(size["n"] / SAMPLE))
    sampled = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(one_in)) == 0
    sample = usable.where(sampled).select("vec_id", "vector").toPandas()
    sample = sample.sort_values("vec_id")
    index = fit(sample["vec_id"].to_numpy(), np.array(sample["vector"].tolist(), float).reshape(len(sample), size["dim"]),
                size["n"], size["norm"], k, recall)
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                rows = np.array(part["vector"].tolist(), float)
                own = index.lists(index.rotated(rows), 1)[:, 0]
                probed, bounds = [None] * len(part), np.full(len(part), -np.inf)
                near, scores = [None] * len(part), [None] * len(part)
                asks = np.flatnonzero(part["asks"].fillna(False).to_numpy(bool))
                if len(asks):
                    for i, lists in zip(asks, index.lists(index.rotated(rows[asks], query=True), index.probes)):
                        probed[i] = lists
                    if len(index.sample):
                        for i, found in zip(asks, sample_neighbours(index, part["vec_id"].to_numpy()[asks], rows[asks])):
                            near[i], scores[i] = found
                            if len(scores[i]) == index.k:
                                bounds[i] = scores[i][-1]
                yield pd.DataFrame({"vec_id": part["vec_id"], "vector": [x.tobytes() for x in rows], "own": own,
                                    "probed": probed, "bound": bounds, "near": near, "scores": scores})

    placed = saved(usable.mapInPandas(place, "vec_id long, vector binary, own int, probed array<int>, bound double, "
                                             "near array<long>, scores array<double>"), space, "placed")
    asked = placed.where("probed IS NOT NULL").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "bound",
                                                      F.explode("probed").alias("list"))
    blocks = lambda n: F.ceil(F.col(n) / F.lit(BLOCK)).cast("int")
    found = placed.where(~sampled).select("vec_id", "vector", F.col("own").alias("list"))
    # One row per list, MAX_LISTS at most.
    split = F.broadcast(found.groupBy("list").agg(F.count("*").alias("held"))
                        .join(asked.groupBy("list").agg(F.count("*").alias("asking")), "list")
                        .select("list", blocks("held").alias("c_blocks"), blocks("asking").alias("q_blocks")))
    some = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    found = (found.join(split, "list").withColumn("c", some("vec_id", "c_blocks")).withColumn("q", every("q_blocks"))
             .select("list", "c", "q", "vec_id", "vector"))
    asked = (asked.join(split, "list").withColumn("q", some("query_id", "q_blocks")).withColumn("c", every("c_blocks"))
             .select("list", "c", "q", "query_id", "query", "bound"))
    best = found.groupBy("list", "c", "q").cogroup(asked.groupBy("list", "c", "q")).applyInPandas(
        lambda a, b: _best(shared.value, a, b), "query_id long, vec_id long, score double")
    known = placed.where("near IS NOT NULL").select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip("near", "scores")))
    best = best.union(known)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
