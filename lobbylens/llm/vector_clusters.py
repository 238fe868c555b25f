"""Cluster vectors around centroids that a vantage-point tree finds.

Vectors are turned into whole numbers, so distances and means are exact and every
run gives the same clusters.  Each round builds a vantage-point tree over the centroids on the
driver and broadcasts it; tasks search it for all their vectors and send back one sum per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

LEAF = 4  # centroids that a leaf compares without further pruning
LARGEST = 2**27  # of a component as whole number: squared distances over 64 components then fit 64 bits
BATCH = 4096
SLACK = 1e-9  # relative room for rounded square roots, so that pruning never loses an exact tie


@dataclass
class Node:
    """Centroids that are compared here, and the children with the range of their distances to the first of them."""

    centroids: list[int]
    children: list[tuple[int, float, float]] = field(default_factory=list)


class VantageTree:
    """Finds the nearest of a few thousand centroids; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, np.int64)
        self.nodes: list[Node] = []
        self._build(list(range(len(self.centroids))))

    def _build(self, members: list[int]) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(Node(members))
            return number
        node = Node(members[:1])
        self.nodes.append(node)
        far = np.sqrt(self._squares(self.centroids[members[1:]], members[0]))
        by_distance = np.argsort(far, kind="stable")
        for half in np.array_split(by_distance, 2):
            child = self._build([members[1 + i] for i in half])
            node.children.append((child, float(far[half].min()), float(far[half].max())))
        return number

    def _squares(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        apart = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every vector.

        All vectors search at once, each in its own order: in every step a vector
        visits the open node that may lie nearest to it, until none can hold a
        centroid as near as its best.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.zeros(len(vectors), np.int32)
        least = np.full((len(vectors), len(self.nodes)), np.inf)  # distance to an open node's centroids is at least this
        least[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            open_nodes = least[searching]
            chosen = open_nodes.argmin(axis=1)
            bound = open_nodes[np.arange(len(searching)), chosen]
            reachable = bound <= np.sqrt(best[searching]) * (1 + SLACK) + SLACK
            searching, chosen, bound = searching[reachable], chosen[reachable], bound[reachable]
            for number in np.unique(chosen):
                here = chosen == number
                rows, node = searching[here], self.nodes[number]
                least[rows, number] = np.inf
                for centroid in node.centroids:
                    squares = self._squares(vectors[rows], centroid)
                    nearer = (squares < best[rows]) | ((squares == best[rows]) & (centroid < found[rows]))
                    best[rows[nearer]], found[rows[nearer]] = squares[nearer], centroid
                away = np.sqrt(squares) if node.children else None
                for child, low, high in node.children:
                    least[rows, child] = np.maximum(bound[here], np.maximum(low - away, away - high))
        return found, best


def whole_vectors(vectors: DataFrame, scale: int, components: int) -> DataFrame:
    """(vec_id, whole) of the vectors with this many components, each component x as floor(scale * x).

    Vectors without a vec_id, and those with a null or non-finite component or one that
    reaches LARGEST in whole numbers, are left out.
    """
    value = lambda x: F.floor(x.cast("double") * F.lit(float(scale)))
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * F.lit(float(scale)) < F.lit(float(LARGEST))))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: value(x).cast("int")).alias("whole"))


def _matrix(column: pa.ListArray, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components).astype(np.int64)


def _searched(tree, components: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in given:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                vectors = _matrix(part.column(1), components)
                yield part.column(0), vectors, *tree.value.nearest(vectors)
    return batches


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster; a centroid without vectors stays."""
    count, components = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    searched = _searched(tree, components)

    def sums(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, components + 1), np.int64)  # the last column counts vectors
        for _, part, cluster, _ in searched(given):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            totals[present, :-1] += np.add.reduceat(part[order], first)
            totals[present, -1] += np.bincount(cluster, minlength=count)[present]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), pa.array(totals.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "total"])

    parts = vectors.mapInArrow(sums, "cluster int, total array<long>").select("cluster", F.posexplode("total").alias("place", "part"))
    # One row per cluster and component, whatever the count of vectors.
    added = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r["cluster"], r["place"]): int(r["total"]) for r in added}
    tree.unpersist()
    new = centroids.copy()
    for cluster in range(count):
        if size := totals.get((cluster, components)):
            new[cluster] = [totals[cluster, place] // size for place in range(components)]
    return new


def cluster_vectors(vectors: DataFrame, space: Workspace, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    scale: int = 256, components: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, embedding); returns (vec_id, cluster, distance) and the centroids.

    Components count as floor(``scale`` * x); see :func:`whole_vectors` for the vectors
    that take part.  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, fewer if there are fewer vectors.  Each round assigns every
    vector to its nearest centroid and moves the centroids to the floored means.
    ``distance`` is the squared distance to the final centroid.  Equal distances go to the
    smaller cluster number.  Without vectors both results are empty.
    """
    whole = saved(whole_vectors(vectors, scale, components), space, "whole")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = np.array([r["whole"] for r in whole.orderBy(name, "whole").limit(clusters).collect()], np.int64).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(whole, centroids)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    searched = _searched(whole.sparkSession.sparkContext.broadcast(VantageTree(centroids)), components)

    def assigned(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in searched(given):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return saved(whole.mapInArrow(assigned, "vec_id long, cluster int, distance long"), space, "assigned"), centroids.tolist()


def with_cluster_facts(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add ``cluster_inertia``, ``inertia`` (summed distances of the cluster, of all) and ``centroid_sha256``.

    The digest is that of the centroid's components, joined by commas.  A sum beyond 64 bits is null.
    """
    sums = {r["cluster"]: int(r["total"]) for r in
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda x: x if x < 2**63 else None
    facts = [(i, fits(sums.get(i, 0)), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids)]
    table = assigned.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])
