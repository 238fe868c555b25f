import hashlib
import math
import random

import numpy as np

from lobbylens.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds, components):
    """Plain k-means over whole numbers, every vector compared with every centroid."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
            if i is not None and v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def rows_of(count, components, values, seed=6):
    """Made-up vectors; few different ``values`` give many equal distances."""
    rng = random.Random(seed)
    rows = [(i, [float(np.float32(rng.choice(values))) for _ in range(components)], "x") for i in range(count)]
    return rows + [(count + i, v, None) for i, v in enumerate(
        [None, [], [0.5] * (components - 1), [None] * components, [float("nan")] * components, [float("inf")] * components,
         [0.0] * components, [0.0] * components, [-0.001] * components])] + [(None, [0.1] * components, "y")]


def test_equals_comparing_with_every_centroid(spark, space):
    for components, values in ((3, [-0.01, 0, 0.004, 0.008]), (8, [i / 100 for i in range(-50, 50)])):
        rows = rows_of(400, components, values)
        assigned, centroids = vector_clusters.cluster_vectors(
            spark.createDataFrame(rows, SCHEMA).repartition(3), space, clusters=30, rounds=3, components=components)
        want, want_centroids = brute_force(rows, 30, 3, components)
        assert centroids == want_centroids
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == want
        facts = vector_clusters.with_cluster_facts(assigned, centroids).collect()
        assert {r["inertia"] for r in facts} == {sum(d for _, d in want.values())}
        for r in facts:
            assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_tree_finds_ties_and_prunes():
    rng = np.random.default_rng(1)
    for spread in (2, 1000):
        centroids = rng.integers(-spread, spread, (200, 2))
        vectors = rng.integers(-spread, spread, (500, 2))
        tree = vector_clusters.VantageTree(centroids)
        compared = []
        squares = tree._squares
        tree._squares = lambda rows, centroid: compared.append(len(rows)) or squares(rows, centroid)
        found, distance = tree.nearest(vectors)
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
        assert sum(compared) < 0.5 * every.size


def test_few_or_no_vectors(spark, space):
    rows = [(7, [1.0, 2.0], None), (8, [1e30, 0.0], None), (7, [1.0, 2.0], None)]
    assigned, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), space, components=2)
    assert centroids == [[256, 512]] * 2
    assert [tuple(r) for r in assigned.collect()] == [(7, 0, 0)] * 2
    assigned, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), space, components=5)
    assert vector_clusters.with_cluster_facts(assigned, centroids).collect() == [] == centroids
