import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lobbylens.llm import neighbours


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_recall_ties_and_unusable_vectors(spark, space, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 500)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors *= rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[1000:1400] = vectors[3]  # one vector has very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    got = neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0, space).toPandas()
    asked = np.arange(0, 3000, 20)
    assert sorted(got["query_id"].unique()) == asked.tolist() and set(got.groupby("query_id").size()) == {20}
    exact = vectors.astype(float)
    hits = 0
    for q, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        scores = (exact * exact[q]).sum(1)
        np.testing.assert_allclose(found["score"], scores[found["vec_id"]], rtol=1e-12)
        order = list(zip(-found["score"], found["vec_id"]))
        assert order == sorted(order) and q not in set(found["vec_id"])
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != q][:20]
        hits += len(set(best) & set(found["vec_id"]))
    assert hits / (20 * len(asked)) >= 0.9


def test_recall_beyond_the_sample(spark, space):
    """Twice as many vectors as the index is fitted on, in loose clusters, with the default settings."""
    rng = np.random.default_rng(4)
    count = 2 * neighbours.SAMPLE
    vectors = rng.standard_normal((40, 32))[rng.integers(40, size=count)] + rng.standard_normal((count, 32))
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(count), "embedding": vectors.tolist()}))
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, space).toPandas()
    asked = np.arange(0, count, 100)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    found = got.groupby("query_id")["vec_id"].apply(set)
    assert set(got.groupby("query_id").size()) == {20} and len(found) == len(asked)
    assert np.mean([len(found[q] & set(row)) for q, row in zip(asked, best.tolist())]) / 20 >= 0.9


def test_every_query_gets_all_its_neighbours_from_a_small_table(spark, space):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 32)).astype(np.float32)
    got = neighbours.nearest_neighbours(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]),
                                        F.col("vec_id") % 20 == 0, space).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list).to_dict()
    assert found == {q: np.argsort(-exact[q])[:20].tolist() for q in range(0, 2000, 20)}


def test_few_vectors_and_none(spark, space):
    got = neighbours.nearest_neighbours(table(spark, [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0])]),
                                        F.col("vec_id") == 0, space).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest_neighbours(table(spark, []), F.lit(True), space).collect() == []
