import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import jaccard_join


def brute_force(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        n = min(size, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 2048), (5, 80, 2048), (3, 90, 4)])
def test_equals_brute_force(docs, rows, space, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(docs, space, size, percent).collect()}
    want = brute_force(rows, size, percent)
    assert got == want
    assert len({x[1] for x in want.values()}) < len(want) - 10


def test_pages_of_one_template_are_not_compared_with_each_other(spark, space, monkeypatch):
    """Made-up pages, half of each from one template; every hundredth has a near copy."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 64)
    rng = random.Random(3)
    template = [f"t{i}" for i in range(60)]
    pages = [(i, template + [f"w{rng.randrange(10**9)}" for _ in range(60)]) for i in range(3000)]
    pages += [(10_000 + i, words[:-1] + ["other"]) for i, words in pages[::100]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in pages], "doc_id long, text string")
    members = docs.select("doc_id", F.lit(0).cast("long").alias("family"))
    split = jaccard_join._split_families(docs, members, 5, 80, space).groupBy("family").count().collect()
    assert [r["count"] for r in split] == [2] * 30
    got = jaccard_join.similar_documents(docs, space).where("doc_id != component_id").collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(10_000 + i, i) for i in range(0, 3000, 100)}


def test_groups_are_opened_by_their_bound():
    """Two hundred random sets in chains of near copies, so that the matrix has several groups."""
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        tokens = rng.choice(3000, 60, replace=False).astype(np.uint64)
        for _ in range(5):
            tokens = tokens.copy()
            tokens[rng.integers(60)] = rng.integers(3000)
            sets.append(np.unique(tokens))
    got = jaccard_join.linked(sets, 90)
    rows = [(i, " ".join(f"w{x}" for x in s)) for i, s in enumerate(sets)]
    assert [v[1] for v in brute_force(rows, 1, 90).values()] == got.tolist()


def test_without_rows(none, space):
    assert jaccard_join.similar_documents(none, space).collect() == []
