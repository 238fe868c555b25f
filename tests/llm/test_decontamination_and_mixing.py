import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import decontamination, mixing

from .conftest import SCHEMA, prose


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_brute_force(spark, rows, space):
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([5, 8, 14, 30, 33, 60, 64, 65])] + [(50, None), (51, "of the"), (50, "")]
    texts = []
    for i, (_, item) in enumerate(items[:8] * 3):
        words = item.upper().split()
        for _ in range(i // 8):
            words[rng.randrange(len(words))] = "other"
        texts.append((10_000 + i, prose(rng, 500) + "\n" + "!! ".join(words) + "\n" + prose(rng, 300), None, None, None))
    docs = spark.createDataFrame(rows + texts + texts[:2], SCHEMA)
    want = {}
    for item_id, item in items:
        own = shingles(item)
        for doc_id, text, *_ in rows + texts:
            share = len(own & shingles(text)) / len(own) if own else 0
            if share >= 0.8:
                want[doc_id, item_id] = pytest.approx(share)
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), space).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want) > 12


def test_leaks_without_rows(spark, docs, none, space):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(docs, items, space).collect() == []
    assert decontamination.benchmark_leaks(none, items, space).collect() == []


def test_raking_meets_every_marginal():
    rng = np.random.default_rng(4)
    cells = pd.DataFrame({"a": np.repeat(list("xyz"), 4), "b": list("klmn") * 3, "tokens": rng.integers(1, 1000, 12)})
    targets = {"a": pd.Series({"x": 0.2, "y": 0.5, "z": 0.3}), "b": pd.Series({"k": 0.1, "l": 0.2, "m": 0.3, "n": 0.4})}
    cells["w"] = mixing.rake(cells, "tokens", targets)
    for column, shares in targets.items():
        np.testing.assert_allclose(cells.groupby(column)["w"].sum(), shares, atol=1e-5)


def test_sample_follows_the_targets(spark):
    """Made-up documents, nine in ten from one source."""
    rng = random.Random(6)
    rows = [(i, "word " * rng.randint(5, 20), rng.choice(["en", None]), "big" if i % 10 else "small", i * 7) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "probability").withColumn("n_tokens", F.lit("own"))
    got = mixing.mix_to_targets(docs, {}, targets={"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.3, None: 0.7}})
    assert got.columns == [*docs.columns, "mix"]
    assert got.where("probability != doc_id * 7 OR n_tokens != 'own'").count() == 0
    got = got.select("source", "lang", "mix.n_tokens").toPandas()
    share = lambda by: got.groupby(by, dropna=False)["n_tokens"].sum() / got["n_tokens"].sum()
    assert abs(share("source")["small"] - 0.5) < 0.04 and abs(share("lang")["en"] - 0.3) < 0.04
    named = docs.limit(50).withColumn("mix", F.lit(3)).withColumn("topic", F.lit("given"))
    kept = mixing.mix_to_targets(named, {})
    assert kept.columns == named.columns and kept.where("mix != 3 OR topic != 'given'").count() == 0 < kept.count()


def test_a_rare_source_stays_whole_and_takes_nothing_from_the_others(spark):
    """Made-up documents: two large sources, and one document of a third."""
    rows = [(i, "word " * 10, "en", "big" if i % 4 else "small", 0) for i in range(8_000)] + [(9_000, "word " * 10, "en", "rare", 0)]
    got = mixing.mix_to_targets(spark.createDataFrame(rows, SCHEMA), {"source": 0.7}, share=0.8).select("source", "mix.*").toPandas()
    assert abs(len(got) / len(rows) - 0.8) < 0.02
    rates = got.groupby("source")["probability"].first()
    assert rates["rare"] == 1 and rates["big"] < rates["small"] <= 1


def test_all_stays_when_all_is_asked_for():
    cells = pd.DataFrame({"a": list("xxyy"), "b": list("klkl"), "tokens": [1, 50, 3000, 0]})
    targets = {"a": pd.Series({"x": 0.5, "y": 0.5}), "b": pd.Series({"k": 0.5, "l": 0.5})}
    np.testing.assert_allclose(mixing.sampling_rates(cells, "tokens", targets, 1.0), 1)


def test_texts_without_tokens_stay(spark, docs, none):
    got = {r["doc_id"] for r in mixing.mix_to_targets(docs, {"source": 0.5}).collect()}
    assert {r["doc_id"] for r in docs.where("coalesce(trim(text), '') = ''").collect()} <= got
    assert mixing.mix_to_targets(none, {}).collect() == []
