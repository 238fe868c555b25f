import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import language_id, queries, resampling
from lobbylens.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_held_out_accuracy(spark, folder):
    docs = read_table(spark, folder, "documents")
    found = queries.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) == docs.count()
    tried = found[found["held_out"] & found["lang"].notna()]
    assert len(tried) > 200 and (tried["lang"] == tried["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_texts_without_letters_and_without_labels(spark, docs, none):
    model = language_id.fit([language_id.presence(x) for x in ("the old stone house", "das alte Haus aus Stein")], ["en", "de"])
    assert [x[0] for x in model.predict([None, "", "12 + 3 !", "\u00bd \u00b2 \u2167", "the stone house", "das Haus"])] == ["und"] * 4 + ["en", "de"]
    model = language_id.train(none, F.lit(True))
    assert {r[1] for r in language_id.identify(docs, model).collect()} == {"und"}
    assert language_id.identify(none, model).collect() == []


def test_only_the_commonest_languages_are_learnt(spark):
    """Made-up rows: a lang column with a value of its own in nearly every row."""
    rows = [(i, f"text number {i} about stone", "en" if i % 3 == 0 else "de" if i % 3 == 1 else f"odd {i}") for i in range(900)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), most_languages=3)
    assert model.languages == ["de", "en", "odd 101"]


def test_weights_tell_good_documents(spark, folder, space):
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    found = resampling.resample(docs, learned, space).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    good, bad = (found.loc[found["quality"] == q, "log_weight"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.7


def test_draw_takes_the_share_asked_for(docs, none, space):
    got = resampling.resample(docs, docs.where("doc_id < 100"), space, share=0.25).toPandas()
    weighted = got[got["log_weight"].notna()]
    assert got["selected"].sum() == round(0.25 * len(weighted)) and len(got) == docs.count()
    assert weighted.loc[weighted["selected"], "draw"].min() > weighted.loc[~weighted["selected"], "draw"].max()
    assert resampling.resample(none, none, space).collect() == []


def test_kth_largest_with_ties(spark):
    values = np.random.default_rng(2).exponential(size=5000).round(2).tolist() + [1e6]
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 2, 700, 5001):
        assert resampling.kth_largest(frame, "v", k, bins=16) == sorted(values, reverse=True)[k - 1]
