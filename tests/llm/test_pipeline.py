import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import SCHEMA, prose

CLASHING = ("score", "lang_pred", "component_id", "hash", "tokens", "found")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: copies (100 to 102), near copies (200, 201), a leaked item (300), and odd rows (from 400)."""
    rng = random.Random(11)
    base, item = [prose(rng, 150) for _ in range(40)], prose(rng, 30)
    near = base[1].split()
    near[70] = "changed"
    texts = dict(enumerate(base)) | {100 + i: base[0] for i in range(3)} | {200: " ".join(near), 201: base[1] + " End."}
    texts |= {300: f"{prose(rng, 80)} {item} {prose(rng, 80)}", 400: None, 401: "", 402: "12 + 3 !", 403: "word", 404: prose(rng, 20_000)}
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, None) for i, t in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + rows[5:7], SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return str(path)


def ids(df):
    return {r["doc_id"] for r in df.collect()}


def test_each_stage_takes_out_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit(1) for name in CLASHING})
    every = ids(docs)
    wanted = [{400, 401, 402}, {100, 101, 102, 200, 201}, {300}]
    for (_, stage), gone in zip(corpus_pipeline.STAGES, wanted):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and every - ids(kept) == gone
    languages = corpus_pipeline.identified_languages(spark, docs, folder)
    assert languages.where("lang IS NULL").isEmpty() and languages.count() == docs.count() - 3


def test_texts_stay_where_no_language_is_given(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified_languages(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {400, 401, 402}
    assert {r["lang"] for r in kept.collect()} == {"und"}


def test_run_ends_in_readable_tokens(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in got}
    assert kept and not kept & {100, 101, 102, 200, 201, 300, 400, 401, 402}
    assert max(r["start"] + r["n_tokens"] for r in got) == sum(r["n_tokens"] for r in got)


def test_stages_without_rows(spark, folder, none):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []
