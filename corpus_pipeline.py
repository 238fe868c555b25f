"""Raw documents to token files in five stages.

``run`` applies the stages in order, each on all that the one before kept.  Every
stage takes (spark, docs, tables_dir); all but the last return the columns of
``documents``.  A row without a doc_id passes until the last stage, which leaves it
out; rows that repeat a doc_id are one document, and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm import decontamination, jaccard_join, language_id, mixing, queries, token_files
from lobbylens.llm.storage import saved
from lobbylens.sources.tables import read_table
from lobbylens.sources.workspace import Workspace


def identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language the model knows; null texts and texts without a letter go.

    ``lang`` stays as given where it is, and is filled in where it is null.  If no
    document has a language to learn from, every text with a letter stays.
    """
    model = language_id.train(docs, F.lit(True))
    if not model.languages:
        lettered = docs.where(F.col("text").rlike(r"\p{L}"))
        return lettered.withColumn("lang", F.coalesce("lang", F.lit(language_id.UNKNOWN))).select(docs.columns)
    predict = language_id.predictor(spark, model)
    found = docs.select(*docs.columns, predict("text").alias("_found")).where(F.col("_found.lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares 80 % of its five-word shingles."""
    groups = jaccard_join.similar_documents(docs, Workspace(spark, "pipeline-near-duplicates"))
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"),
                                            Workspace(spark, "pipeline-decontamination"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources and languages weigh less."""
    return mixing.mix_to_targets(docs, queries.MIX_POWERS, share=queries.MIX_SHARE).select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the files written, and their checksum."""
    manifest = token_files.write_token_files(docs, queries.tokenizer_path(), Workspace(spark, "pipeline-tokens"),
                                             queries.END_ID, by_word=True)
    return token_files.read_token_files(manifest)


STAGES = [
    ("language ID", identified_languages),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID output", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each written before the next reads it."""
    docs, space = read_table(spark, tables_dir, "documents"), Workspace(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), space, f"stage-{i}")
    return docs
