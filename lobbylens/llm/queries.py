"""The operators of this package applied to the tables of a folder.

Each function takes a session and the folder, and reads ``documents``,
``embeddings``, ``benchmark`` or ``labels`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm import (decontamination, jaccard_join, language_id, line_dedup, mixing, neighbours, packing, repeated_bytes,
                           resampling, sentence_spans, token_files, vector_clusters)
from lobbylens.sources.tables import read_table
from lobbylens.sources.workspace import Workspace

TOKENIZER = "word_bpe_49k.json"  # drops white space
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
MIX_POWERS = {"source": 0.7, "lang": 0.9, "topic": 1.0}
MIX_SHARE = 0.85  # of all tokens


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every embedding whose vec_id is divisible by 20, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0,
                                         Workspace(spark, "nearest-embeddings"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                                           Workspace(spark, "benchmark-contamination"))


def repeated_sentence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return sentence_spans.drop_repeated_spans(read_table(spark, tables_dir, "documents"),
                                              Workspace(spark, "repeated-sentence-spans"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document are shared with many others, and the digest of what is left."""
    return (line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents"), Workspace(spark, "shared-lines"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")))


def quality_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weights of all documents towards those labelled as good and not toxic, and which a draw of half takes."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return resampling.resample(read_table(spark, tables_dir, "documents"), good, Workspace(spark, "quality-resample"))


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: position, length and checksum of each document's ids."""
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path(),
                                             Workspace(spark, "token-output"), END_ID, by_word=True)
    return token_files.read_token_files(manifest)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document occur elsewhere in runs of 400 or more, and the digest of what is left."""
    found = repeated_bytes.drop_repeated_bytes(read_table(spark, tables_dir, "documents"), Workspace(spark, "repeated-text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled so that large sources weigh less, with their probability of staying."""
    return (mixing.mix_to_targets(read_table(spark, tables_dir, "documents"), MIX_POWERS, share=MIX_SHARE)
            .select("doc_id", "source", "lang", "mix.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), Workspace(spark, "near-duplicates"),
                                          size=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.identify(docs, language_id.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centroid, and the inertia of the clusters."""
    return vector_clusters.with_cluster_facts(*vector_clusters.cluster_vectors(
        read_table(spark, tables_dir, "embeddings"), Workspace(spark, "embedding-clusters")))
