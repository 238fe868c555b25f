"""Find long runs of words that an earlier document holds, wherever they begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.fingerprints import word_hashes
from lobbylens.llm.repeated_bytes import PHRASES, STRINGS, phrase_rows, string_rows
from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

LENGTH = 50
TRIGGER = 8
STEP = 25


def words_held_earlier(docs: DataFrame, space: Workspace, length: int = LENGTH) -> DataFrame:
    """(doc_id, low, high): the runs of ``length`` words that begin at words low to high also stand in a smaller doc_id.

    Words are read as in ``word_hashes``.  Texts are parsed into phrases of words (see
    ``repeated_bytes.phrases``), and only phrases whose inner part stands in several
    documents are looked at.  Where phrases are equal as a whole, all documents but
    the first repeat every run of them.  Where only the inner part is equal, the runs
    of the first document of each phrase are compared one by one.
    """
    first, last = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    parse = saved(docs.mapInPandas(phrase_rows(length, TRIGGER, STEP, word_hashes), PHRASES), space, "word-phrases")
    inner = (parse.groupBy("inner").agg(first, last, (F.min("outer") < F.max("outer")).alias("mixed")).where("first < last")
             .select("inner", F.col("first").alias("inner_first"), "mixed"))
    alike = saved(parse.join(saved(inner, space, "word-inner"), "inner"), space, "word-alike")
    mixed = alike.where("mixed")
    entries = saved(mixed.groupBy("inner", "outer").agg(first), space, "word-entries")
    mixed = saved(mixed.join(entries, ["inner", "outer"]), space, "word-mixed")
    whole = alike.where("NOT mixed AND doc_id > inner_first").unionByName(mixed.where("doc_id > first").drop("first"))
    asked = (mixed.where("doc_id = first")
             .select("doc_id", F.struct("low", "high", "inner", F.expr("first > inner_first").alias("single")).alias("ask"))
             .groupBy("doc_id").agg(F.collect_list("ask").alias("asked")))
    strings = saved(docs.join(asked, "doc_id").mapInPandas(string_rows(length, word_hashes), STRINGS), space, "word-strings")
    shared = saved(strings.groupBy("inner", "string").agg(first, last).where("first < last"), space, "word-repeated")
    edges = strings.where("single").join(shared, ["inner", "string"]).where("doc_id > first")
    return (whole.select("doc_id", "low", "high")
            .unionByName(edges.select("doc_id", F.col("start").alias("low"), F.col("start").alias("high"))))
