"""Fetch-log operators: triage statuses, parse bodies, accept match documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lobbylens.functions.game import response_outcome
from lobbylens.functions.text import patch_of
from lobbylens.functions.time import utc_date
from lobbylens.rules import CURRENT_PATCH, PATCH_SUFFIX, RANKED_QUEUE_ID, RETRY_STATUSES, SKIP_STATUSES, USE_STATUSES
from lobbylens.schemas import MATCH_DOCUMENT_JSON

CORRUPT = "_corrupt_record"
DOCUMENT_WITH_CORRUPT = StructType(list(MATCH_DOCUMENT_JSON.fields) + [StructField(CORRUPT, StringType(), True)])


def triage_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every response: use (200), skip (403), retry (429, 500) or fatal."""
    return responses.select(
        "match_id", "status", "fetched_at",
        response_outcome(F.col("status"), USE_STATUSES, SKIP_STATUSES, RETRY_STATUSES).alias("outcome"),
    )


def retry_queue(responses: DataFrame) -> DataFrame:
    """Requested ids whose every attempt was retryable: attempts and the last fetch time."""
    retry = F.col("status").isin(list(RETRY_STATUSES))
    per_id = responses.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_if(~retry | F.col("status").isNull()).alias("_final"),
    )
    return per_id.where(F.col("_final") == 0).select("match_id", "attempts", "last_fetched_at")


def is_malformed(body: Column) -> Column:
    """Whether a body is no valid JSON: cut off, empty, or followed by other text.  False for a null body.

    Valid JSON that is no match document isn't malformed.  The parser stops after
    the first value, so the body is read as the first of two list elements.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))).cast("array<variant>")
    return body.isNotNull() & F.coalesce(F.size(pair) != 2, F.lit(True))


def malformed_flag(responses: DataFrame) -> DataFrame:
    """Add ``malformed``: a status-200 body that is no valid JSON."""
    return responses.withColumn("malformed", F.col("status").isin(list(USE_STATUSES)) & is_malformed(F.col("body")))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day and status: responses, distinct ids and malformed bodies."""
    flagged = malformed_flag(responses)
    return flagged.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("match_id").alias("distinct_matches"),
        F.count_if("malformed").alias("malformed"),
    )


def corrupt_responses(responses: DataFrame) -> DataFrame:
    """Successful fetches with a malformed body, set aside with their text for inspection."""
    return malformed_flag(responses).where("malformed").select("match_id", "status", "fetched_at", "body")


def ranked_documents(responses: DataFrame, queue_id: int = RANKED_QUEUE_ID, suffix: str = PATCH_SUFFIX) -> DataFrame:
    """Successful responses of the ranked queue as landed-document rows, whatever their patch.

    Taken are those with status 200, a body that is valid JSON and fits the document
    schema, and a document about the requested id.  Columns: match_id, fetched_at,
    patch, metadata, info (game time converted from epoch milliseconds).
    """
    ok = responses.where(F.col("status").isin(list(USE_STATUSES)))
    document = F.from_json("body", DOCUMENT_WITH_CORRUPT, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = ok.where(~is_malformed(F.col("body"))).withColumn("doc", document).where(F.col(f"doc.{CORRUPT}").isNull())
    doc_info = F.col("doc.info").withField("game_datetime", F.timestamp_millis(F.col("doc.info.game_datetime")))
    docs = parsed.select(
        "match_id", "fetched_at", F.col("doc.metadata").alias("metadata"), doc_info.alias("info")
    ).withColumn("patch", patch_of(F.col("info.game_version"), suffix))
    return docs.where((F.col("metadata.match_id") == F.col("match_id")) & (F.col("info.queue_id") == F.lit(queue_id)))


def accepted_documents(responses: DataFrame, patch: str = CURRENT_PATCH, queue_id: int = RANKED_QUEUE_ID,
                       suffix: str = PATCH_SUFFIX) -> DataFrame:
    """The :func:`ranked_documents` of one patch."""
    return ranked_documents(responses, queue_id, suffix).where(F.col("patch") == F.lit(patch))


def earliest_per_match(docs: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """The earliest row of each requested id.

    Copies of a game are cut inside each task before the shuffle.  Two
    accepted responses of one id with the very same fetch time are exact
    repeats in practice; between such rows the choice is arbitrary.
    """
    order = Window.partitionBy("match_id").orderBy(F.col(time_col).asc_nulls_last())
    return docs.withColumn("_first", F.row_number().over(order)).where(F.col("_first") == 1).drop("_first")


# What became of a listed game, in the order in which an outcome counts.
TRACES = ("reported", "other patch", "other queue", "bad body", "skip", "fatal", "retry", "never fetched")


def trace_listed_matches(history: DataFrame, responses: DataFrame, docs: DataFrame, patch: str = CURRENT_PATCH,
                         queue_id: int = RANKED_QUEUE_ID) -> DataFrame:
    """match_id, played_on and outcome (one of TRACES) of every listed game.

    A game's documents are those landed that describe it, whatever id they were
    filed under, and the valid fetched bodies that describe the game asked for.
    Every document, response and listing votes with the place of its outcome in
    TRACES and the least wins: one aggregation, combined before the shuffle,
    instead of joins on ids that may repeat very often.
    """
    place = {name: F.lit(i) for i, name in enumerate(TRACES)}

    def document(queue: Column, version: Column) -> Column:
        ranked = queue == F.lit(queue_id)
        return (F.when(ranked & (patch_of(version) == F.lit(patch)), place["reported"])
                .when(ranked, place["other patch"]).otherwise(place["other queue"]))

    json = F.try_parse_json("body")
    field = lambda name, kind: F.try_variant_get(F.col("json"), f"$.{name}", kind)
    outcome = response_outcome(F.col("status"), USE_STATUSES, SKIP_STATUSES, RETRY_STATUSES)
    valid = F.col("status").isin(list(USE_STATUSES)) & ~is_malformed(F.col("body"))
    asked = responses.select("match_id", outcome.alias("outcome"), F.when(valid, json).alias("json"))
    describes = field("metadata.match_id", "string") == F.col("match_id")
    found = F.when(describes, document(field("info.queue_id", "bigint"), field("info.game_version", "string")))
    for name in ("skip", "fatal", "retry"):
        found = found.when(F.col("outcome") == name, place[name])
    never = F.lit(None).cast("timestamp").alias("played_at"), F.lit(False).alias("listed")
    votes = (history.select("match_id", place["never fetched"].alias("place"), "played_at", F.lit(True).alias("listed"))
             .unionByName(asked.select("match_id", found.otherwise(place["bad body"]).alias("place"), *never).where("match_id IS NOT NULL"))
             .unionByName(docs.select(F.col("metadata.match_id").alias("match_id"),
                                      document(F.col("info.queue_id"), F.col("info.game_version")).alias("place"), *never)
                          .where("match_id IS NOT NULL")))
    return (votes.groupBy("match_id").agg(F.min("place").alias("place"), F.min("played_at").alias("played_at"), F.max("listed").alias("listed"))
            .where("listed").select("match_id", utc_date(F.col("played_at")).alias("played_on"),
                                    F.get(F.array(*[F.lit(x) for x in TRACES]), F.col("place")).alias("outcome")))


def landed_summary(docs: DataFrame, time_col: str = "fetched_at", time_alias: str = "first_fetched_at",
                   extra=()) -> DataFrame:
    """match_id, patch, the fetch time, queue_id, participants present and ``extra`` columns of document rows."""
    return docs.select(
        "match_id", "patch", F.col(time_col).alias(time_alias), F.col("info.queue_id").alias("queue_id"),
        F.coalesce(F.size("info.participants"), F.lit(0)).cast("bigint").alias("n_participants"), *extra,
    )
