"""Explicit schemas of the input tables and of a fetched match document.

Reading with a fixed schema keeps types stable across files (a game length
written as ``2100`` in one file and ``2100.5`` in another is always a double)
and lets the Parquet reader skip every leaf a job does not reference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


TRAIT = _fields(
    ("name", StringType()),
    ("num_units", LongType()),
    ("style", LongType()),
    ("tier_current", LongType()),
    ("tier_total", LongType()),
)

UNIT = _fields(
    ("character_id", StringType()),
    ("rarity", LongType()),
    ("tier", LongType()),
    ("itemNames", ArrayType(StringType())),
)

PARTICIPANT = _fields(
    ("puuid", StringType()),
    ("placement", LongType()),
    ("level", LongType()),
    ("gold_left", LongType()),
    ("last_round", LongType()),
    ("players_eliminated", LongType()),
    ("time_eliminated", DoubleType()),
    ("total_damage_to_players", LongType()),
    ("augments", ArrayType(StringType())),
    ("traits", ArrayType(TRAIT)),
    ("units", ArrayType(UNIT)),
)

METADATA = _fields(
    ("match_id", StringType()),
    ("data_version", StringType()),
    ("participants", ArrayType(StringType())),
)


def _info(game_datetime_type) -> StructType:
    return _fields(
        ("game_datetime", game_datetime_type),
        ("game_length", DoubleType()),
        ("game_version", StringType()),
        ("queue_id", LongType()),
        ("set_number", LongType()),
        ("participants", ArrayType(PARTICIPANT)),
    )


# A landed match document row of the raw lake.
MATCH_DOCS = _fields(
    ("match_id", StringType()),
    ("ingest_date", DateType()),
    ("metadata", METADATA),
    ("info", _info(TimestampType())),
)

# The JSON body of a successful fetch: the game time is epoch milliseconds.
MATCH_DOCUMENT_JSON = _fields(
    ("metadata", METADATA),
    ("info", _info(LongType())),
)

MATCH_RESPONSES = _fields(
    ("match_id", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

MATCH_HISTORY = _fields(
    ("puuid", StringType()),
    ("match_id", StringType()),
    ("played_at", TimestampType()),
)

LADDER_ENTRY = _fields(
    ("summonerId", StringType()),
    ("leaguePoints", LongType()),
    ("wins", LongType()),
    ("losses", LongType()),
)

LADDER_SNAPSHOTS = _fields(
    ("region", StringType()),
    ("tier", StringType()),
    ("fetched_on", DateType()),
    ("entries", ArrayType(LADDER_ENTRY)),
)

SUMMONER_ACCOUNTS = _fields(
    ("region", StringType()),
    ("summoner_id", StringType()),
    ("puuid", StringType()),
    ("account_name", StringType()),
    ("fetched_at", TimestampType()),
)

CATALOG_ENTRY = _fields(("id", StringType()), ("name", StringType()))

ASSET_CATALOG = _fields(
    ("kind", StringType()),
    ("catalog_version", StringType()),
    ("data", MapType(StringType(), CATALOG_ENTRY)),
)

VERSION_FEED = _fields(
    ("fetched_on", DateType()),
    ("versions", ArrayType(StringType())),
)

TABLES = {
    "match_docs": MATCH_DOCS,
    "match_responses": MATCH_RESPONSES,
    "match_history": MATCH_HISTORY,
    "ladder_snapshots": LADDER_SNAPSHOTS,
    "summoner_accounts": SUMMONER_ACCOUNTS,
    "asset_catalog": ASSET_CATALOG,
    "version_feed": VERSION_FEED,
}
