"""Build small input tables for tests.

All ids, names and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from lobbylens.schemas import TABLES

UTC = dt.timezone.utc


def unit(cid, tier=1, rarity=0, items=()):
    return {"character_id": cid, "rarity": rarity, "tier": tier, "itemNames": list(items) if items is not None else None}


def trait(name, style):
    return {"name": name, "num_units": 1, "style": style, "tier_current": 1, "tier_total": 3}


def participant(placement, augments=(), traits=(), units=(), puuid=None):
    return {
        "puuid": puuid or f"P{placement}", "placement": placement, "level": 8, "gold_left": 0, "last_round": 30,
        "players_eliminated": 0, "time_eliminated": 1800.0, "total_damage_to_players": 50,
        "augments": list(augments) if augments is not None else None,
        "traits": list(traits), "units": list(units),
    }


def doc(match_id, participants, ingest_date=dt.date(2026, 5, 20), version="Version 31.10.718.5 [LIVE]",
        queue_id=1100, game_datetime=dt.datetime(2026, 5, 19, 12, 0, tzinfo=UTC), requested=None, length=1800.0):
    return {
        "match_id": requested or match_id, "ingest_date": ingest_date,
        "metadata": {"match_id": match_id, "data_version": "6", "participants": [p["puuid"] for p in participants]},
        "info": {"game_datetime": game_datetime, "game_length": length, "game_version": version,
                 "queue_id": queue_id, "set_number": 31, "participants": participants},
    }


def catalog(kind, version, entries):
    """A catalog row; ``entries`` maps key -> (id, name)."""
    return {"kind": kind, "catalog_version": version, "data": {k: {"id": i, "name": n} for k, (i, n) in entries.items()}}


def response(match_id, status, body, fetched_at):
    return {"match_id": match_id, "status": status, "body": body, "fetched_at": fetched_at}


def body_of(document):
    """JSON body of a fetch for ``document`` (game time as epoch milliseconds)."""
    info = dict(document["info"])
    info["game_datetime"] = int(info["game_datetime"].timestamp() * 1000)
    return json.dumps({"metadata": document["metadata"], "info": info})


def write_tables(spark, folder, **tables):
    """Write the given tables (lists of dicts) into ``folder``; missing tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
