"""Every job against its reference SQL on a small folder of built rows, dense with awkward cases.

All rows are made up for the test; dates follow the jobs' default run dates.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import UTC, body_of, catalog, doc, participant, response, trait, unit, write_tables
from tests.compare import diff, duck
from tests.reference import reference_pairs

PAIRS = reference_pairs()
V10 = "Version 31.10.718.5 [LIVE] build"
V9 = "Version 31.9.703.2 [LIVE] build"


def _games():
    full = [participant(p, ["Set31_Augment_A", "Set31_Augment_B"], [trait("Set31_Mage", p % 6)],
                        [unit("Set31_Akali", 1 + p % 3, 4, ["TFT_Item_Sword", "TFT_Item_Sword"]),
                         unit("Set31_Nova", 2, 0, [])], puuid=f"P{p}") for p in range(1, 9)]
    dup_place = [participant(p if p != 8 else 7, ["Set31_Augment_A"], [], [unit("Set31_Rook", 1, 6)], puuid=f"Q{p}")
                 for p in range(1, 9)]
    null_place = [participant(p if p != 3 else None, [None, "Set31_Augment_C"], [trait(None, 1), trait("Set31_Guard", None)],
                              [unit("Set31_Akali_TrueDamage", 2, 4, ["TFT_Item_EmptyBag"]),
                               unit("Set31_Akali_TrueDamage", 2, 4, [None, "TFT_Item_UnstableConcoction"])],
                              puuid=f"R{p}") for p in range(1, 9)]
    seven = [participant(p, [], [trait("Set31_Mage", 5)], [unit("Unlisted_Champ", 3, 1, ["TFT5_Item_Radiant"])],
                         puuid=f"S{p}") for p in range(1, 8)]
    empty = [participant(p, None, [], [], puuid=f"T{p}") for p in range(1, 9)]
    t = dt.datetime(2026, 5, 19, 10, 0, tzinfo=UTC)
    return [
        doc("NA1_1", full, ingest_date=dt.date(2026, 5, 20), version=V10, game_datetime=t),
        doc("NA1_1", full, ingest_date=dt.date(2026, 5, 22), version=V10, game_datetime=t),
        doc("NA1_1", full, ingest_date=dt.date(2026, 5, 21), version=V10, game_datetime=t, requested="NA1_77"),
        doc("NA1_2", dup_place, ingest_date=dt.date(2026, 5, 20), version=V10, game_datetime=t),
        doc("NA1_3", null_place, ingest_date=dt.date(2026, 5, 25), version=V10, game_datetime=t),
        doc("NA1_4", seven, ingest_date=dt.date(2026, 5, 21), version=V10, game_datetime=t),
        doc("NA1_5", empty, ingest_date=dt.date(2026, 5, 21), version=V10, game_datetime=t),
        doc("NA1_6", full, ingest_date=dt.date(2026, 5, 10), version=V9, game_datetime=t),
        doc("NA1_7", full, ingest_date=dt.date(2026, 5, 21), version="unknown", game_datetime=t),
        doc("NA1_8", full, ingest_date=dt.date(2026, 5, 21), version=None, game_datetime=None),
        doc("NA1_9", full, ingest_date=dt.date(2026, 5, 21), version=V10, queue_id=1090, game_datetime=t),
    ]


def _catalogs():
    champs = {"1000": ("Set31_Akali", "Akali"), "Set31_Akali_TrueDamage": ("Set31_Akali_TrueDamage", "Akali"),
              "Set31_Nova": ("Set31_Nova", "Nova"), "Set31_Nova_old": ("Set31_Nova", "Nova"),
              "Set31_Rook": ("Set31_Rook", "Rook")}
    items = {"TFT_Item_Sword": ("TFT_Item_Sword", "Sword"), "TFT_Item_EmptyBag": ("TFT_Item_EmptyBag", "Empty Bag"),
             "TFT_Item_UnstableConcoction": ("TFT_Item_UnstableConcoction", "Unstable Concoction"),
             "TFT5_Item_Radiant": ("TFT5_Item_Radiant", "Zephyr")}
    traits = {"Set31_Mage": ("Set31_Mage", "Mage")}
    augments = {"Set31_Augment_A": ("Set31_Augment_A", "Alpha I"), "x": ("Set31_Augment_B", "Beta II")}
    rows = []
    for version in ("31.9.1", "31.10.1"):
        rows += [catalog("champion", version, champs), catalog("item", version, items),
                 catalog("trait", version, traits), catalog("augment", version, augments)]
    return rows


def _history_and_ladder():
    ladder, accounts, history = [], [], []
    for day in (dt.date(2026, 5, 20), dt.date(2026, 5, 26)):
        ladder.append({"region": "NA1", "tier": "challenger", "fetched_on": day, "entries": [
            {"summonerId": "S1", "leaguePoints": 900, "wins": 10, "losses": 5},
            {"summonerId": "S1", "leaguePoints": 900, "wins": 10, "losses": 5},
            {"summonerId": "S2", "leaguePoints": 800, "wins": None, "losses": None}]})
        ladder.append({"region": "NA1", "tier": "grandmaster", "fetched_on": day, "entries": [
            {"summonerId": "S3", "leaguePoints": 500, "wins": 3, "losses": 3},
            {"summonerId": "S2", "leaguePoints": 800, "wins": None, "losses": None}]})
        ladder.append({"region": "EUX1", "tier": "challenger", "fetched_on": day, "entries": [
            {"summonerId": "S9", "leaguePoints": 100, "wins": 1, "losses": 1}]})
    at = dt.datetime(2026, 5, 1, tzinfo=UTC)
    accounts = [
        {"region": "NA1", "summoner_id": "S1", "puuid": "P1", "account_name": "one", "fetched_at": at},
        {"region": "NA1", "summoner_id": "S1", "puuid": "P1", "account_name": "One ", "fetched_at": at},
        {"region": "NA1", "summoner_id": "S3", "puuid": None, "account_name": "three", "fetched_at": at},
        {"region": "EUX1", "summoner_id": "S2", "puuid": "X2", "account_name": "other region", "fetched_at": at},
        {"region": "NA1", "summoner_id": "S4", "puuid": "Q1", "account_name": "four", "fetched_at": at},
    ]
    for day in (dt.date(2026, 5, 19), dt.date(2026, 5, 25)):
        base = dt.datetime.combine(day, dt.time(0, 0), tzinfo=UTC)
        for i in range(22):
            history.append({"puuid": "P1", "match_id": f"NA1_{i % 5 + 1}", "played_at": base + dt.timedelta(minutes=i)})
        history.append({"puuid": "P1", "match_id": "NA1_1", "played_at": base})
        history.append({"puuid": "Q1", "match_id": "NA1_2", "played_at": None})
        history.append({"puuid": "Q1", "match_id": "NA1_1", "played_at": base + dt.timedelta(hours=23, minutes=59)})
    return ladder, accounts, history


def _responses(games):
    by_id = {g["metadata"]["match_id"]: g for g in games if g["match_id"] == g["metadata"]["match_id"]}
    t = dt.datetime(2026, 5, 25, 8, 0, tzinfo=UTC)
    rows = []
    for i, mid in enumerate(["NA1_1", "NA1_2", "NA1_3", "NA1_4", "NA1_5", "NA1_6", "NA1_9"]):
        at = t + dt.timedelta(hours=i)
        rows.append(response(mid, 429, '{"status": {"status_code": 429}}', at))
        rows.append(response(mid, 200, body_of(by_id[mid]), at + dt.timedelta(minutes=5)))
        rows.append(response(mid, 200, body_of(by_id[mid]), at + dt.timedelta(days=1)))
    rows.append(response("NA1_1", 200, body_of(by_id["NA1_1"]), t))
    # A truncated body, made up for the test.
    rows.append(response("NA1_3", 200, body_of(by_id["NA1_3"])[:120], t))
    rows.append(response("NA1_50", 500, "{}", t))
    rows.append(response("NA1_50", 429, "{}", t + dt.timedelta(hours=2)))
    rows.append(response("NA1_51", 403, "{}", t))
    rows.append(response("NA1_52", 404, "{}", t))
    rows.append(response("NA1_53", 429, "{}", t))
    rows.append(response("NA1_53", 503, "{}", t))
    rows.append(response("NA1_2", 200, body_of(by_id["NA1_1"]), t))
    return rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("built"))
    games = _games()
    ladder, accounts, history = _history_and_ladder()
    feed = [{"fetched_on": dt.date(2026, 5, d), "versions": ["31.10.1", "31.11.1", "31.9.1"] if d >= 14 else ["31.9.1"]}
            for d in range(1, 29)]
    feed.append(feed[-1])
    write_tables(spark, folder, match_docs=games, match_responses=_responses(games), match_history=history,
                 ladder_snapshots=ladder, summoner_accounts=accounts, asset_catalog=_catalogs(), version_feed=feed)
    return folder, duck(folder)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql_on_built_rows(spark, built, name, job, sql):
    folder, con = built
    problem = diff(job(spark, folder), con, sql)
    assert problem is None, f"{name}: {problem}"


def test_built_rows_exercise_the_audits(built):
    folder, con = built
    from lobbylens.plans import audits, fetch, lake
    assert con.execute(f"select count(*) from ({audits.LOBBY_SIZE_AUDIT_SQL})").fetchall()[0][0] >= 3
    assert con.execute(f"select count(*) from ({fetch.RETRY_QUEUE_SQL})").fetchall()[0][0] == 1
    assert con.execute(f"select count(*) from ({lake.DAILY_MATCH_INGEST_SQL})").fetchall()[0][0] >= 1
