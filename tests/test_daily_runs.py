"""Runs that reuse an output folder: other patches, late games, reruns.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lobbylens.operators import responses
from lobbylens.plans import catalog as catalog_plans
from lobbylens.plans import discovery, facts, fetch, lake as lake_plans, refresh, reports
from lobbylens.schemas import MATCH_RESPONSES
from lobbylens.sources import lake
from lobbylens.sources.releases import Releases
from tests.builders import UTC, body_of, catalog, doc, participant, response, trait, unit, write_tables

OLD = "Version 31.9.700.1"


def day(n):
    return dt.date(2026, 5, n)


def at(n, hour=12):
    return dt.datetime(2026, 5, n, hour, tzinfo=UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def board(augment, champion="Set31_Hero", item="TFT_Item_Bow"):
    return [participant(p, [augment], [trait("Set31_Brave", 1)], [unit(champion, p, 1, [item])]) for p in (1, 2)]


@pytest.fixture()
def tables(spark, tmp_path):
    """Writes input tables into a new folder each time, so that a later state of the input can be given."""
    count = iter(range(100))
    names = [catalog("item", v, {"b": ("TFT_Item_Bow", "Bow")}) for v in ("31.9.1", "31.10.1")]

    def write(**given):
        return write_tables(spark, str(tmp_path / f"tables-{next(count)}"), **{"asset_catalog": names, **given})
    return write


def test_one_folder_serves_patches_reruns_and_fetched_games(spark, tables, tmp_path):
    landed = [doc("NA1_1", board("Old"), day(13), version=OLD), doc("NA1_2", board("New"), day(19)),
              doc("NA1_3", board("New", "Set31_Other"), day(20))]
    fetched = doc("NA1_9", board("Fetched"), day(20))
    given = dict(
        match_docs=landed,
        version_feed=[{"fetched_on": day(13), "versions": ["31.9.1"]}, {"fetched_on": day(20), "versions": ["31.10.1", "31.9.1"]}],
        ladder_snapshots=[{"region": "NA1", "tier": "challenger", "fetched_on": day(20),
                           "entries": [{"summonerId": "S1", "leaguePoints": 9, "wins": 1, "losses": 0}]}],
        summoner_accounts=[{"region": "NA1", "summoner_id": "S1", "puuid": "P1", "account_name": "a", "fetched_at": at(1)}],
        match_history=[{"puuid": "P1", "match_id": "NA1_9", "played_at": at(19)}],
        match_responses=[response("NA1_9", 200, body_of(fetched), at(20))])
    folder, out = tables(**given), str(tmp_path / "out")

    def published():
        return {name: rows(Releases(spark, out, refresh.FACTS).report(name)) for name in facts.REPORTS}

    refresh.daily_refresh(spark, folder, day(13), output_root=out)
    assert [r[0] for r in published()["augment_stats"]] == ["Old"]
    refresh.daily_refresh(spark, folder, day(20), output_root=out)
    after = published()
    assert {r[0] for r in after["augment_stats"]} == {"New", "Fetched"}
    direct = tables(match_docs=[*landed, fetched])
    for name in facts.REPORTS:
        assert after[name] == rows(getattr(reports, name)(spark, direct)), name
    refresh.daily_refresh(spark, folder, day(20), output_root=out)
    assert published() == after


def test_a_late_game_of_a_finished_day_is_loaded(spark, tables, tmp_path):
    before = [doc("NA1_1", board("A"), day(22)), doc("NA1_2", board("A"), day(23))]
    late = [*before, doc("NA1_3", board("A"), day(22)), doc("NA1_1", board("A"), day(24))]
    root = str(tmp_path / "facts")
    facts.incremental_match_load(spark, tables(match_docs=before), facts_root=root)
    got = rows(facts.incremental_match_load(spark, tables(match_docs=late), facts_root=root))
    assert got == rows(facts.incremental_match_load(spark, tables(match_docs=late))) and len(got) == 6
    assert facts.incremental_match_load(spark, tables()).collect() == []


def test_an_earlier_landing_stores_no_game_twice(spark, tables, tmp_path):
    before = [doc("NA1_1", board("A"), day(22)), doc("NA1_2", board("A"), day(21))]
    after = [*before, doc("NA1_1", board("A"), day(20))]
    path, root = str(tmp_path / "lake"), str(tmp_path / "facts")
    for docs in (before, after):
        folder = tables(match_docs=docs)
        lake_plans.write_match_lake(spark, folder, lake_path=path)
        facts.flatten_match_facts(spark, folder, facts_root=root)
    assert [r[0] for r in rows(lake.read_lake(spark, path).select("match_id"))] == ["NA1_1", "NA1_2"]
    for name in facts.FACT_TABLES:
        got = facts.read_facts(spark, root, name, "31.10.1").select("match_id", "placement")
        assert rows(got) == [(m, p) for m in ("NA1_1", "NA1_2") for p in (1, 2)], name


def test_a_rewritten_day_replaces_only_itself(spark, tables, tmp_path):
    path = str(tmp_path / "lake")
    lake_plans.write_match_lake(spark, tables(match_docs=[doc(f"NA1_{n}", board("A"), day(n)) for n in (20, 21)]), lake_path=path)
    got = lake_plans.write_match_lake(spark, tables(match_docs=[doc(m, board("A"), day(21)) for m in ("NA1_21", "NA1_30")]), lake_path=path)
    assert rows(got) == [("31.10.1", day(20), 1), ("31.10.1", day(21), 2)]


def test_backfill_without_accepted_responses_and_into_a_filled_lake(spark, tables, tmp_path):
    game = doc("NA1_1", board("A"), day(21))
    refused = tables(match_responses=[response("NA1_1", 403, "{}", at(20))])
    assert lake_plans.backfill_match_lake(spark, refused).collect() == []
    path = str(tmp_path / "lake")
    lake_plans.write_match_lake(spark, tables(match_docs=[game]), lake_path=path)
    log = tables(match_responses=[response("NA1_1", 200, body_of(game), at(20, h)) for h in (9, 3)])
    got = lake_plans.backfill_match_lake(spark, log, lake_path=path).withColumn("first_fetched_at", F.unix_seconds("first_fetched_at"))
    assert rows(got) == [("NA1_1", "31.10.1", int(at(20, 3).timestamp()), 1100, 2, day(20))]
    assert lake.read_lake(spark, path).count() == 1


def test_malformed_means_no_valid_json(spark, tables):
    good = body_of(doc("NA1_1", board("A")))
    # Deliberately broken bodies, and whether each is malformed.
    bodies = [(good, False), (good[:80], True), ("", True), (good + " more", True), ("[1, 2]", False),
              (good.replace("1100", '"ranked"'), False), (None, False)]
    log = [response("NA1_1", 200, body, at(20)) for body, _ in bodies]
    df = spark.createDataFrame(log, MATCH_RESPONSES)
    flags = {r["body"]: r["malformed"] for r in responses.malformed_flag(df).collect()}
    assert flags == dict(bodies)
    assert {r["body"] for r in responses.corrupt_responses(df).collect()} == {b for b, bad in bodies if bad}
    assert responses.accepted_documents(df).count() == 1
    assert rows(fetch.response_status_summary(spark, tables(match_responses=log))) == [(day(20), 200, 7, 1, 3)]


def test_retention_without_a_known_patch_keeps_everything(spark, tables):
    docs = [doc("NA1_1", board("A"), day(20)), doc("NA1_2", board("A"), day(20), version=OLD)]
    assert rows(lake_plans.patch_rollover_retention(spark, tables(match_docs=docs), day(21))) == [
        ("31.10.1", day(20), 1), ("31.9.1", day(20), 1)]
    fed = tables(match_docs=docs, version_feed=[{"fetched_on": day(21), "versions": ["31.9.1"]}])
    assert rows(lake_plans.patch_rollover_retention(spark, fed, day(21))) == [("31.9.1", day(20), 1)]


def test_catalog_entries_and_lookups(spark, tables):
    folder = tables(asset_catalog=[catalog("item", "31.10.1", {"x": ("TFT5_Item_A", "A"), "y": ("TFT_Item_Z", "Zephyr")}),
                                   catalog("trait", "31.9.1", {"t": ("Set31_T", "T")})])
    got = catalog_plans.parse_asset_catalog(spark, folder).select("kind", "catalog_version", "id", "name")
    assert rows(got) == [("item", "31.10.1", "TFT5_Item_A", "A"), ("item", "31.10.1", "TFT_Item_Z", "Zephyr"),
                         ("trait", "31.9.1", "Set31_T", "T")]
    assert rows(facts.refresh_catalog_lookups(spark, folder)) == [
        ("item", "TFT5_Item_A", "A", "Radiant Item"), ("item", "TFT_Item_Z", "Zephyr", "Support Item")]


def test_players_of_the_ladder(spark, tables):
    """Repeated listings are kept; C has no account, and A is another player in another region."""
    entry = lambda name: {"summonerId": name, "leaguePoints": 1, "wins": None, "losses": None}
    account = lambda region, name, puuid: {"region": region, "summoner_id": name, "puuid": puuid, "account_name": "n", "fetched_at": at(1)}
    folder = tables(
        ladder_snapshots=[{"region": r, "tier": t, "fetched_on": day(20), "entries": [entry(n) for n in names]}
                          for r, t, names in (("NA1", "challenger", "AAB"), ("NA1", "grandmaster", "BC"), ("NA1", "diamond", "D"), ("EUX1", "challenger", "A"))],
        summoner_accounts=[account("NA1", "A", "pa"), account("NA1", "A", "pa"), account("EUX1", "A", "pe"), account("NA1", "B", "pb")])
    players = discovery.top_ladder_players(spark, folder)
    assert sorted(r["summoner_id"] for r in players.collect()) == ["A", "A", "B", "B", "C"]
    assert sorted(r["puuid"] for r in discovery.resolve_player_ids(spark, folder).collect()) == ["pa", "pb"]
    assert [r["summoner_id"] for r in discovery.missing_summoners(spark, folder).collect()] == ["C"]


def test_item_report(spark, tables):
    docs = [doc("NA1_1", board("A")), doc("NA1_2", [participant(6, [], [], [unit("Set31_Hero", 1, 0, ["TFT_Item_Bow", "TFT_Item_Bow"])])])]
    got = {r["item"]: r.asDict() for r in reports.item_stats(spark, tables(match_docs=docs)).collect()}
    assert list(got) == ["Bow"]
    row = got["Bow"]
    # Four copies, placed 1, 2, 6 and 6.
    assert (row["times_played"], row["avg_placement"], row["top_4_pct"], row["top_1_pct"]) == (4, 3.75, 50.0, 25.0)


def test_one_item_name_for_ids_of_two_types(spark, tables):
    held = [participant(2, [], [], [unit("Set31_Hero", 1, 0, ["TFT_Item_Bow", "TFT5_Item_Bow", "TFT5_Item_Bow2", "TFT5_Item_Odd"])])]
    names = [catalog("item", "31.10.1", {"a": ("TFT_Item_Bow", "Bow"), "b": ("TFT5_Item_Bow", "Bow"), "c": ("TFT5_Item_Bow2", "Bow")})]
    got = reports.item_stats(spark, tables(match_docs=[doc("NA1_1", held)], asset_catalog=names)).select("item", "item_type", "times_played")
    assert rows(got) == [("Bow", "Normal Item", 1), ("Bow", "Radiant Item", 2), ("TFT5_Item_Odd", "Radiant Item", 1)]
