"""Edge cases of the report definitions, on small rows the tests build (all made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lobbylens.functions.game import champion_cost, item_type
from lobbylens.functions.text import patch_of, split_camel_case, strip_asset_prefix
from lobbylens.operators import discovery, facts, responses, versions
from lobbylens.plans import audits, boards, catalog as catalog_plans
from lobbylens.plans import facts as fact_plans
from lobbylens.plans import lake as lake_plans
from lobbylens.plans import refresh as refresh_plans
from lobbylens.plans import reports
from lobbylens.schemas import MATCH_HISTORY, MATCH_RESPONSES, VERSION_FEED
from tests.builders import (UTC, body_of, catalog, doc, participant, response, trait, unit, write_tables)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_patch_parsing(spark):
    df = spark.createDataFrame([("Version 14.3.558.1",), ("14.10.2",), ("unknown",), (None,)], "v string")
    got = [r[0] for r in df.select(patch_of(F.col("v"))).collect()]
    assert got == ["14.3.1", "14.10.1", None, None]


def test_rarity_costs(spark):
    df = spark.createDataFrame([(r,) for r in [0, 1, 2, 3, 4, 5, 6, None]], "r bigint")
    assert [r[0] for r in df.select(champion_cost(F.col("r"))).collect()] == [1, 2, 3, 3, 4, 5, 5, None]


def test_item_types(spark):
    df = spark.createDataFrame(
        [("TFT5_Item_X", "Zephyr"), ("TFT_Item_X", "Obsidian Cleaver"), ("X", "X"), ("TFT9_Item_Y", "Y"),
         ("TFT10_Item_Z", "Z"), ("TFT7_Item_W", "W")], "id string, name string")
    got = [r[0] for r in df.select(item_type(F.col("id"), F.col("name"))).collect()]
    assert got == ["Support Item", "Normal Item", "Other", "Ornn Item", "Emblem", "Shimmerscale Item"]


def test_id_formatting(spark):
    df = spark.createDataFrame([("TFT_Item_EmptyBag",), ("a1b",), ("Set31_BladeBorn",), ("plain",), (None,)], "s string")
    got = [r[0] for r in df.select(split_camel_case(strip_asset_prefix(F.col("s")))).collect()]
    assert got == ["Empty Bag", "a 1b", "Blade Born", "plain", None]


def test_triage_and_malformed_bodies(spark):
    t = dt.datetime(2026, 5, 20, tzinfo=UTC)
    good = body_of(doc("NA1_1", [participant(1, ["A"])]))
    df = spark.createDataFrame([
        response("NA1_1", 200, good, t), response("NA1_2", 403, "{}", t), response("NA1_3", 429, "{}", t),
        response("NA1_4", 500, "{}", t), response("NA1_5", 404, "{}", t),
        # A truncated body, made up for the test.
        response("NA1_6", 200, good[:200], t),
    ], MATCH_RESPONSES)
    outcomes = dict((r[0], r[3]) for r in responses.triage_responses(df).collect())
    assert [outcomes[f"NA1_{i}"] for i in range(1, 6)] == ["use", "skip", "retry", "retry", "fatal"]
    accepted = responses.accepted_documents(df, "31.10.1")
    assert [r[0] for r in accepted.collect()] == ["NA1_1"]
    flagged = responses.malformed_flag(df).where("malformed").select("match_id").collect()
    assert [r[0] for r in flagged] == ["NA1_6"]


def test_previous_day_window_edges(spark):
    rd = dt.date(2026, 5, 20)
    df = spark.createDataFrame([
        ("p", "in1", dt.datetime(2026, 5, 19, 0, 0, 0, tzinfo=UTC)),
        ("p", "in2", dt.datetime(2026, 5, 19, 23, 59, 59, tzinfo=UTC)),
        ("p", "out", dt.datetime(2026, 5, 20, 0, 0, 0, tzinfo=UTC)),
        ("p", "null", None),
    ], MATCH_HISTORY)
    assert sorted(r[1] for r in discovery.previous_day_window(df, rd).collect()) == ["in1", "in2"]
    # In another zone the day starts at another instant.
    ny = sorted(r[1] for r in discovery.previous_day_window(df, rd, "America/New_York").collect())
    assert ny == ["in2", "out"]


def test_history_limit_and_unique_ids(spark):
    base = dt.datetime(2026, 5, 19, 1, 0, tzinfo=UTC)
    hist = [("busy", f"M{i:02d}", base + dt.timedelta(minutes=i)) for i in range(21)]
    hist += [("busy", "M20", base + dt.timedelta(minutes=20))]  # exact repeat
    hist += [("other", "M20", base + dt.timedelta(minutes=20))]
    df = spark.createDataFrame(hist, MATCH_HISTORY)
    puuids = spark.createDataFrame([("busy",), ("other",)], "puuid string")
    listed = discovery.player_match_history(df, puuids, dt.date(2026, 5, 20))
    busy = sorted(r[1] for r in listed.where("puuid = 'busy'").collect())
    assert busy == [f"M{i:02d}" for i in range(1, 21)]
    ids = dict((r[0], r[1]) for r in discovery.unique_match_ids(listed).collect())
    assert ids["M20"] == 2 and len(ids) == 20


def test_patch_change(spark):
    feed = spark.createDataFrame([
        (dt.date(2026, 5, 1), ["14.9.1", "14.8.1"]),
        (dt.date(2026, 5, 2), ["14.10.1", "14.9.1"]),
        (dt.date(2026, 5, 2), ["14.10.1", "14.9.1"]),
        (dt.date(2026, 5, 3), ["14.10.1", "14.11.1"]),
    ], VERSION_FEED)
    got = rows(versions.detect_patch_change(feed, "14.9.1"))
    assert got == [
        (dt.date(2026, 5, 1), "14.9.1", "14.9.1", False),
        (dt.date(2026, 5, 2), "14.10.1", "14.9.1", True),
        (dt.date(2026, 5, 3), "14.10.1", "14.10.1", False),
    ]


@pytest.fixture(scope="module")
def edge_tables(spark, tmp_path_factory):
    """Lobbies of 4 and 9, a rounding tie, a NULL augment, tied items, two-rarity champions."""
    small = doc("NA1_4", [participant(p, ["Aug_X"]) for p in range(1, 5)])
    big = doc("NA1_9", [participant(p, ["Aug_Y"]) for p in range(1, 10)])
    # Forty plays of one augment whose placements sum to 41.
    tie = [doc(f"NA1_T{i}", [participant(2 if i == 0 else 1, ["Aug_Tie"])]) for i in range(40)]
    null_aug = doc("NA1_N", [participant(3, [None, "Aug_X"])])
    counts = {"I9a": 9, "I9b": 9, "I7": 7, "I5a": 5, "I5b": 5, "I4": 4}
    items = [name for name, c in counts.items() for _ in range(c)]
    tied = doc("NA1_I", [participant(1, [], [], [unit("Set31_Hero", 1, 0, items)])])
    rarities = doc("NA1_R", [participant(1, [], [trait("Set31_A", 1)],
                                         [unit("Set31_TwoCost", 1, 0), unit("Set31_TwoCost", 2, 1),
                                          unit("Set31_Same", 1, 2), unit("Set31_Same", 2, 3), unit("Unlisted", 1, 0)])])
    cat = [catalog("champion", "31.10.1", {"a": ("Set31_TwoCost", "Two Cost"), "b": ("Set31_Same", "Same")})]
    folder = str(tmp_path_factory.mktemp("edges"))
    return write_tables(spark, folder, match_docs=[small, big, *tie, null_aug, tied, rarities], asset_catalog=cat)


def test_lobbies_of_any_size(spark, edge_tables):
    counts = dict(rows(boards.explode_participants(spark, edge_tables).groupBy("match_id").count()))
    assert counts["NA1_4"] == 4 and counts["NA1_9"] == 9
    flagged = {r[0] for r in audits.lobby_size_audit(spark, edge_tables).collect()}
    assert {"NA1_4", "NA1_9"} <= flagged


def test_exact_half_up_and_null_augment(spark, edge_tables):
    got = {r[0]: tuple(r[1:]) for r in reports.augment_stats(spark, edge_tables).collect()}
    assert got["Aug_Tie"][0] == 1.03
    assert got[None] == (3.0, None, None, 0)


def test_top_items_keep_ties(spark, edge_tables):
    got = rows(reports.top_champion_items(spark, edge_tables))
    assert [r[1] for r in got] == ["I5a", "I5b", "I7", "I9a", "I9b"]


def test_costs_by_distinct_cost(spark, edge_tables):
    got = rows(reports.champ_stats(spark, edge_tables).select("champion", "cost", "times_played"))
    assert ("Two Cost", 1, 2) in got and ("Two Cost", 2, 2) in got
    assert ("Same", 3, 2) in got and ("Unlisted", 1, 1) in got


def test_trait_pairs_stop_at_the_shorter_list(spark):
    df = spark.createDataFrame([("M", 1, ["a", "b", "c"], [1, 2])],
                               "match_id string, placement bigint, trait_names array<string>, trait_styles array<bigint>")
    assert facts.trait_rows_of_facts(df).count() == 2


def test_loading_twice_changes_nothing(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "lake")
    first = rows(lake_plans.write_match_lake(spark, tables, lake_path=path))
    second = rows(lake_plans.write_match_lake(spark, tables, lake_path=path))
    assert first == second and sum(r[2] for r in first) > 0


def test_incremental_equals_bulk(spark, data_root):
    tables = os.path.join(data_root, "odd")
    loaded = rows(fact_plans.incremental_match_load(spark, tables))
    ranked = rows(audits.ranked_current_patch(spark, tables).select("match_id", "first_ingest_date"))
    first_day = dict(ranked)
    assert {r[0] for r in loaded} == set(first_day)
    assert all(r[2] == first_day[r[0]] for r in loaded)


def test_retention_keeps_current_recent_partitions(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    kept = rows(lake_plans.patch_rollover_retention(spark, tables))
    assert kept and {r[0] for r in kept} == {"31.10.1"}
    assert min(r[1] for r in kept) >= dt.date(2026, 4, 28)


def test_catalog_lookups_keep_duplicate_entries(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    entries = catalog_plans.parse_asset_catalog(spark, tables)
    per_id = entries.groupBy("kind", "catalog_version", "id").count().where("count > 1").count()
    assert per_id > 0


def test_published_reports_are_ordered(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from lobbylens.operators.catalog import NameLookup
    from lobbylens.operators.matches import ranked_matches
    from lobbylens.sources.tables import read_table
    from lobbylens.sources.workspace import Workspace
    ws = Workspace(spark, "ordered-reports")
    fact_plans.write_fact_tables(ranked_matches(read_table(spark, tables, "match_docs")), ws.table("facts"), "31.10.1")
    names = NameLookup(read_table(spark, tables, "asset_catalog"), "31.10.1")
    fact_plans.write_reports(fact_plans.build_reports(spark, ws.table("facts"), names, "31.10.1"), ws.table("reports"))
    augments = [r["times_played"] for r in spark.read.parquet(ws.table("reports/augment_stats")).collect()]
    assert augments == sorted(augments, reverse=True) and augments
    champs = [r["avg_placement"] for r in spark.read.parquet(ws.table("reports/champ_stats")).collect()]
    assert champs == sorted(champs) and champs


def test_retention_drops_only_expired_partitions_and_repeats_cleanly(spark, data_root):
    from lobbylens.sources import lake
    from lobbylens.sources.workspace import Workspace
    from lobbylens.sources.tables import read_table
    tables = os.path.join(data_root, "sf0.001")
    ws = Workspace(spark, "retention-check")
    docs = read_table(spark, tables, "match_docs").withColumn("patch", patch_of(F.col("info.game_version")))
    lake.overwrite_partitions(docs, ws.table("lake"))
    assert lake.drop_expired_partitions(ws, ws.table("lake"), None, dt.date(2026, 5, 28), 30) == []
    read_table(spark, tables, "asset_catalog").write.parquet(ws.table("lookups"))
    first = lake.drop_expired_partitions(ws, ws.table("lake"), "31.10.1", dt.date(2026, 5, 28), 30)
    second = lake.drop_expired_partitions(ws, ws.table("lake"), "31.10.1", dt.date(2026, 5, 28), 30)
    assert first and not second
    assert spark.read.parquet(ws.table("lookups")).count() == read_table(spark, tables, "asset_catalog").count()
    kept = lake.read_lake(spark, ws.table("lake")).select("patch").distinct().collect()
    assert [r[0] for r in kept] == ["31.10.1"]


def test_retention_refuses_folders_it_did_not_create(spark, tmp_path):
    from lobbylens.sources.workspace import Workspace
    ws = Workspace(spark, "refuse-check")
    with pytest.raises(PermissionError):
        ws.delete(str(tmp_path))


def test_corrupt_bodies_are_set_aside(spark):
    t = dt.datetime(2026, 5, 20, tzinfo=UTC)
    good = body_of(doc("NA1_1", [participant(1, ["A"])]))
    # A truncated body, made up for the test.
    df = spark.createDataFrame([response("NA1_1", 200, good, t), response("NA1_2", 200, good[:50], t),
                                response("NA1_3", 404, "not json", t)], MATCH_RESPONSES)
    assert [r[0] for r in responses.corrupt_responses(df).collect()] == ["NA1_2"]


def test_daily_refresh_runs_every_step_in_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    steps = [(r["step"], r["rows"]) for r in refresh_plans.daily_refresh(spark, tables).collect()]
    names = [s for s, _ in steps]
    assert names[:5] == ["retention", "ingest", "flatten", "unit_rarity", "catalog_refresh"]
    assert sorted(names[5:]) == ["report:augment_stats", "report:champ_stats", "report:top_champion_items",
                                 "report:trait_stats"]
    assert all(n > 0 for _, n in steps)


def test_incremental_load_leaves_finished_days_alone(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "facts")
    first = rows(fact_plans.incremental_match_load(spark, tables, facts_root=root))
    started = dt.datetime.now()
    again = rows(fact_plans.incremental_match_load(spark, tables, facts_root=root))
    assert first == again and first
    written = [os.path.getmtime(os.path.join(root, "participants", d)) for d in os.listdir(os.path.join(root, "participants"))
               if d.startswith("load_date=")]
    assert written and max(written) < started.timestamp()


def test_augment_tiers(spark):
    from lobbylens.functions.game import augment_tier
    names = ["Golden Orchard II", "Set31_Augment_HastyBeaconIII", "Cosmic Harvest I", "Item IV", "X", None, "ALPHA I"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(augment_tier(F.col("n"))).collect()] == [2, 3, 1, None, None, None, 1]
