"""Physical plans: narrow nested reads, partial deduplication, checked broadcasts, no Python rows."""

from __future__ import annotations

import os
import re

import pytest

from lobbylens.plans import approx, boards, lake as lake_plans, reports
from lobbylens.sources import lake
from lobbylens.sources.workspace import Workspace


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (\S+)", plan_text(df))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(autouse=True)
def long_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")


def test_augment_report_reads_only_placement_and_augments(spark, tables):
    schemas = " ".join(read_schemas(reports.augment_stats(spark, tables)))
    assert "augments" in schemas and "placement" in schemas
    assert "traits" not in schemas and "units" not in schemas and "puuid" not in schemas


def test_queue_filter_reaches_the_scan(spark, tables):
    text = plan_text(reports.augment_stats(spark, tables))
    assert "EqualTo(info.queue_id,1100)" in text


def test_copies_are_cut_before_the_shuffle(spark, tables):
    text = plan_text(boards.explode_participants(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dimensions_are_broadcast(spark, tables):
    text = plan_text(reports.champ_stats(spark, tables))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_python_evaluation(spark, tables):
    for df in (reports.champ_stats(spark, tables), reports.trait_stats(spark, tables),
               reports.top_champion_items(spark, tables), approx.approx_champion_play_counts(spark, tables)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_daily_scan_prunes_partitions(spark, tables):
    path = Workspace(spark, "plan-check").table("lake")
    lake_plans.write_match_lake(spark, tables, lake_path=path)
    day = lake.scan_daily_batch(lake.read_lake(spark, path), "2026-05-10")
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(ingest_date" in text and "2026-05-10" in text


def test_scan_of_a_day_reads_no_other_day(spark, tables):
    text = plan_text(lake_plans.scan_daily_batch(spark, tables, "2026-05-10"))
    assert "EqualTo(ingest_date,2026-05-10)" in text and "Exchange" not in text


def test_cost_table_is_broadcast_once_measured(spark, tables):
    df = boards.attach_champion_cost(spark, tables)
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    final = text.split("== Initial Plan ==")[0]
    cost_join = [line for line in final.splitlines() if "_cost_champion" in line and "Join" in line]
    assert cost_join and all("BroadcastHashJoin" in line for line in cost_join)
    assert "hashpartitioning(champion" not in final


def test_traits_pair_names_and_styles_without_a_join(spark, tables):
    text = plan_text(boards.explode_traits(spark, tables))
    joins = [line for line in text.splitlines() if "Join" in line and "Exchange" not in line]
    # The only join attaches display names from the catalog.
    assert len(joins) == 1 and "_lookup_id" in joins[0]


def test_board_groupings_reuse_the_game_partitioning(spark, tables):
    text = plan_text(boards.champion_loadouts(spark, tables))
    shuffles = re.findall(r"Exchange hashpartitioning\(([a-z_]+)", text)
    assert [s for s in shuffles if s not in ("kind",)] == ["game_id"]


def test_history_window_and_status_filters_reach_the_scan(spark, tables):
    from lobbylens.plans import discovery
    window = plan_text(discovery.previous_day_window(spark, tables))
    assert "PushedFilters: [IsNotNull(played_at), GreaterThanOrEqual(played_at," in window
    assert "LessThan(played_at," in window
    from lobbylens.operators import responses
    from lobbylens.sources.tables import read_table
    accepted = plan_text(responses.accepted_documents(read_table(spark, tables, "match_responses")))
    assert "EqualTo(status,200)" in accepted or "In(status, [200])" in accepted
