"""Live reports across restarts and patch changes, and the SQL views behind the reports.  Rows are made up or from the test tables."""

from __future__ import annotations

import datetime as dt
import os

from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_matches
from lobbylens.plans import boards, facts, refresh, reports, views
from lobbylens.schemas import MATCH_DOCS, MATCH_RESPONSES, VERSION_FEED
from lobbylens.sources.releases import Releases
from lobbylens.sources.tables import read_table
from lobbylens.streaming import live
from tests.builders import body_of, catalog, doc, response, write_tables
from tests.test_daily_runs import OLD, at, board, day, rows
from tests.test_refresh import landed_by

NEW = "31.10.1"


def test_live_reports_equal_a_batch_run(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    direct = landed_by(spark, tables, str(tmp_path), NEW, dt.date(2026, 12, 31))
    got = {}
    for r in live.live_report_refresh(spark, tables).collect():
        got.setdefault(r["report"], []).append(tuple(r)[1:])
    for name in facts.REPORTS:
        key, detail = live.REPORT_KEYS[name]
        want = [(r[key], str(r[detail]) if detail else "", r["avg_placement"], r[refresh.PLAYS.get(name, "times_played")])
                for r in getattr(reports, name)(spark, direct, NEW).collect()]
        assert sorted(got[name], key=str) == sorted(want, key=str) and want, name


def test_live_reports_over_restarts_and_a_patch_change(spark, tmp_path):
    """Games of the next patch wait for it; ended patches are forgotten; repeats and replays add nothing."""
    names = spark.createDataFrame([catalog("item", v, {"b": ("TFT_Item_Bow", "Bow")}) for v in ("31.9.1", NEW)])
    docs_path, log_path, root = (str(tmp_path / x) for x in ("docs", "log", "out"))

    def arrive(docs=(), log=()):
        spark.createDataFrame(list(docs), MATCH_DOCS).coalesce(1).write.mode("append").parquet(docs_path)
        spark.createDataFrame(list(log), MATCH_RESPONSES).coalesce(1).write.mode("append").parquet(log_path)

    def run(*versions):
        feed = spark.createDataFrame([{"fetched_on": day(13 + i), "versions": [v]} for i, v in enumerate(versions)], VERSION_FEED)
        store = live.start_live_refresh(spark, docs_path, log_path, names, feed, root, max_files_per_trigger=1)
        return store, {r["name"]: r["times_played"] for r in live.report_rows(store).where("report = 'augment_stats'").collect()}

    old, new = doc("NA1_1", board("Old"), day(13), version=OLD), doc("NA1_2", board("Early"), day(13))
    fetched = doc("NA1_3", board("Fetched"), day(14))
    arrive([old, new, old], [response("NA1_3", 200, body_of(fetched), at(14)), response("NA1_4", 200, body_of(fetched)[:30], at(14))])
    store, plays = run("31.9.1")
    assert plays == {"Old": 2}
    assert run("31.9.1")[1] == plays
    assert run("31.9.1", NEW)[1] == {"Early": 2, "Fetched": 2}  # nothing has arrived, but the patch changed
    arrive([old, new, doc("NA1_5", board("Late"), day(20))], [response("NA1_3", 200, body_of(fetched), at(15))])
    for _ in range(2):
        store, plays = run("31.9.1", NEW)
        assert plays == {"Early": 2, "Fetched": 2, "Late": 2}
    latest = store.latest()
    for table in live.TABLES:
        assert {r[0] for r in store.facts(table, latest).select("patch").distinct().collect()} == {NEW}, table
    assert [r["match_id"] for r in store.facts("documents", latest).collect()] == ["NA1_3"]
    assert [r["match_id"] for r in spark.read.parquet(f"{root}/malformed").collect()] == ["NA1_4"]
    for i in range(6):
        arrive([doc(f"NA1_1{i}", board("More"), day(21))])
    store, plays = run("31.9.1", NEW)
    assert plays["More"] == 12 and len(store.latest().part_numbers()) <= 5
    replay = live.live_batch(store, NameLookup(names, NEW), NEW, ["31.9.1"])
    everything = spark.read.schema(MATCH_DOCS).parquet(docs_path).unionByName(
        spark.read.schema(MATCH_RESPONSES).parquet(log_path), allowMissingColumns=True)
    replay(everything, 99)
    assert run("31.9.1", NEW)[1] == plays


def test_views_hold_the_steps_and_give_the_reports(spark, data_root, tmp_path):
    tables, root = os.path.join(data_root, "odd"), str(tmp_path / "out")
    summary = {r["name"]: tuple(r) for r in views.publish_report_views(spark, tables, root=root, database="steps").collect()}
    table = lambda name: spark.table(f"steps.{name}")
    expected = {
        "augments_played_all": boards.explode_augments(spark, tables),
        "traits_played_all": boards.explode_participants(spark, tables).select("match_id", "placement", "trait_names", "trait_styles"),
        "champs_played_all": boards.explode_unit_items(spark, tables),
        "champ_costs": boards.champ_costs(spark, tables),
        "int_champs_played_all": boards.champion_loadouts(spark, tables),
        "int_traits_all": boards.label_trait_styles(spark, tables),
        "int_champ_items": reports.top_champion_items(spark, tables),
        **{name: getattr(reports, name)(spark, tables) for name in views.CORE},
    }
    assert set(summary) == set(expected)
    for name, want in expected.items():
        found = rows(table(name).select(want.columns))
        assert found == rows(want), name
        games = want.select("match_id").distinct().count() if "match_id" in want.columns else None
        assert summary[name][3:] == (len(found), games), name
    spark.catalog.setCurrentDatabase("steps")
    try:
        for name, query in views.CORE.items():
            assert rows(spark.sql(query).select(expected[name].columns)) == rows(expected[name]), name
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_views_follow_new_games_and_tables_the_next_publishing(spark, tmp_path):
    names = [catalog("item", NEW, {"b": ("TFT_Item_Bow", "Bow")})]
    root = str(tmp_path / "out")
    first, both = ([doc(f"NA1_{i}", board("A"), day(20)) for i in range(n)] for n in (1, 2))
    write = lambda name, docs: write_tables(spark, str(tmp_path / name), asset_catalog=names, match_docs=docs)
    views.publish_report_views(spark, write("a", first), root=root, database="growing")
    plays = lambda: (spark.table("growing.augments_played_all").count(), spark.table("growing.augment_stats").first()["times_played"])
    assert plays() == (2, 2)
    docs = ranked_matches(read_table(spark, write("b", both), "match_docs"), NEW)
    lookup = NameLookup(read_table(spark, str(tmp_path / "b"), "asset_catalog"), NEW)
    store = Releases(spark, root, refresh.FACTS)
    refresh.add_games(store, docs, NEW, lookup)
    assert plays() == (4, 2)
    for _ in range(2):
        views.create_views(store, "growing")
        assert plays() == (4, 4)
