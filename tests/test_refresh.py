"""Runs that follow each other into one folder: catching up, repeats, stops between writes.  Rows are made up or from the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lobbylens.functions.time import utc_date
from lobbylens.operators import responses
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_matches
from lobbylens.plans import facts, refresh, reports
from lobbylens.rules import CURRENT_PATCH
from lobbylens.schemas import TABLES
from lobbylens.sources import lake
from lobbylens.sources.releases import Releases
from lobbylens.sources.tables import read_table
from tests.builders import body_of, catalog, doc, response, write_tables
from tests.test_daily_runs import OLD, at, board, day, rows


def feed(*days):
    return [{"fetched_on": d, "versions": list(v)} for d, v in days]


def with_feed(spark, tables, folder, versions):
    """The test tables with another version feed."""
    for name in TABLES:
        df = spark.createDataFrame(versions, TABLES[name]) if name == "version_feed" else read_table(spark, tables, name)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def landed_by(spark, tables, folder, patch, last):
    """Tables whose match_docs are all documents that landed by a day, those of accepted responses included."""
    fetched = responses.accepted_documents(read_table(spark, tables, "match_responses"), patch)
    docs = read_table(spark, tables, "match_docs").unionByName(
        fetched.withColumn("ingest_date", utc_date(F.col("fetched_at"))).drop("patch", "fetched_at"))
    docs.where(F.col("ingest_date") <= F.lit(last)).write.parquet(os.path.join(folder, "match_docs.parquet"))
    read_table(spark, tables, "asset_catalog").write.parquet(os.path.join(folder, "asset_catalog.parquet"))
    return folder


def test_every_run_equals_a_fresh_one(spark, data_root, tmp_path):
    days = [(day(8), "31.9.1"), (day(14), "31.9.1"), (day(24), "31.10.1"), (day(28), None)]
    tables = with_feed(spark, os.path.join(data_root, "odd"), str(tmp_path / "in"), feed(*[(d, [v] if v else []) for d, v in days]))
    root = str(tmp_path / "out")
    got = rows(refresh.catch_up_refresh(spark, tables, root))
    assert len(got) == 16
    patch = None
    for i, (run_date, listed) in enumerate(days):
        patch = listed or patch
        direct = landed_by(spark, tables, str(tmp_path / f"direct-{i}"), patch, run_date)
        games = reports.ranked_docs(spark, direct, patch).count()
        want = {}
        for name in facts.REPORTS:
            report = getattr(reports, name)(spark, direct, patch)
            plays = sum(r[refresh.PLAYS.get(name, "times_played")] for r in report.collect())
            want[name] = (run_date, patch, name, games, report.count(), plays)
            if run_date == days[-1][0]:
                assert rows(Releases(spark, root, refresh.FACTS).report(name)) == rows(report), name
        assert [r for r in got if r[0] == run_date] == [want[n] for n in sorted(want)]
    assert rows(refresh.catch_up_refresh(spark, tables, root)) == got


def test_a_run_sums_only_new_games(spark, tmp_path, monkeypatch):
    """Games known before aren't summed again, unless names change or an earlier date was run in between."""
    names = lambda name: NameLookup(spark.createDataFrame([catalog("augment", CURRENT_PATCH, {"a": ("A", name)})], TABLES["asset_catalog"]), CURRENT_PATCH)
    docs = [doc(f"NA1_{n}", board("A"), day(n)) for n in (1, 2, 3)]
    store, summed, report_sums = Releases(spark, str(tmp_path / "out"), refresh.FACTS), [], refresh.report_sums

    def counted(tables, lookup):
        summed.append(tables["player_facts"].select("match_id").distinct().count())
        return report_sums(tables, lookup)

    monkeypatch.setattr(refresh, "report_sums", counted)

    def run(last, name="First"):
        landed = ranked_matches(spark.createDataFrame(docs[:last], TABLES["match_docs"]), CURRENT_PATCH)
        refresh.add_games(store, landed, CURRENT_PATCH, names(name), day(last))
        return [(r["augment"], r["times_played"]) for r in store.report("augment_stats").collect()]

    players = len(board("A"))
    assert [run(n) for n in (1, 2, 3)] == [[("First", n * players)] for n in (1, 2, 3)] and summed == [1, 1, 1]
    assert run(1) == [("First", players)] and run(2) == [("First", 2 * players)] and summed[3:] == [1, 1]
    assert run(3, "Second") == [("Second", 3 * players)] and summed[5:] == [3]


@pytest.fixture()
def small(spark, tmp_path):
    """Games of a patch that lives longer than raw documents are kept."""
    names = [catalog("item", v, {"b": ("TFT_Item_Bow", "Bow")}) for v in ("31.9.1", "31.10.1")]
    june = dt.date(2026, 6, 12)
    fetched = doc("NA1_5", board("Fetched"), day(2))
    return write_tables(
        spark, str(tmp_path / "tables"), asset_catalog=names,
        match_docs=[doc("NA1_1", board("First"), day(1)), doc("NA1_2", board("Later"), june), doc("NA1_3", board("Old"), day(1), version=OLD),
                    doc("NA1_4", board("Future"), june + dt.timedelta(days=1))],
        match_responses=[response("NA1_5", 200, body_of(fetched), at(2)), response("NA1_6", 200, body_of(fetched)[:40], at(2))],
        version_feed=feed((day(1), ["31.10.1"]), (day(2), ["31.10.1"]), (june, ["31.10.1"])))


def test_facts_outlive_raw_documents(spark, small, tmp_path):
    root = str(tmp_path / "out")
    refresh.catch_up_refresh(spark, small, root)
    report = lambda: {r["augment"] for r in Releases(spark, root, refresh.FACTS).report("augment_stats").collect()}
    assert report() == {"First", "Later", "Fetched"}
    assert spark.table(lake.catalog_lake(spark, f"{root}/lake")).count() == 0
    assert lake.read_lake(spark, f"{root}/lake").count() == 1  # the file itself isn't deleted
    assert [r["match_id"] for r in spark.read.parquet(f"{root}/malformed").collect()] == ["NA1_6"]
    out = str(tmp_path / "daily")
    for run_date in (day(1), dt.date(2026, 6, 12)):
        refresh.daily_refresh(spark, small, run_date, output_root=out)
    assert {r["augment"] for r in Releases(spark, out, refresh.FACTS).report("augment_stats").collect()} == {"First", "Later"}


def test_a_stop_between_writes_leaves_the_last_release(spark, small, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    names = NameLookup(read_table(spark, small, "asset_catalog"), CURRENT_PATCH)
    store = Releases(spark, root, refresh.FACTS)
    seen = lambda: {name: rows(store.report(name)) for name in facts.REPORTS}
    refresh.refresh_day(spark, small, root, day(1), CURRENT_PATCH, names)
    before, last = seen(), store.latest()
    with monkeypatch.context() as stopped:
        stopped.setattr(Releases, "_announce", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        for _ in range(2):
            with pytest.raises(RuntimeError):
                refresh.refresh_day(spark, small, root, day(2), CURRENT_PATCH, names)
    assert seen() == before and store.latest() == last
    refresh.refresh_day(spark, small, root, day(2), CURRENT_PATCH, names)
    after = seen()
    assert after != before
    refresh.refresh_day(spark, small, root, day(2), CURRENT_PATCH, names)
    assert seen() == after


def test_parts_are_merged_and_used_again(spark, tmp_path):
    store, first = Releases(spark, str(tmp_path), {"t": "x long"}), 0
    for i in range(20):
        forget = {9: 5, 14: 12}.get(i)
        first = forget or first
        release = store.publish({"t": spark.createDataFrame([(i,)], "x long")}, lambda t: {"r": t["t"].groupBy().sum("x")}, "p",
                                forget=F.col("x") < forget if forget else None)
        kept = list(range(first, i + 1))
        assert sorted(r[0] for r in store.facts("t", release).collect()) == kept
        assert store.report("r").first()[0] == sum(kept) and store.latest() == release
        assert len(release.part_numbers()) <= 4
    assert len(os.listdir(tmp_path / "facts" / "t")) <= 6
