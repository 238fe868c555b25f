"""Streams resume after a restart without counting anything twice, and end equal to batch.

Input files are written in two rounds with a restart in between, as new
landings would arrive; all rows are made up or taken from the test tables.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lobbylens.operators import boards as board_ops
from lobbylens.operators import reports as report_ops
from lobbylens.operators import responses as response_ops
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import ranked_patch_filter
from lobbylens.plans import lake as lake_plans
from lobbylens.plans import reports
from lobbylens.sources.tables import read_table
from lobbylens.streaming import history, ingest
from lobbylens.streaming import reports as stream_reports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _split_by(df, col, folder):
    """Write ``df`` as two rounds of files (earlier and later half by ``col``); returns the writers."""
    cut = df.selectExpr(f"percentile_approx({col}, 0.5) AS c").first()["c"]
    first, second = df.where(F.col(col) <= F.lit(cut)), df.where(F.col(col) > F.lit(cut))
    return (lambda: first.write.mode("append").parquet(folder), lambda: second.write.mode("append").parquet(folder))


def test_match_ingest_restart_equals_backfill(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    source, lake, ckpt = str(tmp_path / "src"), str(tmp_path / "lake"), str(tmp_path / "ckpt")
    write_first, write_second = _split_by(read_table(spark, tables, "match_responses"), "fetched_at", source)
    write_first()
    ingest.start_match_ingest(spark, source, lake, ckpt)
    ingest.start_match_ingest(spark, source, lake, ckpt)
    write_second()
    ingest.start_match_ingest(spark, source, lake, ckpt)
    streamed = rows(ingest.landed_matches(spark, lake))
    batch = rows(lake_plans.backfill_match_lake(spark, tables).drop("ingest_date"))
    assert streamed == batch and streamed


def test_augment_stream_restart_equals_batch(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    source, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    responses = read_table(spark, tables, "match_responses")
    write_first, write_second = _split_by(responses, "fetched_at", source)
    catalog = read_table(spark, tables, "asset_catalog")
    write_first()
    stream_reports.start_augment_stats(spark, source, catalog, state, ckpt)
    write_second()
    stream_reports.start_augment_stats(spark, source, catalog, state, ckpt)
    write_second()  # the same responses arrive again
    stream_reports.start_augment_stats(spark, source, catalog, state, ckpt)
    streamed = rows(stream_reports.augment_stats_of_sums(spark, state))
    games = response_ops.earliest_per_match(response_ops.accepted_documents(responses))
    batch = report_ops.augment_stats(board_ops.explode_augments(games, NameLookup(catalog, "31.10.1")))
    assert streamed and streamed == rows(batch)


def test_replayed_batch_counts_once(spark, data_root, tmp_path):
    """Running a batch's function twice for one epoch, as a restart does, leaves the totals unchanged."""
    tables = os.path.join(data_root, "odd")
    root = str(tmp_path / "state")
    names = NameLookup(read_table(spark, tables, "asset_catalog"), "31.10.1")
    batch = response_ops.accepted_documents(read_table(spark, tables, "match_responses"))
    write = stream_reports.augment_batch(spark, names, root)
    write(batch, 0)
    once = rows(stream_reports.augment_stats_of_sums(spark, root))
    write(batch, 0)
    write(batch, 1)
    assert rows(stream_reports.augment_stats_of_sums(spark, root)) == once and once


def test_many_batches_leave_few_files(spark, data_root, tmp_path):
    tables, root = os.path.join(data_root, "odd"), str(tmp_path / "state")
    docs = ranked_patch_filter(read_table(spark, tables, "match_docs"))
    names = NameLookup(read_table(spark, tables, "asset_catalog"), "31.10.1")
    write, days = stream_reports.champion_batch(spark, names, root), sorted(r[0] for r in docs.select("ingest_date").distinct().collect())
    for epoch, day in enumerate(days):
        write(docs.where(F.col("ingest_date") == F.lit(day)), epoch)
    assert len(days) >= 12 and len(os.listdir(os.path.join(root, "facts", "seen"))) <= 5
    streamed = rows(stream_reports.champ_stats_of_sums(spark, root, read_table(spark, tables, "asset_catalog")))
    assert streamed == rows(reports.champ_stats(spark, tables))


def test_champion_stream_by_day_equals_batch(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    source, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    docs = read_table(spark, tables, "match_docs")
    write_first, write_second = _split_by(docs, "ingest_date", source)
    catalog = read_table(spark, tables, "asset_catalog")
    write_first()
    stream_reports.start_champ_stats(spark, source, catalog, state, ckpt)
    write_second()
    stream_reports.start_champ_stats(spark, source, catalog, state, ckpt)
    streamed = rows(stream_reports.champ_stats_of_sums(spark, state, catalog))
    assert streamed == rows(reports.champ_stats(spark, tables))


def test_history_dedup_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    source, root, ckpt = str(tmp_path / "src"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    hist = read_table(spark, tables, "match_history")
    hist.limit(0).write.mode("append").parquet(source)
    hist.where("played_at IS NULL OR played_at < '2026-05-15'").write.mode("append").parquet(source)
    history.start_history_dedup(spark, source, root, ckpt)
    hist.where("played_at >= '2026-05-15'").write.mode("append").parquet(source)
    hist.write.mode("append").parquet(source)
    history.start_history_dedup(spark, source, root, ckpt)
    got = history.deduplicated_history(spark, root)
    assert got.count() == hist.select("puuid", "match_id").distinct().count()
    want = hist.groupBy("puuid", "match_id").agg(F.min("played_at").alias("played_at"))
    assert rows(got) == rows(want)
