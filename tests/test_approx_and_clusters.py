"""Approximate reports stay within their stated error of brute-force counts; archetypes cover every board."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lobbylens.operators import boards as board_ops
from lobbylens.plans import approx, boards, clusters
from lobbylens.plans.common import name_lookup, ranked_docs
from lobbylens.sources.tables import read_table
from lobbylens.operators.matches import one_doc_per_match
from lobbylens.functions.text import patch_of
from lobbylens.functions.time import utc_date

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_players_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ranked = ranked_docs(spark, tables)
    exact = dict(ranked.select(utc_date(F.col("info.game_datetime")).alias("d"),
                               F.explode("info.participants.puuid").alias("p"))
                 .groupBy("d").agg(F.countDistinct("p")).collect())
    est = dict(approx.approx_distinct_players(spark, tables).collect())
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_length_quantiles_within_one_percent_rank(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    games = one_doc_per_match(read_table(spark, tables, "match_docs")).select(
        patch_of(F.col("info.game_version")).alias("patch"), F.col("info.queue_id").alias("queue_id"),
        F.col("info.game_length").alias("x")).where("x IS NOT NULL")
    lengths = {}
    for r in games.collect():
        lengths.setdefault((r["patch"], r["queue_id"]), []).append(r["x"])
    got = approx.approx_game_length_quantiles(spark, tables).collect()
    assert {(r["patch"], r["queue_id"]) for r in got} == set(lengths)
    for r in got:
        xs = sorted(lengths[(r["patch"], r["queue_id"])])
        n = len(xs)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_champion_counts_within_one_percent_of_units(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ranked = ranked_docs(spark, tables)
    named = board_ops.name_champions(board_ops.unit_rows(ranked), name_lookup(spark, tables))
    exact = dict(named.groupBy("champ_name").count().collect())
    total = sum(exact.values())
    est = dict(approx.approx_champion_play_counts(spark, tables).collect())
    for champ, n in exact.items():
        assert abs(est.get(champ, 0.0) - n) <= 0.01 * total
        if n > 0.01 * total:
            assert champ in est


def test_archetypes_cover_every_board_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    first = clusters.composition_clusters(spark, tables, k=5)
    got = first.collect()
    boards_seen = boards.explode_participants(spark, tables).count()
    assert sum(r["boards"] for r in got) == boards_seen
    assert len(got) <= 5 and all(0 <= r["top_1_pct"] <= r["top_4_pct"] <= 100 for r in got)
    again = sorted(tuple(r) for r in clusters.composition_clusters(spark, tables, k=5).collect())
    assert again == sorted(tuple(r) for r in got)
