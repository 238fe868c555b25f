"""Champion pairs, champion effects, star upgrades, patch shifts and lost games on made-up matches."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from lobbylens.plans import fetch, meta, reports
from lobbylens.rules import CURRENT_PATCH, PREVIOUS_PATCH
from tests.builders import UTC, body_of, catalog, doc, participant, response, trait, unit, write_tables

BOARDS = [(1, "A A B"), (2, "A B C"), (3, "A"), (4, "B C"), (5, ""), (6, "A C"), (7, "C"), (8, "A B C D"), (None, "A B")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    game = [participant(p, units=[unit(c, tier=1 + i) for i, c in enumerate(cs.split())]) for p, cs in BOARDS]
    return write_tables(spark, str(tmp_path_factory.mktemp("boards")), match_docs=[doc("M1", game), doc("M1", game, requested="M2")])


def test_pairs(spark, tables):
    got = {(r[0], r[1]): tuple(r[2:]) for r in meta.champion_pair_synergy(spark, tables).collect()}
    assert got["A", "B"] == (4, pytest.approx(4 * 9 / (6 * 5)), 3.67, 50.0, 25.0)
    assert got["A", "D"] == (1, pytest.approx(1 * 9 / (6 * 1)), 8.0, 0.0, 0.0)
    assert set(got) == set(itertools.combinations("ABCD", 2))


def test_impacts_solve_the_penalised_regression(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in meta.champion_placement_impact(spark, tables).collect()}
    placed = [(p, set(cs.split())) for p, cs in BOARDS if p]
    x = np.array([[1.0, *(c in cs for c in "ABCD")] for _, cs in placed])
    # The penalty as four more observations of zero.
    solved = np.linalg.lstsq(np.vstack([x, np.eye(5)[1:]]), np.array([p for p, _ in placed] + [0] * 4), rcond=None)[0]
    assert [got[c][2] for c in "ABCD"] == pytest.approx(solved[1:])
    assert got["A"][:2] == (5, 4.0) and got["D"][:2] == (1, 8.0)


def test_star_upgrades(spark, tables):
    got = {r["champion"]: tuple(r)[1:] for r in reports.champion_star_upgrade_rate(spark, tables).collect()}
    assert got == {"A": (1, 7, 14.29, 0.0), "B": (1, 5, 80.0, 20.0), "C": (1, 5, 80.0, 40.0), "D": (1, 1, 100.0, 100.0)}


def test_patch_shift(spark, tmp_path):
    old = [participant(2, ["Aug"], [trait("T", 1)], [unit("X_Akali", items=["I", "I"]), unit("Old", items=None)]), participant(4)]
    new = [participant(1, ["Aug", None], [trait("T", 0)], [unit("X_Akali", items=["I", "Bag"])])]
    names = [catalog("item", PREVIOUS_PATCH, {"i": ("I", "Sword")}), catalog("item", CURRENT_PATCH, {"b": ("Bag", "Empty Bag")}),
             catalog("champion", PREVIOUS_PATCH, {"o": ("Old", "Oldie")})]
    folder = write_tables(spark, str(tmp_path), asset_catalog=names, match_docs=[doc("M1", old, version="31.9.2"), doc("M2", new)])
    got = {(r[0], r[1]): tuple(r[2:]) for r in meta.patch_meta_shift(spark, folder).collect()}
    assert got == {
        ("champion", "X_Akali"): ("K/DA Akali", 1, 1, 50.0, 100.0, 2.0, 1.0, -1.0),
        ("champion", "Old"): ("Oldie", 1, 0, 50.0, 0.0, 2.0, None, None),
        ("item", "I"): ("Sword", 1, 1, 50.0, 100.0, 2.0, 1.0, -1.0),
        ("trait", "T"): ("T", 1, 0, 50.0, 0.0, 2.0, None, None),
        ("augment", "Aug"): ("Aug", 1, 1, 50.0, 100.0, 2.0, 1.0, -1.0),
    }


def test_builds_belong_to_one_unit(spark, tmp_path):
    """Two copies of a champion on a board aren't pooled; ids that share a name give one build."""
    game = [participant(2, units=[unit("A", items=["S", "B"]), unit("A", items=["B2", "S", None]), unit("A", items=["S", "S"]), unit("A", items=["Bag"])]),
            participant(7, units=[unit("A", items=["S", "B", "Bag"]), unit("A", items=None)])]
    names = catalog("item", CURRENT_PATCH, {k: (k, n) for k, n in {"S": "Sword", "B": "Bow", "B2": "Bow", "Bag": "Empty Bag"}.items()})
    folder = write_tables(spark, str(tmp_path), asset_catalog=[names], match_docs=[doc("M1", game)])
    assert {tuple(r) for r in meta.champion_item_builds(spark, folder).collect()} == {
        ("A", "Bow + Sword", 2, 3.67, 66.67, 0.0, 3), ("A", "Sword + Sword", 2, 2.0, 100.0, 0.0, 1)}


def test_cores_are_the_largest_common_groups(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in meta.composition_cores(spark, tables, percent=30).collect()}
    assert got == {"A + B": (2, 4, 44.44, 3.67, 50.0, 25.0), "A + C": (2, 3, 33.33, 5.33, 33.33, 0.0),
                   "B + C": (2, 3, 33.33, 4.67, 66.67, 0.0)}
    assert meta.composition_cores(spark, tables, percent=10).count() == 1
    every = {r[0]: r[2] for r in meta.composition_cores(spark, tables, percent=60).collect()}
    assert every == {"A": 6}


def test_top_players_are_told_by_the_last_snapshot(spark, tmp_path):
    """P1 leaves the ladder on the 20th and P2 joins it; the game of the 25th has no top player."""
    at = lambda day: dt.datetime(2026, 5, day, 23, 30, tzinfo=UTC)
    game = lambda *champions: [participant(i + 1, units=[unit(c)]) for i, c in enumerate(champions)]
    entry = lambda name: {"summonerId": name, "leaguePoints": 1, "wins": 1, "losses": 1}
    snap = lambda day, *names, tier="challenger": {"region": "NA1", "tier": tier, "fetched_on": dt.date(2026, 5, day), "entries": [entry(n) for n in names]}
    account = lambda i: {"region": "NA1", "summoner_id": f"S{i}", "puuid": f"P{i}", "account_name": "n", "fetched_at": at(1)}
    folder = write_tables(
        spark, str(tmp_path), summoner_accounts=[account(1), account(1), account(2)],
        ladder_snapshots=[snap(18, "S1", "S1"), snap(20, "S2"), snap(24, "S9"), snap(25, "S1", tier="diamond")],
        match_docs=[doc("M1", game("A", "B"), game_datetime=at(19)), doc("M2", game("A", "B"), game_datetime=at(20)),
                    doc("M3", game("A", "C"), game_datetime=at(25)), doc("M4", game("A", "C"), game_datetime=at(10))])
    assert {tuple(r)[1:] for r in meta.top_player_edge(spark, folder).collect()} == {
        ("A", "A", 1, 1, 50.0, 50.0, 1.0, 1.0), ("B", "B", 1, 1, 50.0, 50.0, 2.0, 2.0)}


def test_every_listed_game_is_traced(spark, tmp_path):
    at = dt.datetime(2026, 5, 20, 23, 30, tzinfo=UTC)
    wanted = {"landed": "reported", "filed": "reported", "fetched": "reported", "old": "other patch", "normal": "other queue",
              "cut": "bad body", "wrong": "bad body", "refused": "skip", "gone": "fatal", "busy": "retry", "none": "never fetched"}
    docs = [doc("landed", []), doc("filed", [], requested="none"), doc("old", [], version="31.9.4"), doc("normal", [], queue_id=1090)]
    fetched = [response("fetched", 200, body_of(doc("fetched", [])), at), response("fetched", 500, None, at),
               response("cut", 200, body_of(doc("cut", []))[:-3], at), response("wrong", 200, body_of(doc("landed", [])), at),
               response("refused", 403, None, at), response("refused", 404, None, at), response("gone", 404, None, at),
               response("gone", 429, None, at), response("busy", 429, None, at), response("old", 403, None, at)]
    listed = [{"puuid": p, "match_id": m, "played_at": t} for m in wanted for p, t in (("P1", at), ("P2", None))]
    folder = write_tables(spark, str(tmp_path), match_docs=docs, match_responses=fetched, match_history=listed)
    got = fetch.trace_listed_matches(spark, folder).collect()
    assert {r["match_id"]: r["outcome"] for r in got} == wanted and len(got) == len(wanted)
    assert {r["played_on"] for r in got} == {dt.date(2026, 5, 20)}


def test_without_games(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    for job in (meta.champion_pair_synergy, meta.champion_placement_impact, meta.patch_meta_shift,
                meta.champion_item_builds, meta.composition_cores, meta.top_player_edge,
                reports.champion_star_upgrade_rate, fetch.trace_listed_matches):
        assert job(spark, folder).collect() == []
