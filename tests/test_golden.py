"""A hand-computed match through all four reports.

One made-up game of eight players with names already in display form: the
catalog is empty, so every id is its own name.
"""

from __future__ import annotations

import pytest

from lobbylens.plans import boards, reports
from tests.builders import doc, participant, trait, unit, write_tables

PATCH = "14.3.1"
AKALI, TD, NOVA, ROOK = "Akali", "TrueDamage", "Nova", "Rook"
RARITY = {AKALI: 4, TD: 4, NOVA: 0, ROOK: 6}


def u(name, tier, items=()):
    return unit(name, tier, RARITY[name], items)


GAME = [
    participant(1, ["A", "B"], [trait("Mage", 3), trait("Guard", 1)], [u(AKALI, 3, ["Sword", "Sword", "Bow"]), u(NOVA, 2)]),
    participant(2, ["A"], [trait("Mage", 3), trait("Guard", 0)], [u(AKALI, 2, ["Sword", "Bow", "Rod"])]),
    participant(3, ["B"], [trait("Mage", 1)], [u(NOVA, 1, ["Rod"]), u(NOVA, 1, ["Bow"])]),
    participant(4, ["A", "C"], [trait("Guard", 1)],
                [u(TD, 1, ["Empty Bag"]), u(ROOK, 2, ["Unstable Concoction", "Empty Bag"])]),
    participant(5, ["C"], [trait("Mage", 5)], [u(AKALI, 2, ["Sword", "Bow", "Rod"])]),
    participant(6, [], [], []),
    participant(7, ["B"], [trait("Guard", 4)], [u(NOVA, 1), u(NOVA, 2), u(TD, 2)]),
    participant(8, ["A"], [trait("Mage", 2)], [u(AKALI, 3, ["Sword", "Bow", "Rod"])]),
]


@pytest.fixture(scope="module")
def golden_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, match_docs=[doc("NA1_1", GAME, version="Version 14.3.558.1")])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_counts(spark, golden_tables):
    t = golden_tables
    assert boards.explode_participants(spark, t, PATCH).count() == 8
    assert boards.explode_augments(spark, t, PATCH).count() == 9
    assert boards.explode_unit_items(spark, t, PATCH).count() == 21
    assert boards.explode_traits(spark, t, PATCH).count() == 9
    assert boards.unit_rarity(spark, t, PATCH).count() == 4
    assert boards.champion_loadouts(spark, t, PATCH).count() == 10


def test_augment_stats(spark, golden_tables):
    assert rows(reports.augment_stats(spark, golden_tables, PATCH)) == [
        ("A", 3.75, 75.0, 25.0, 4), ("B", 3.67, 66.67, 33.33, 3), ("C", 4.5, 50.0, 0.0, 2)]


def test_champ_stats(spark, golden_tables):
    assert rows(reports.champ_stats(spark, golden_tables, PATCH)) == [
        ("K/DA Akali", 4, 3, 4.0, 50.0, 25.0, 4),
        ("Nova", 1, 2, 4.5, 50.0, 25.0, 4),
        ("Rook", 5, 2, 4.0, 100.0, 0.0, 1),
        ("True Damage Akali", 4, 2, 7.0, 0.0, 0.0, 1),
    ]


def test_trait_stats(spark, golden_tables):
    assert rows(reports.trait_stats(spark, golden_tables, PATCH)) == [
        ("Guard", "Bronze", 2.5, 100.0, 50.0, 2),
        ("Guard", "Prismatic", 7.0, 0.0, 0.0, 1),
        ("Mage", "-", 5.0, 0.0, 0.0, 1),
        ("Mage", "Bronze", 3.0, 100.0, 0.0, 1),
        ("Mage", "Gold", 1.5, 100.0, 50.0, 2),
        ("Mage", "Silver", 8.0, 0.0, 0.0, 1),
    ]


def test_top_champion_items(spark, golden_tables):
    assert rows(reports.top_champion_items(spark, golden_tables, PATCH)) == [
        ("K/DA Akali", "Bow", 4, 4.0), ("K/DA Akali", "Sword", 5, 3.4)]


def test_copies_of_the_game_count_once(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-copies"))
    copies = [doc("NA1_1", GAME, version="Version 14.3.558.1"),
              doc("NA1_1", GAME, version="Version 14.3.558.1"),
              doc("NA1_1", GAME, version="Version 14.3.558.1", requested="NA1_9")]
    write_tables(spark, folder, match_docs=copies)
    assert rows(reports.augment_stats(spark, folder, PATCH)) == [
        ("A", 3.75, 75.0, 25.0, 4), ("B", 3.67, 66.67, 33.33, 3), ("C", 4.5, 50.0, 0.0, 2)]
