"""Participant fact tables and the report inputs rebuilt from them.

Fact tables hold raw ids: unit facts (one row per unit), trait facts and
augment facts (one row per participant, lists kept).  Reports resolve names
when they are built, so a catalog refresh never requires reloading facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.operators import boards
from lobbylens.operators.catalog import NameLookup

UNIT_FACT_COLUMNS = ("match_id", "placement", "unit_name", "unit_tier", "unit_items")


def unit_facts(ranked: DataFrame, extra=None) -> DataFrame:
    """One row per unit: match_id, placement, unit_name, unit_tier, unit_rarity, unit_items (raw)."""
    units = boards.unit_rows(ranked, extra)
    keep = ["match_id", *(extra or {}).keys(), "placement"]
    return units.select(
        *keep, F.col("character_id").alias("unit_name"), F.col("tier").alias("unit_tier"),
        F.col("rarity").alias("unit_rarity"), F.col("item_ids").alias("unit_items"),
    )


def trait_facts(ranked: DataFrame, extra=None) -> DataFrame:
    """One row per participant: match_id, placement, trait_names, trait_styles (parallel lists)."""
    rows = boards.participants(ranked, "placement", "traits", extra=extra)
    keep = ["match_id", *(extra or {}).keys(), "placement"]
    return rows.select(*keep, F.col("traits.name").alias("trait_names"), F.col("traits.style").alias("trait_styles"))


def augment_facts(ranked: DataFrame, extra=None) -> DataFrame:
    """One row per participant: match_id, placement, augments."""
    rows = boards.participants(ranked, "placement", "augments", extra=extra)
    keep = ["match_id", *(extra or {}).keys(), "placement"]
    return rows.select(*keep, "augments")


def units_of_facts(units: DataFrame) -> DataFrame:
    """Unit facts in the shape of :func:`boards.unit_rows`, with the rarity where the facts hold it."""
    rarity = [F.col("unit_rarity").alias("rarity")] if "unit_rarity" in units.columns else []
    return units.select(
        "match_id", "placement", F.col("unit_name").alias("character_id"), *rarity,
        F.col("unit_tier").alias("tier"), F.col("unit_items").alias("item_ids"),
    )


def trait_rows_of_facts(traits: DataFrame) -> DataFrame:
    """Trait facts unnested by position.

    Names and styles are paired by position, as a join of the two unnested
    lists on (match, placement, position) would pair them: positions beyond
    the shorter list give no row.
    """
    names, styles = F.col("trait_names"), F.col("trait_styles")
    zipped = F.slice(F.arrays_zip(names.alias("name"), styles.alias("style")), 1, F.least(F.size(names), F.size(styles)))
    return traits.select("match_id", "placement", F.posexplode(zipped).alias("position", "t")).select(
        "match_id", "placement", F.col("position").cast("int").alias("position"),
        F.col("t.name").alias("trait_id"), F.col("t.style").alias("style_code"),
    )


def augment_rows_of_facts(augments: DataFrame, names: NameLookup) -> DataFrame:
    """Augment facts unnested under display names: match_id, placement, augment."""
    picks = augments.select("match_id", "placement", F.explode("augments").alias("augment_id"))
    return names.attach(picks, "augment", "augment_id", "augment").select("match_id", "placement", "augment")


def report_inputs(units: DataFrame, traits: DataFrame, augments: DataFrame, rarity: DataFrame,
                  names: NameLookup) -> dict[str, DataFrame]:
    """The inputs of the four published reports, built from fact tables."""
    unit_items = boards.items_of_units(units_of_facts(units), names)
    costs = boards.champ_costs(rarity, names)
    labelled = boards.label_trait_styles(names.attach(trait_rows_of_facts(traits), "trait", "trait_id", "trait"))
    return {
        "augments": augment_rows_of_facts(augments, names),
        "costed_loadouts": boards.attach_champion_cost(boards.loadout_keys(unit_items), costs),
        "active_traits": boards.active_traits(labelled),
        "equipped": boards.equipped_items(unit_items),
    }
