"""Flatten ranked match documents into participant, augment, trait, unit and item rows.

Participant fields are read as parallel arrays (``info.participants.placement``,
``info.participants.units`` ...) and zipped back together, so the Parquet scan
reads only the participant fields a job uses.  The zipped arrays come from one
list, so they always have equal lengths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.functions.game import champion_cost, champion_report_name, style_label, trait_with_style
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.joins import join_dimension
from lobbylens.operators.matches import game_id
from lobbylens.rules import EMPTY_BAG, INACTIVE_STYLE, TOP_PLACEMENT, UNSTABLE_CONCOCTION, WIN_PLACEMENT
from lobbylens.sources.workspace import checkpoint_root


def participants(docs: DataFrame, *fields: str, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per participant element present: ``match_id``, any ``extra`` columns, ``fields``.

    ``match_id`` is the id of the game inside the document.  Lobbies of any
    size give one row per element.
    """
    ps = F.col("info.participants")
    zipped = F.arrays_zip(*[ps.getField(f).alias(f) for f in fields])
    extras = [col.alias(name) for name, col in (extra or {}).items()]
    return docs.select(game_id(docs).alias("match_id"), *extras, F.inline(zipped))


def explode_participants(ranked: DataFrame) -> DataFrame:
    """Participant rows with their boards as parallel arrays of raw ids."""
    rows = participants(ranked, "placement", "augments", "traits", "units")
    return rows.select(
        "match_id",
        "placement",
        "augments",
        F.col("traits.name").alias("trait_names"),
        F.col("traits.style").alias("trait_styles"),
        F.col("units.character_id").alias("unit_names"),
        F.col("units.rarity").alias("unit_rarities"),
        F.col("units.tier").alias("unit_tiers"),
        F.col("units.itemNames").alias("unit_items"),
    )


def augment_picks(ranked: DataFrame) -> DataFrame:
    """One row per augment element: match_id, placement, pick (1-based), augment_id.

    An empty or NULL list gives no row; a NULL element gives a NULL id.
    """
    rows = participants(ranked, "placement", "augments")
    return rows.select(
        "match_id", "placement", F.posexplode("augments").alias("_pos", "augment_id")
    ).select("match_id", "placement", (F.col("_pos") + 1).alias("pick"), "augment_id")


def explode_augments(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """Augment picks under display names: match_id, placement, augment."""
    picks = names.attach(augment_picks(ranked), "augment", "augment_id", "augment")
    return picks.select("match_id", "placement", "augment")


def trait_rows(ranked: DataFrame) -> DataFrame:
    """One row per trait on a board: match_id, placement, position (0-based), trait_id, style_code, num_units.

    Name and style are read from the same trait element, which is what pairing
    the two lists by position means.
    """
    rows = participants(ranked, "placement", "traits")
    return rows.select("match_id", "placement", F.posexplode("traits").alias("position", "t")).select(
        "match_id",
        "placement",
        F.col("position").cast("int").alias("position"),
        F.col("t.name").alias("trait_id"),
        F.col("t.style").alias("style_code"),
        F.col("t.num_units").alias("num_units"),
    )


def explode_traits(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """Trait rows under display names: match_id, placement, position, trait, style_code."""
    rows = names.attach(trait_rows(ranked), "trait", "trait_id", "trait")
    return rows.select("match_id", "placement", "position", "trait", "style_code")


def label_trait_styles(traits: DataFrame) -> DataFrame:
    """Style label and report key of each trait row."""
    return traits.select(
        "match_id",
        "placement",
        "trait",
        style_label(F.col("style_code")).alias("style"),
        trait_with_style(F.col("trait"), F.col("style_code")).alias("trait_with_style"),
    )


def active_traits(labelled: DataFrame, inactive: str = INACTIVE_STYLE) -> DataFrame:
    """Labelled trait rows except inactive ones; unknown styles (``-``) stay."""
    return labelled.where(F.col("style") != F.lit(inactive))


def unit_rows(ranked: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per unit on a board: match_id, placement, character_id, rarity, tier, item_ids.

    An empty board gives no row.
    """
    rows = participants(ranked, "placement", "units", extra=extra)
    keep = ["match_id", *(extra or {}).keys(), "placement"]
    return rows.select(*keep, F.inline("units")).select(
        *keep, "character_id", "rarity", "tier", F.col("itemNames").alias("item_ids")
    )


def name_champions(units: DataFrame, names: NameLookup, id_col: str = "character_id",
                   name_col: str = "champ_name") -> DataFrame:
    """Add the report name of each champion id (aliases, then catalog name, then id)."""
    with_catalog = names.attach(units, "champion", id_col, "_champ", keep_catalog_name=True)
    return with_catalog.withColumn(
        name_col, champion_report_name(F.col(id_col), F.col("_champ_catalog"))
    ).drop("_champ", "_champ_catalog")


def unit_item_rows(ranked: DataFrame, names: NameLookup, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per item copy on each unit, or one row with NULL item for an itemless unit.

    Columns: match_id, extras, placement, character_id, champ_name, champ_tier,
    item_id and item (display name, else the id).
    """
    return items_of_units(unit_rows(ranked, extra), names, tuple((extra or {}).keys()))


def items_of_units(units: DataFrame, names: NameLookup, extra: tuple[str, ...] = ()) -> DataFrame:
    """Item rows of unit rows (match_id, placement, character_id, tier, item_ids and ``extra``)."""
    named = name_champions(units, names)
    keep = ["match_id", *extra, "placement", "character_id", "champ_name"]
    keep += [c for c in ("rarity",) if c in units.columns]
    items = named.select(*keep, F.col("tier").alias("champ_tier"), F.explode_outer("item_ids").alias("item_id"))
    return names.attach(items, "item", "item_id", "item")


def explode_unit_items(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """Unit item rows under report names: match_id, placement, champ_name, champ_tier, item."""
    return unit_item_rows(ranked, names).select("match_id", "placement", "champ_name", "champ_tier", "item")


def without_empty_bags(unit_items: DataFrame, empty_bag: str = EMPTY_BAG) -> DataFrame:
    """Drop Empty Bag item rows; rows with a NULL item stay."""
    return unit_items.where(~F.col("item").eqNullSafe(F.lit(empty_bag)))


def champion_loadouts(unit_items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per board, champion and tier: the pooled non-NULL items, sorted.

    Copies of a champion at one tier merge; a unit holding only Empty Bags
    vanishes unless another copy at that tier remains.
    """
    keys = ["match_id", *extra, "placement", "champ_name", "champ_tier"]
    grouped = without_empty_bags(unit_items).groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return grouped.select(
        "match_id", *extra, "placement", F.col("champ_name").alias("champion"),
        F.col("champ_tier").alias("tier"), "items",
    )


def loadout_keys(unit_items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The loadouts' keys only (match_id, placement, champion, tier), without item lists."""
    kept = without_empty_bags(unit_items).select(
        "match_id", *extra, "placement", F.col("champ_name").alias("champion"), F.col("champ_tier").alias("tier")
    )
    return kept.distinct()


LOADOUT_SUMS = ("_n", "_placed", "_placement_sum", "_top4", "_top1", "_tier_sum", "_tiers")


def champion_sums_with_costs(unit_items: DataFrame, empty_bag: str = EMPTY_BAG) -> DataFrame:
    """Per champion and every cost it was seen with: placement and tier sums over its loadouts."""
    return champion_sums_by_cost(champion_sums(unit_items, empty_bag))


def champion_sums(unit_items: DataFrame, empty_bag: str = EMPTY_BAG) -> DataFrame:
    """Per champion: placement and tier sums over its loadouts, and the list of ``costs`` it was seen with.

    Sums of different games add up.  Equivalent to joining loadouts with the cost table and aggregating, done
    in one pass: each board's (champion, tier) group records whether any of
    its rows is kept (not an Empty Bag) and the set of its units' costs; per
    champion the sums cover kept loadouts and the cost sets are merged.  The
    merged set is bounded by the few rarity codes, and a NULL cost is kept as
    a value by wrapping it in a struct.
    """
    place, tier = F.col("placement"), F.col("champ_tier")
    per_loadout = unit_items.groupBy("match_id", "placement", "champ_name", "champ_tier").agg(
        F.max(~F.col("item").eqNullSafe(F.lit(empty_bag))).alias("kept"),
        F.array_sort(F.collect_set(F.struct(champion_cost(F.col("rarity")).alias("cost")))).alias("costs"),
    )
    kept = F.col("kept")
    return per_loadout.where(F.col("champ_name").isNotNull()).groupBy(F.col("champ_name").alias("champion")).agg(
        F.count_if(kept).alias("_n"),
        F.count(F.when(kept, place)).alias("_placed"),
        F.sum(F.when(kept, place)).alias("_placement_sum"),
        F.count_if(kept & (place <= F.lit(TOP_PLACEMENT))).alias("_top4"),
        F.count_if(kept & (place == F.lit(WIN_PLACEMENT))).alias("_top1"),
        F.sum(F.when(kept, tier)).alias("_tier_sum"),
        F.count(F.when(kept, tier)).alias("_tiers"),
        F.array_distinct(F.flatten(F.collect_set("costs"))).alias("costs"),
    )


def champion_sums_by_cost(sums: DataFrame) -> DataFrame:
    """The :func:`champion_sums` of champions with a loadout, one row per champion and cost."""
    return sums.where(F.col("_n") > 0).select("champion", F.explode("costs").alias("c"), *LOADOUT_SUMS).select(
        "champion", F.col("c.cost").alias("cost"), *LOADOUT_SUMS)


def equipped_items(unit_items: DataFrame, excluded: tuple[str, ...] = (EMPTY_BAG, UNSTABLE_CONCOCTION)) -> DataFrame:
    """Item copies that count as equipment: not NULL and not an excluded name."""
    return unit_items.where(F.col("item").isNotNull() & ~F.col("item").isin(list(excluded)))


def unit_rarity(ranked: DataFrame) -> DataFrame:
    """Distinct (unit_name, unit_rarity) pairs of raw champion ids; NULL rarity is a value."""
    return rarity_of_units(unit_rows(ranked))


def rarity_of_units(units: DataFrame) -> DataFrame:
    """Distinct (unit_name, unit_rarity) pairs of unit rows."""
    return units.select(F.col("character_id").alias("unit_name"), F.col("rarity").alias("unit_rarity")).distinct()


def champ_costs(rarities: DataFrame, names: NameLookup) -> DataFrame:
    """Distinct (champion, champ_cost) under report names."""
    named = name_champions(rarities, names, id_col="unit_name", name_col="champion")
    return named.select("champion", champion_cost(F.col("unit_rarity")).alias("champ_cost")).distinct()


def attach_champion_cost(loadouts: DataFrame, costs: DataFrame) -> DataFrame:
    """Inner join of loadouts and costs on the champion name.

    The cost table has one row per champion and cost.  It is checkpointed, as it
    is computed from all boards, then counted, and broadcast within the bound of
    a dimension: loadouts aren't shuffled by champion, where a popular one would
    fill a task.
    """
    checkpoint_root(loadouts.sparkSession)
    renamed = costs.select(F.col("champion").alias("_cost_champion"), F.col("champ_cost").alias("cost")).checkpoint()
    joined = join_dimension(loadouts, renamed, F.col("champion") == F.col("_cost_champion"), "inner")
    return joined.drop("_cost_champion")


def canonical_champion_names(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """Report name of every distinct champion id on the boards."""
    ids = participants(ranked, "units").select(F.inline("units")).select("character_id").distinct()
    return name_champions(ids, names, name_col="champion").select("character_id", "champion")
