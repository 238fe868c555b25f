"""Game rules as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens.functions.text import strip_asset_prefix
from lobbylens.rules import (
    CHAMPION_ALIASES,
    ITEM_TYPE_BY_PREFIX,
    OTHER_ITEM_TYPE,
    RARITY_COSTS,
    STYLE_LABELS,
    SUPPORT_ITEM_TYPE,
    SUPPORT_ITEMS,
    UNKNOWN_STYLE,
)


def style_label(code: Column, labels: Sequence[str] = STYLE_LABELS, unknown: str = UNKNOWN_STYLE) -> Column:
    """Label of a trait style code; codes outside ``labels`` and NULL give ``unknown``."""
    expr = None
    for i, label in enumerate(labels):
        cond = code == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))


def trait_with_style(trait: Column, code: Column, n_labels: int = len(STYLE_LABELS)) -> Column:
    """Grouping key of the trait report: the trait plus its style digit when the code is known."""
    known = code.isNotNull() & (code >= 0) & (code < n_labels)
    return F.when(known, F.concat(trait, code.cast("string"))).otherwise(trait)


def champion_cost(rarity: Column, costs: Mapping[int, int] = RARITY_COSTS) -> Column:
    """Shop cost of a rarity code; codes without a listed cost are kept as the cost."""
    expr = None
    for code, cost in costs.items():
        cond = rarity == F.lit(code)
        expr = F.when(cond, F.lit(cost)) if expr is None else expr.when(cond, F.lit(cost))
    return expr.otherwise(rarity).cast("bigint")


def champion_report_name(
    character_id: Column, catalog_name: Column, aliases: Mapping[str, str] = CHAMPION_ALIASES
) -> Column:
    """Report name of a champion id: an alias by stripped id, else its catalog name, else the id."""
    stripped = strip_asset_prefix(character_id)
    expr = None
    for short, alias in aliases.items():
        cond = stripped == F.lit(short)
        expr = F.when(cond, F.lit(alias)) if expr is None else expr.when(cond, F.lit(alias))
    fallback = F.coalesce(catalog_name, character_id)
    return fallback if expr is None else expr.otherwise(fallback)


def item_prefix(item_id: Column) -> Column:
    """The first two ``_``-separated tokens of an item id, joined by ``_``."""
    return F.substring_index(item_id, "_", 2)


def item_type(
    item_id: Column,
    name: Column,
    support_items: Iterable[str] = SUPPORT_ITEMS,
    by_prefix: Sequence[tuple[str, str]] = ITEM_TYPE_BY_PREFIX,
) -> Column:
    """Item type: support items by name, then by id prefix; first match wins, case-sensitive."""
    prefix = item_prefix(item_id)
    expr = F.when(name.isin(list(support_items)), F.lit(SUPPORT_ITEM_TYPE))
    for pre, kind in by_prefix:
        expr = expr.when(prefix == F.lit(pre), F.lit(kind))
    return expr.otherwise(F.lit(OTHER_ITEM_TYPE))


# An augment's tier: the run of "I" closing its name or id ("Cosmic Harvest II", "..._HastyBeaconIII").
AUGMENT_TIER_PATTERN = "[a-z ](I{1,3})$"


def augment_tier(name: Column, pattern: str = AUGMENT_TIER_PATTERN) -> Column:
    """Tier 1 to 3 of an augment from the numeral closing its name; NULL when it has none."""
    numeral = F.regexp_extract(name, pattern, 1)
    return F.when(numeral != F.lit(""), F.length(numeral)).cast("int")


def response_outcome(status: Column, use=(200,), skip=(403,), retry=(429, 500)) -> Column:
    """Outcome of a fetch by HTTP status: use, skip, retry, or fatal for anything else."""
    return (
        F.when(status.isin(list(use)), F.lit("use"))
        .when(status.isin(list(skip)), F.lit("skip"))
        .when(status.isin(list(retry)), F.lit("retry"))
        .otherwise(F.lit("fatal"))
    )
