"""Asset occurrences on boards: display names, coverage, and retired id formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions.text import map_nested_strings, map_strings, split_camel_case, strip_asset_prefix
from lobbylens.operators.boards import participants
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.joins import sized_broadcast


def _tagged(kind: str, ids) -> F.Column:
    """``ids`` (an array, NULL treated as empty) as (kind, id) structs, NULL ids dropped."""
    present = F.filter(F.coalesce(ids, F.array().cast("array<string>")), lambda x: x.isNotNull())
    return F.transform(present, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("id")))


def asset_occurrences(ranked: DataFrame) -> DataFrame:
    """One row per unit, item element, trait and augment element: match_id, placement, kind, id.

    NULL item and augment elements are skipped.  All four kinds are gathered
    into one array per participant and exploded once, so the documents are
    read and deduplicated a single time.
    """
    rows = participants(ranked, "placement", "augments", "traits", "units")
    champions = F.transform(F.coalesce(F.col("units"), F.array()),
                            lambda u: F.struct(F.lit("champion").alias("kind"), u["character_id"].alias("id")))
    items = _tagged("item", F.flatten(F.transform(F.coalesce(F.col("units"), F.array()),
                                                  lambda u: F.coalesce(u["itemNames"], F.array().cast("array<string>")))))
    traits = F.transform(F.coalesce(F.col("traits"), F.array()),
                         lambda t: F.struct(F.lit("trait").alias("kind"), t["name"].alias("id")))
    augments = _tagged("augment", F.col("augments"))
    gathered = F.concat(champions, items, traits, augments)
    return rows.select("match_id", "placement", F.inline(gathered))


def resolve_display_names(occurrences: DataFrame, names: NameLookup) -> DataFrame:
    """Add the catalog name of each occurrence's kind and id, else the id."""
    dim = names.table.select(F.col("kind").alias("_k"), F.col("id").alias("_id"), F.col("name").alias("_name"))
    joined = occurrences.join(
        sized_broadcast(dim, names.small),
        (F.col("kind") == F.col("_k")) & (F.col("id") == F.col("_id")), "left",
    )
    return joined.select("match_id", "placement", "kind", "id", F.coalesce("_name", "id").alias("name"))


def catalog_coverage(occurrences: DataFrame, names: NameLookup) -> DataFrame:
    """Ids on boards that the catalog of their kind does not list, with occurrence counts."""
    dim = names.table.select(F.col("kind").alias("_k"), F.col("id").alias("_id"))
    missing = occurrences.join(
        sized_broadcast(dim, names.small),
        (F.col("kind") == F.col("_k")) & (F.col("id") == F.col("_id")), "left_anti",
    )
    return missing.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("occurrences"))


def _board_id_arrays(docs: DataFrame) -> DataFrame:
    ps = F.col("info.participants")
    zipped = F.arrays_zip(ps.placement.alias("placement"), ps.augments.alias("augments"),
                          ps.units.alias("units"))
    return docs.select("match_id", F.inline(zipped)).select(
        "match_id", "placement", "augments",
        F.col("units.character_id").alias("unit_names"), F.col("units.itemNames").alias("unit_items"),
    )


def strip_asset_prefixes(docs: DataFrame) -> DataFrame:
    """Every participant of every row with ids reduced to the text after their last ``_``."""
    rows = _board_id_arrays(docs)
    return rows.select(
        "match_id", "placement",
        map_strings(F.col("augments"), strip_asset_prefix).alias("augments"),
        map_strings(F.col("unit_names"), strip_asset_prefix).alias("unit_names"),
        map_nested_strings(F.col("unit_items"), strip_asset_prefix).alias("unit_items"),
    )


def split_camel_case_ids(docs: DataFrame) -> DataFrame:
    """As :func:`strip_asset_prefixes`, then camel-case words spaced apart."""
    def fmt(x):
        return split_camel_case(strip_asset_prefix(x))
    rows = _board_id_arrays(docs)
    return rows.select(
        "match_id", "placement",
        map_strings(F.col("augments"), fmt).alias("augments"),
        map_strings(F.col("unit_names"), fmt).alias("unit_names"),
        map_nested_strings(F.col("unit_items"), fmt).alias("unit_items"),
    )
