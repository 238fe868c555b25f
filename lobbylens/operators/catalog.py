"""Asset catalogs: flatten, classify items, and look up display names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.functions.game import item_type
from lobbylens.operators.joins import BROADCAST_MAX_ROWS, checked_dimension, sized_broadcast


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per value of each catalog's ``data`` map: kind, catalog_version, id, name.

    The map key is dropped, even where it differs from the entry's id, and an
    id listed under two keys gives two rows.
    """
    return catalog.select(
        "kind", "catalog_version", F.explode(F.map_values("data")).alias("entry")
    ).select("kind", "catalog_version", F.col("entry.id").alias("id"), F.col("entry.name").alias("name"))


def classify_items(entries: DataFrame) -> DataFrame:
    """Add ``item_type`` to item entries (support list, then id prefix)."""
    return entries.withColumn("item_type", item_type(F.col("id"), F.col("name")))


def first_entry_per_id(data: Column) -> Column:
    """The entries of one catalog map, one per non-NULL id (the smallest name), as (id, name) structs.

    A catalog holds one row per kind and version, so choosing within the row
    gives one name per (kind, id) without a shuffle.
    """
    entries = F.array_sort(F.filter(
        F.transform(F.map_values(data), lambda v: F.struct(v["id"].alias("id"), v["name"].alias("name"))),
        lambda v: v["id"].isNotNull()))
    return F.filter(entries, lambda v, i: (i == 0) | (entries[i - 1]["id"] != v["id"]))


class NameLookup:
    """Display names of one catalog version: one name per ``(kind, id)``.

    Catalog versions list a few hundred to a few thousand assets, so the lookup
    is broadcast to the fact rows; its size is checked once, and a larger
    lookup is joined normally instead.
    """

    def __init__(self, catalog: DataFrame, version: str, max_rows: int = BROADCAST_MAX_ROWS):
        rows = catalog.where(F.col("catalog_version") == F.lit(version))
        table = rows.select("kind", F.inline(first_entry_per_id(F.col("data"))))
        self.table, self.small = checked_dimension(table, max_rows)

    def fingerprint(self) -> str:
        """A number that changes with any name."""
        entry = F.xxhash64("kind", "id", F.col("name").isNull(), "name").cast("decimal(20,0)")
        return str(self.table.agg(F.sum(entry)).first()[0])

    def of_kind(self, kind: str) -> DataFrame:
        """``(id, name)`` pairs of one asset kind."""
        return self.table.where(F.col("kind") == F.lit(kind)).select("id", "name")

    def attach(self, facts: DataFrame, kind: str, id_col: str, name_col: str,
               keep_catalog_name: bool = False) -> DataFrame:
        """Add ``name_col``: the catalog name of ``id_col``, else the id itself.

        With ``keep_catalog_name`` the raw catalog name (NULL when missing) is
        added as ``<name_col>_catalog`` as well.
        """
        dim = self.of_kind(kind).select(F.col("id").alias("_lookup_id"), F.col("name").alias("_lookup_name"))
        joined = facts.join(sized_broadcast(dim, self.small), F.col(id_col) == F.col("_lookup_id"), "left")
        out = joined.withColumn(name_col, F.coalesce(F.col("_lookup_name"), F.col(id_col)))
        if keep_catalog_name:
            out = out.withColumn(f"{name_col}_catalog", F.col("_lookup_name"))
        return out.drop("_lookup_id", "_lookup_name")

    def listed(self, kind: str) -> DataFrame:
        """Ids of one kind that the catalog lists."""
        return self.of_kind(kind).select("id")
