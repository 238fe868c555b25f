"""Placement reports: average placement, top-four rate, win rate and play count.

All reports share :func:`placement_metrics`.  The groups are few (augments,
champions, traits, items), so each aggregation is a partial aggregate in every
task followed by a small shuffle of per-task partial sums; a popular key is
combined map-side and never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions.game import augment_tier
from lobbylens.functions.metrics import half_up
from lobbylens.rules import MIN_EQUIP_COUNT_EXCLUSIVE, TOP_ITEMS_PER_CHAMPION, TOP_PLACEMENT, WIN_PLACEMENT

METRIC_COLUMNS = ("avg_placement", "top_4_pct", "top_1_pct", "times_played")


def placement_sums(df: DataFrame, keys: Sequence[str], counted: str | None = None,
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Integer partial sums behind the metrics, per group.

    ``_n`` counts rows (or non-NULL ``counted`` values); ``_placed`` and
    ``_placement_sum`` cover non-NULL placements only.
    """
    place = F.col("placement")
    n = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    aggs = [
        n.alias("_n"),
        F.count(place).alias("_placed"),
        F.sum(place).alias("_placement_sum"),
        F.count_if(place <= F.lit(TOP_PLACEMENT)).alias("_top4"),
        F.count_if(place == F.lit(WIN_PLACEMENT)).alias("_top1"),
    ]
    aggs += [col.alias(name) for name, col in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def metrics_from_sums(sums: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Round the partial sums into the four report metrics (exact half-up, 2 decimals)."""
    return sums.select(
        *keys,
        *extra,
        half_up("_placement_sum", "_placed").alias("avg_placement"),
        half_up("_top4", "_n", multiplier=100).alias("top_4_pct"),
        half_up("_top1", "_n", multiplier=100).alias("top_1_pct"),
        F.col("_n").alias("times_played"),
    )


def placement_metrics(df: DataFrame, keys: Sequence[str], counted: str | None = None) -> DataFrame:
    """The four metrics per group of ``keys``.

    ``times_played`` counts rows, or rows with non-NULL ``counted``; a group with
    none gets NULL rates.  NULL placements count in ``times_played`` only.
    """
    return metrics_from_sums(placement_sums(df, keys, counted), keys)


def augment_stats(augments: DataFrame) -> DataFrame:
    """Metrics per augment display name; the NULL augment forms its own group of 0 plays."""
    return placement_metrics(augments, ["augment"], counted="augment")


def augment_pick_stats(picks: DataFrame) -> DataFrame:
    """Metrics per augment and pick order, NULL augments dropped."""
    return placement_metrics(picks.where(F.col("augment").isNotNull()), ["augment", "pick"])


TRAIT_KEYS = ("trait_with_style", "trait", "style")


def trait_stats(active: DataFrame, ordered: bool = False) -> DataFrame:
    """Metrics per active trait and style; the grouping key trait_with_style is not output.

    With ``ordered`` the rows are sorted by that hidden key (then trait and
    style), the published order of the trait report.
    """
    return trait_stats_of_sums(placement_sums(active, TRAIT_KEYS, counted="trait_with_style"), ordered)


def trait_stats_of_sums(sums: DataFrame, ordered: bool = False) -> DataFrame:
    """The trait report from placement sums per TRAIT_KEYS."""
    stats = metrics_from_sums(sums, TRAIT_KEYS)
    if ordered:
        stats = stats.orderBy(F.col("trait_with_style").asc_nulls_first(), "trait", "style")
    return stats.drop("trait_with_style")


def champ_stats(costed_loadouts: DataFrame) -> DataFrame:
    """Metrics per champion and cost, with the mean tier rounded half-up to a whole number."""
    keys = ["champion", "cost"]
    sums = placement_sums(
        costed_loadouts, keys,
        extra={"_tier_sum": F.sum("tier"), "_tiers": F.count("tier")},
    )
    return metrics_from_sums(sums, keys, extra=[half_up("_tier_sum", "_tiers", scale=0).alias("avg_tier")])


def champ_stats_of_sums(sums: DataFrame) -> DataFrame:
    """The champion report from per-(champion, cost) sums of :func:`boards.champion_sums_with_costs`."""
    return metrics_from_sums(sums, ["champion", "cost"],
                             extra=[half_up("_tier_sum", "_tiers", scale=0).alias("avg_tier")])


def champion_tier_stats(loadouts: DataFrame) -> DataFrame:
    """Metrics per champion and star level, one count per loadout."""
    return placement_metrics(loadouts, ["champion", "tier"])


def champion_daily_trend(loadouts: DataFrame) -> DataFrame:
    """Metrics per champion and game day (loadouts carrying ``game_date``)."""
    return placement_metrics(loadouts, ["champion", "game_date"])


def champion_item_stats(equipped: DataFrame) -> DataFrame:
    """Metrics per champion and item, one count per item copy."""
    renamed = equipped.withColumnRenamed("champ_name", "champion")
    return placement_metrics(renamed, ["champion", "item"])


def item_stats(equipped: DataFrame) -> DataFrame:
    """Metrics per item and item type; a display name that stands for ids of two types has a row for each."""
    return placement_metrics(equipped, ["item", "item_type"])


def item_type_stats(equipped: DataFrame) -> DataFrame:
    """Metrics per item type, one count per item copy."""
    return placement_metrics(equipped, ["item_type"])


def champion_item_sums(equipped: DataFrame) -> DataFrame:
    """Per champion and item: equip_count (copies) and the placement sums behind the mean."""
    renamed = equipped.withColumnRenamed("champ_name", "champion")
    return renamed.groupBy("champion", "item").agg(
        F.count(F.lit(1)).alias("equip_count"),
        F.count("placement").alias("_placed"),
        F.sum("placement").alias("_placement_sum"),
    )


# What names a row of the sums behind each published report.
SUM_KEYS = {"augment_stats": ("augment",), "champ_stats": ("champion",), "trait_stats": TRAIT_KEYS, "top_champion_items": ("champion", "item")}


def add_sums(name: str, sums: DataFrame, more: DataFrame) -> DataFrame:
    """The sums behind report ``name`` over two sets of games that have none in common."""
    keys = SUM_KEYS[name]
    merged = lambda c: F.array_distinct(F.flatten(F.collect_set(c))) if c == "costs" else F.sum(c)
    return sums.unionByName(more).groupBy(*keys).agg(*[merged(c).alias(c) for c in sums.columns if c not in keys])


def champion_item_usage(sums: DataFrame) -> DataFrame:
    """equip_count and the unrounded mean placement of each champion's item."""
    avg = F.col("_placement_sum") / F.nullif(F.col("_placed"), F.lit(0))
    return sums.select("champion", "item", "equip_count", avg.cast("double").alias("avg_placement"))


def rank_items(usage: DataFrame) -> DataFrame:
    """Add item_rank: dense rank of equip_count within the champion, highest first."""
    order = Window.partitionBy("champion").orderBy(F.col("equip_count").desc())
    return usage.withColumn("item_rank", F.dense_rank().over(order))


def top_champion_items(sums: DataFrame, k: int = TOP_ITEMS_PER_CHAMPION,
                       min_count_exclusive: int = MIN_EQUIP_COUNT_EXCLUSIVE) -> DataFrame:
    """Each champion's items ranked 1 to ``k`` with more than ``min_count_exclusive`` copies.

    Ties share a rank, so a champion can list more than ``k`` items.  Written as
    ``rank <= k`` so that Spark can cut each champion's rows before sorting.
    """
    ranked = rank_items(sums)
    kept = ranked.where((F.col("item_rank") <= F.lit(k)) & (F.col("equip_count") > F.lit(min_count_exclusive)))
    return kept.select(
        "champion", "item", "equip_count", half_up("_placement_sum", "_placed").alias("avg_placement")
    )


def level_placement_stats(players: DataFrame) -> DataFrame:
    """Metrics per final player level (participant rows with ``level``)."""
    return placement_metrics(players, ["level"])


PROFILE_FIELDS = ("level", "gold_left", "last_round", "players_eliminated", "total_damage_to_players")


def placement_profile(players: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """Per placement: boards and the mean of each end-of-game field (exact half-up, 2 decimals)."""
    sums = players.groupBy("placement").agg(
        F.count(F.lit(1)).alias("boards"),
        *[F.sum(f).alias(f"_s_{f}") for f in fields], *[F.count(f).alias(f"_c_{f}") for f in fields],
    )
    return sums.select("placement", "boards", *[half_up(f"_s_{f}", f"_c_{f}").alias(f"avg_{f}") for f in fields])


def champion_item_count_stats(loadouts: DataFrame, excluded: tuple[str, ...] = ("Unstable Concoction",)) -> DataFrame:
    """Metrics per champion and number of real items its loadout holds (pooled copies count together)."""
    real = F.filter(F.col("items"), lambda x: ~x.isin(list(excluded)))
    counted = loadouts.select("champion", "placement", F.size(real).cast("int").alias("item_count"))
    return placement_metrics(counted, ["champion", "item_count"])


def champion_star_upgrade_rate(loadouts: DataFrame, costs: DataFrame) -> DataFrame:
    """Share of each champion's loadouts that reach star levels 2 and 3, per cost (champion, champ_cost).

    Loadouts are summed per champion before costs are attached.
    """
    sums = loadouts.groupBy("champion").agg(
        F.count(F.lit(1)).alias("loadouts"), F.count_if(F.col("tier") >= 2).alias("_two"), F.count_if(F.col("tier") >= 3).alias("_three"))
    return sums.join(costs, "champion").select(
        "champion", F.col("champ_cost").alias("cost"), "loadouts",
        half_up("_two", "loadouts", multiplier=100).alias("star_2_pct"),
        half_up("_three", "loadouts", multiplier=100).alias("star_3_pct"))


def trait_breakpoint_stats(traits: DataFrame) -> DataFrame:
    """Metrics per trait and number of its units fielded (trait rows carrying ``num_units``)."""
    return placement_metrics(traits, ["trait", "num_units"])


def augment_tier_stats(picks: DataFrame) -> DataFrame:
    """Metrics per augment tier (1 to 3; NULL for names without a tier numeral), NULL augments dropped."""
    tiered = picks.where(F.col("augment").isNotNull()).withColumn("tier", augment_tier(F.col("augment")))
    return placement_metrics(tiered, ["tier"])


def order_report(name: str, report: DataFrame) -> DataFrame:
    """Published order of a report, with the group key added to break ties.

    Augments by times_played (most first), champions by average placement
    (best first), top items by champion then equip count; the trait report is
    ordered when it is built (see :func:`trait_stats`).  Reports are small, so
    the sort is cheap.
    """
    if name == "augment_stats":
        return report.orderBy(F.col("times_played").desc(), F.col("augment").asc_nulls_first())
    if name == "champ_stats":
        return report.orderBy(F.col("avg_placement").asc_nulls_last(), "champion", "cost")
    if name == "top_champion_items":
        return report.orderBy("champion", F.col("equip_count").desc(), "item")
    return report


def share_within(df: DataFrame, group: str, keys: Sequence[str], count_name: str) -> DataFrame:
    """Row count per ``keys`` and its share of the ``group`` total (a fraction, unrounded)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(group))
    return counts.withColumn("share", (F.col(count_name) / total).cast("double"))


def placement_distribution(loadouts: DataFrame) -> DataFrame:
    """Per champion and placement: loadouts and their share of the champion's loadouts."""
    return share_within(loadouts, "champion", ["champion", "placement"], "loadouts")


def trait_style_mix(labelled: DataFrame) -> DataFrame:
    """Per trait and style (all styles): boards and their share of the trait's rows."""
    return share_within(labelled, "trait", ["trait", "style"], "boards")
