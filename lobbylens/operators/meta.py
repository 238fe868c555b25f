"""What boards have in common: champion pairs and cores, item builds, champion effects, and how groups of boards differ."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions.game import champion_report_name
from lobbylens.functions.metrics import half_up
from lobbylens.functions.time import utc_date
from lobbylens.operators.boards import name_champions, participants, unit_rows
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.joins import join_dimension, sized_broadcast
from lobbylens.operators.matches import game_id
from lobbylens.operators.reports import metrics_from_sums, placement_sums
from lobbylens.rules import EMPTY_BAG, INACTIVE_STYLE, LADDER_REGION, LADDER_TIERS, STYLE_LABELS, UNSTABLE_CONCOCTION
from lobbylens.sources.workspace import checkpoint_root

# More champions than any game has; their pairs are counted in one small table.
MAX_CHAMPIONS = 5000


def board_champions(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """One row per board, empty ones included: match_id, board, placement, champions (distinct report names, sorted).

    Boards are grouped by game, as the documents already are, so this adds no shuffle.
    """
    ps = F.col("info.participants")
    zipped = F.arrays_zip(ps.getField("placement").alias("placement"), ps.getField("units").alias("units"))
    rows = ranked.select(game_id(ranked).alias("match_id"), F.posexplode(zipped).alias("board", "p"))
    units = rows.select("match_id", "board", F.col("p.placement").alias("placement"),
                        F.explode_outer("p.units.character_id").alias("character_id"))
    return name_champions(units, names).groupBy("match_id", "board").agg(
        F.max("placement").alias("placement"), F.sort_array(F.collect_set("champ_name")).alias("champions"))


def champion_pair_sums(boards: DataFrame) -> DataFrame:
    """Placement sums of every two champions that share a board (champion_a before champion_b).

    A champion paired with itself stands for all its boards, and the row of
    two NULLs for all boards.  A board has about ten champions, and its pairs are
    summed within each task before the shuffle.
    """
    pairs = F.flatten(F.transform("champions", lambda a, i: F.transform(
        F.slice("champions", i + 1, F.size("champions")), lambda b: F.struct(a.alias("champion_a"), b.alias("champion_b")))))
    every = F.array(F.struct(F.lit(None).cast("string").alias("champion_a"), F.lit(None).cast("string").alias("champion_b")))
    rows = boards.select("placement", F.explode(F.concat(every, pairs)).alias("pair")).select("placement", "pair.*")
    return placement_sums(rows, ["champion_a", "champion_b"])


def champion_pair_synergy(boards: DataFrame) -> DataFrame:
    """Per two champions: boards with both, lift over chance, and the placement metrics of those boards."""
    checkpoint_root(boards.sparkSession)
    sums = champion_pair_sums(boards).checkpoint()
    total = sums.where("champion_a IS NULL").select(F.col("_n").alias("n")).first()
    own = sums.where("champion_a = champion_b")
    a, b = (own.select(F.col("champion_a").alias(f"champion_{k}"), F.col("_n").alias(f"_{k}")) for k in "ab")
    both = sums.where("champion_a != champion_b").join(a, "champion_a").join(b, "champion_b")
    lift = F.col("_n").cast("double") * F.lit(total["n"] if total else 0) / (F.col("_a").cast("double") * F.col("_b"))
    return metrics_from_sums(both, ["champion_a", "champion_b"], [F.col("_n").alias("boards"), lift.alias("lift")]).drop("times_played")


def champion_placement_impact(boards: DataFrame) -> DataFrame:
    """How much each champion moves a board's placement, the other champions on the board accounted for.

    A ridge regression (penalty 1 on the impacts, none on the base value) of the
    placement on the champions present.  All it needs of the boards are the sums
    per pair of champions, which Spark computes; the equations over at most
    MAX_CHAMPIONS champions are then solved at once.  Boards without a placement
    are left out.
    """
    spark = boards.sparkSession
    found = champion_pair_sums(boards.where(F.col("placement").isNotNull())).select(
        "champion_a", "champion_b", "_n", "_placement_sum").limit(MAX_CHAMPIONS ** 2 // 2).toPandas()
    schema = "champion string, boards bigint, avg_placement double, impact double"
    own = found[found["champion_a"].notna() & (found["champion_a"] == found["champion_b"])].sort_values("champion_a")
    if own.empty:
        return spark.createDataFrame([], schema)
    if len(own) > MAX_CHAMPIONS or len(found) == MAX_CHAMPIONS ** 2 // 2:
        raise ValueError(f"more than {MAX_CHAMPIONS} champions")
    place = {name: i + 1 for i, name in enumerate(own["champion_a"])}
    together = np.zeros((len(own) + 1, len(own) + 1))
    every = found[found["champion_a"].isna()].iloc[0]
    pairs = found[found["champion_a"].notna()]
    i, j = pairs["champion_a"].map(place).to_numpy(), pairs["champion_b"].map(place).to_numpy()
    together[i, j] = together[j, i] = pairs["_n"]
    together[0, 0] = every["_n"]
    together[0, 1:] = together[1:, 0] = own["_n"]
    together[np.arange(1, len(together)), np.arange(1, len(together))] += 1
    solved = np.linalg.solve(together, np.append(every["_placement_sum"], own["_placement_sum"]).astype(float))
    rows = [(name, int(n), int(s), float(x)) for name, n, s, x in zip(own["champion_a"], own["_n"], own["_placement_sum"], solved[1:])]
    return spark.createDataFrame(rows, "champion string, boards bigint, s bigint, impact double").select(
        "champion", "boards", half_up("s", "boards").alias("avg_placement"), "impact")


def _assets(kind: str, ids: Column) -> Column:
    """The non-NULL ids as (kind, id) structs; none for a NULL list."""
    found = F.transform(F.filter(ids, lambda x: x.isNotNull()), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("id")))
    return F.coalesce(found, F.array().cast("array<struct<kind:string,id:string>>"))


def asset_sums(rows: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Per champion, item, trait and augment on a board: <group>_boards, _placed and _sum of every group, and _all, its boards.

    ``rows`` are participants with placement, units, traits and augments; ``groups`` are conditions on
    them.  A board's assets are made distinct within its row, so the boards are never shuffled.
    """
    inactive = STYLE_LABELS.index(INACTIVE_STYLE)
    active = F.filter("traits", lambda t: ~t["style"].eqNullSafe(F.lit(inactive)))
    assets = F.array_distinct(F.concat(
        F.array(F.struct(F.lit("board").alias("kind"), F.lit("").alias("id"))),
        _assets("champion", F.col("units.character_id")),
        _assets("item", F.flatten(F.filter(F.col("units.itemNames"), lambda x: x.isNotNull()))),
        _assets("trait", F.transform(active, lambda t: t["name"])),
        _assets("augment", F.col("augments"))))
    place = F.col("placement")
    checkpoint_root(rows.sparkSession)
    flags = [own.alias(f"_{name}") for name, own in groups.items()]
    sums = rows.select("placement", *flags, F.explode(assets).alias("asset")).groupBy("asset.kind", "asset.id").agg(*[
        total.alias(f"{name}_{part}") for name in groups for part, total in (
            ("boards", F.count_if(f"_{name}")), ("placed", F.count(F.when(F.col(f"_{name}"), place))),
            ("sum", F.sum(F.when(F.col(f"_{name}"), place))))]).checkpoint()
    every = sums.where("kind = 'board'").first()
    return sums.where("kind != 'board'").withColumns(
        {f"{name}_all": F.lit(every[f"{name}_boards"] if every else 0).cast("bigint") for name in groups})


def _asset_name(listed: Column) -> Column:
    """Report name of an asset (kind, id), given its name in the catalog."""
    return F.when(F.col("kind") == "champion", champion_report_name(F.col("id"), listed)).otherwise(F.coalesce(listed, F.col("id")))


def _shares(groups: Iterable[str]) -> list[Column]:
    """Play rate and mean placement of each group."""
    return [*[half_up(f"{x}_boards", f"{x}_all", multiplier=100).alias(f"{x}_play_pct") for x in groups],
            *[half_up(f"{x}_sum", f"{x}_placed").alias(f"{x}_avg_placement") for x in groups]]


def _real(found: DataFrame, excluded: Sequence[str]) -> DataFrame:
    return found.where((F.col("kind") != "item") | ~F.col("name").isin(list(excluded)))


NOT_EQUIPMENT = (EMPTY_BAG, UNSTABLE_CONCOCTION)


def patch_meta_shift(ranked: DataFrame, old_patch: str, new_patch: str, old_names: NameLookup, new_names: NameLookup,
                     excluded: Sequence[str] = NOT_EQUIPMENT) -> DataFrame:
    """Play rate and mean placement of every champion, item, trait and augment in two patches.

    ``ranked`` holds the documents of both, with a ``patch`` column.  Names are attached to the few sums.
    """
    rows = participants(ranked, "placement", "units", "traits", "augments", extra={"patch": F.col("patch")})
    found = asset_sums(rows, {"old": F.col("patch") == F.lit(old_patch), "new": F.col("patch") == F.lit(new_patch)})
    for when, names in (("old", old_names), ("new", new_names)):
        table = names.table.withColumnRenamed("name", f"{when}_name")
        found = found.join(sized_broadcast(table, names.small), ["kind", "id"], "left")
    out = found.select("kind", "id", _asset_name(F.coalesce("new_name", "old_name")).alias("name"), "old_boards", "new_boards",
                       *_shares(("old", "new")))
    out = out.withColumn("placement_change", F.round(F.col("new_avg_placement") - F.col("old_avg_placement"), 2))
    return _real(out, excluded)


def top_player_edge(ranked: DataFrame, ladders: DataFrame, accounts: DataFrame, names: NameLookup, region: str = LADDER_REGION,
                    tiers: Sequence[str] = LADDER_TIERS, excluded: Sequence[str] = NOT_EQUIPMENT) -> DataFrame:
    """What top-ladder players and their opponents field in the same games, and how it places.

    Who is a top player is told by the latest snapshot up to the game's day.  The ladder is joined behind a
    size check, and games stay in the tasks that hold them.
    """
    snaps = ladders.where((F.col("region") == F.lit(region)) & F.col("tier").isin(list(tiers)))
    days = [r[0] for r in snaps.select("fetched_on").distinct().collect()]  # one per day of the ladder
    listed = snaps.select("fetched_on", "region", F.explode("entries.summonerId").alias("summoner_id")).distinct()
    owners = accounts.where(F.col("puuid").isNotNull()).select("region", "summoner_id", "puuid").distinct()
    tops = listed.join(owners, ["region", "summoner_id"]).select(
        F.col("fetched_on").alias("ladder_day"), "puuid", F.lit(True).alias("top")).distinct()
    played = utc_date(F.col("info.game_datetime"))
    latest = F.array_max(F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d <= played))
    rows = participants(ranked, "puuid", "placement", "units", "traits", "augments", extra={"ladder_day": latest})
    rows = join_dimension(rows, tops, ["ladder_day", "puuid"]).withColumn("top", F.coalesce("top", F.lit(False)))
    shared = rows.withColumn("_with_top", F.max("top").over(Window.partitionBy("match_id"))).where("_with_top")
    found = asset_sums(shared, {"top": F.col("top"), "other": ~F.col("top")})
    table = names.table.withColumnRenamed("name", "_listed")
    out = found.join(sized_broadcast(table, names.small), ["kind", "id"], "left").select(
        "kind", "id", _asset_name(F.col("_listed")).alias("name"), "top_boards", "other_boards", *_shares(("top", "other")))
    return _real(out, excluded)


SUMS = ("_n", "_placed", "_placement_sum", "_top4", "_top1")


def champion_item_builds(ranked: DataFrame, names: NameLookup, excluded: Sequence[str] = NOT_EQUIPMENT) -> DataFrame:
    """Placement metrics per champion and whole set of real items that one unit of it carried.

    Units are first summed by champion id and item ids, which leaves far fewer rows; names are attached to those
    and the sums of builds that read alike are added up.
    """
    ids = F.array_sort(F.filter("item_ids", lambda x: x.isNotNull()))
    sums = placement_sums(unit_rows(ranked).select("placement", "character_id", ids.alias("ids")).where(F.size("ids") > 0), ["character_id", "ids"])
    items = names.attach(sums.withColumn("item_id", F.explode("ids")), "item", "item_id", "item").where(~F.col("item").isin(list(excluded)))
    builds = items.groupBy("character_id", "ids", *SUMS).agg(F.sort_array(F.collect_list("item")).alias("held"))
    total = name_champions(builds, names, name_col="champion").groupBy("champion", "held").agg(*[F.sum(c).alias(c) for c in SUMS])
    return metrics_from_sums(total, ["champion"], [F.array_join("held", " + ").alias("build"), F.size("held").cast("bigint").alias("items")])


def composition_cores(boards: DataFrame, percent: int = 2) -> DataFrame:
    """The largest groups of champions that at least ``percent`` % of all boards hold, and how those boards place.

    ``boards`` is from :func:`board_champions`.  Common groups are mined with FP-growth; a group is no core if
    one more champion makes another common group.  Each core meets the boards that hold its first champion.
    """
    spark = boards.sparkSession
    checkpoint_root(spark)
    boards = boards.select("placement", "champions").checkpoint()
    total = boards.count()
    mined = FPGrowth(itemsCol="champions", minSupport=percent / 100 * (1 - 1e-9)).fit(boards).freqItemsets if total else \
        spark.createDataFrame([], "items array<string>, freq bigint")
    common = mined.where(F.col("freq") * 100 >= F.lit(percent * total)).select(F.sort_array("items").alias("core")).checkpoint()
    smaller = common.where(F.size("core") > 1).select(F.explode(F.transform("core", lambda x: F.array_remove("core", x))).alias("core"))
    cores = common.join(smaller, "core", "left_anti").withColumn("champion", F.get("core", F.lit(0)))
    holding = join_dimension(boards.withColumn("champion", F.explode("champions")), cores, "champion", "inner").where(
        F.size(F.array_except("core", "champions")) == 0)
    sums = placement_sums(holding, ["core"]).withColumn("_all", F.lit(total).cast("bigint"))
    return metrics_from_sums(sums, [], [
        F.array_join("core", " + ").alias("core"), F.size("core").cast("bigint").alias("size"), F.col("_n").alias("boards"),
        half_up("_n", "_all", multiplier=100).alias("play_pct")]).drop("times_played")
