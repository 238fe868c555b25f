"""Daily runs: newly landed games are added to the facts of their patch, and the reports follow.

Facts outlive the raw documents: a game stays in the reports of its patch after its
document has expired.  The reports are built from sums that are kept from run to run, so a run
takes as long as its new games need, however many the patch has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions.text import patch_of
from lobbylens.functions.time import as_date, day_window, utc_date
from lobbylens.operators import boards, facts, reports, responses, versions
from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import GAME_ID, one_doc_per_match, ranked_patch_filter
from lobbylens.plans.facts import REPORTS, catalog_lookups, refresh_catalog_lookups
from lobbylens.plans.lake import DEFAULT_INGEST_DATE, daily_match_ingest, feed_patch
from lobbylens.rules import CURRENT_PATCH, RANKED_QUEUE_ID, RETENTION_DAYS
from lobbylens.sources import lake
from lobbylens.sources.releases import Release, Releases, together
from lobbylens.sources.tables import read_table, table_path
from lobbylens.sources.workspace import Workspace, checkpoint_root

FACTS = {
    "games": "match_id string, patch string, ingest_date date",
    "unit_facts": "match_id string, patch string, ingest_date date, placement bigint, unit_name string, unit_tier bigint, "
                  "unit_rarity bigint, unit_items array<string>",
    "player_facts": "match_id string, patch string, ingest_date date, placement bigint, trait_names array<string>, "
                    "trait_styles array<bigint>, augments array<string>",
}
FETCHED_ON = "fetched_on"
FACT_FIELDS = ("match_id string, ingest_date date, metadata struct<match_id: string>, info struct<game_version: string, queue_id: bigint, "
               "participants: array<struct<placement: bigint, augments: array<string>, traits: array<struct<name: string, style: bigint>>, "
               "units: array<struct<character_id: string, rarity: bigint, tier: bigint, itemNames: array<string>>>>>>")  # what facts need of a document
PLAYS = {"top_champion_items": "equip_count"}  # the column that counts plays, where it isn't times_played


def fact_rows(games: DataFrame) -> dict[str, DataFrame]:
    """Rows of the fact tables for documents with game_id, patch, ingest_date and info."""
    kept = {"patch": F.col("patch"), "ingest_date": F.col("ingest_date")}
    players = boards.participants(games, "placement", "traits", "augments", extra=kept)
    return {
        "games": games.select(F.col(GAME_ID).alias("match_id"), "patch", "ingest_date"),
        "unit_facts": facts.unit_facts(games, extra=kept),
        "player_facts": players.select("match_id", *kept, "placement", F.col("traits.name").alias("trait_names"),
                                       F.col("traits.style").alias("trait_styles"), "augments"),
    }


def report_sums(tables: dict[str, DataFrame], names: NameLookup) -> dict[str, DataFrame]:
    """The sums behind the four reports from unit and player facts."""
    items = boards.items_of_units(facts.units_of_facts(tables["unit_facts"]), names)
    players = tables["player_facts"]
    traits = boards.label_trait_styles(names.attach(facts.trait_rows_of_facts(players), "trait", "trait_id", "trait"))
    return {
        "augment_stats": reports.placement_sums(facts.augment_rows_of_facts(players, names), ["augment"], counted="augment"),
        "champ_stats": boards.champion_sums(items),
        "trait_stats": reports.placement_sums(boards.active_traits(traits), reports.TRAIT_KEYS, counted="trait_with_style"),
        "top_champion_items": reports.champion_item_sums(boards.equipped_items(items)),
    }


def build_reports(sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reports from their :func:`report_sums`, rows in their published order."""
    built = {
        "augment_stats": reports.metrics_from_sums(sums["augment_stats"], ["augment"]),
        "champ_stats": reports.champ_stats_of_sums(boards.champion_sums_by_cost(sums["champ_stats"])),
        "trait_stats": reports.trait_stats_of_sums(sums["trait_stats"], ordered=True),
        "top_champion_items": reports.top_champion_items(sums["top_champion_items"]),
    }
    return {name: reports.order_report(name, rows) for name, rows in built.items()}


def unknown_games(releases: Releases, docs: DataFrame) -> DataFrame:
    """One document, with ``game_id``, of every game that the facts lack."""
    known = releases.facts("games", releases.latest()).select(F.col("match_id").alias("_known"))
    return one_doc_per_match(docs).join(known, F.col(GAME_ID).eqNullSafe(F.col("_known")), "left_anti")


def add_games(releases: Releases, docs: DataFrame, patch: str | None, names: NameLookup, run_date: dt.date | None = None,
              ended: Column | None = None, more: Mapping[str, DataFrame] | None = None) -> Release:
    """Add the games of ``docs`` that the facts lack, and publish the reports of ``patch`` over all its games.

    ``docs`` are landed documents of ranked games with their ``patch``.  When the patch differs from that of
    the last release, fact rows that meet ``ended`` are forgotten.  With a ``run_date``, the
    reports cover games landed by then.

    Where the last release covers part of the same games under the same names, its sums are taken over and
    only the other games are added to them.  Otherwise all games are summed anew from the facts.
    """
    checkpoint_root(releases.spark)
    last = releases.latest()
    known = releases.facts("games", last).select(F.col("match_id").alias("_known"))
    new = one_doc_per_match(docs).join(known, F.col(GAME_ID).eqNullSafe(F.col("_known")), "left_anti").select(
        GAME_ID, "patch", "ingest_date", F.struct(F.col("info.participants").alias("participants")).alias("info"))
    covered = F.col("patch") == F.lit(patch)
    if run_date is not None:
        covered &= F.col("ingest_date") <= F.lit(run_date)
    added, basis = fact_rows(new.checkpoint()), names.fingerprint()

    def sums(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        if not (last and (last.patch, last.basis) == (patch, basis) and continues(last.run_date, run_date)):
            return report_sums({name: tables[name].where(covered) for name in FACTS}, names)
        rows = {name: added[name].where(covered) for name in FACTS}
        if run_date is not None:  # a run for an earlier date leaves out games that the facts hold already
            later = covered & (F.col("ingest_date") > F.lit(last.run_date))
            rows = {name: rows[name].unionByName(releases.facts(name, last).where(later)) for name in FACTS}
        return {name: reports.add_sums(name, releases.sums(name, last), more) for name, more in report_sums(rows, names).items()}

    return releases.publish({**added, **(more or {})}, build_reports, patch, run_date, ended if last and last.patch != patch else None,
                            sums, basis)


def continues(last: dt.date | None, run_date: dt.date | None) -> bool:
    """Whether a run for ``run_date`` covers all that one for ``last`` did; None stands for a run without a date."""
    return last == run_date or None not in (last, run_date) and last <= run_date


def unread_since(releases: Releases, patch: str | None, run_date: dt.date) -> dt.date | None:
    """The first landing day that a run has to read: that of the last run for the patch, or None for all days."""
    last = releases.latest()
    known = last and last.patch == patch and last.run_date and last.run_date <= run_date
    return last.run_date if known else None


def landed_between(docs: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Documents landed from ``first`` (None: whenever) to ``last``."""
    docs = docs.where(F.col("ingest_date") <= F.lit(last))
    return docs if first is None else docs.where(F.col("ingest_date") >= F.lit(first))


def fetched_between(responses_table: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Responses fetched from ``first`` (None: whenever) to ``last``, days in UTC."""
    fetched = responses_table.where(F.col("fetched_at") < F.lit(day_window(last, "UTC")[1]))
    if first is not None:
        fetched = fetched.where(F.col("fetched_at") >= F.lit(day_window(first, "UTC")[0]))
    if FETCHED_ON in fetched.columns:  # dealt by day: only the folders of these days are read
        fetched = landed_between(fetched.withColumnRenamed(FETCHED_ON, "ingest_date"), first, last).drop("ingest_date")
    return fetched


def deal_by_day(spark: SparkSession, tables_dir: str, space: Workspace) -> None:
    """Copy the FACT_FIELDS of ranked documents, and the fetch log, into ``space``, a folder for each day, so that a run reads its own days only.

    Every task writes its rows where they belong: whole documents are too large to shuffle for this.
    """
    docs = spark.read.schema(FACT_FIELDS).parquet(table_path(tables_dir, "match_docs")).where(F.col("info.queue_id") == F.lit(RANKED_QUEUE_ID))
    log = read_table(spark, tables_dir, "match_responses").withColumn(FETCHED_ON, utc_date(F.col("fetched_at")))
    together([lambda: docs.write.partitionBy("ingest_date").parquet(table_path(space.path, "match_docs")),
              lambda: log.write.partitionBy(FETCHED_ON).parquet(table_path(space.path, "match_responses"))], spark)


def refresh_day(spark: SparkSession, tables_dir: str, root: str, run_date: dt.date, patch: str | None, names: NameLookup,
                dealt: str | None = None, complete: dt.date | None = None) -> Release:
    """One daily run into ``root``: everything landed since the last run joins the facts, and the reports are published.

    With ``dealt``, documents and responses are read from that folder of :func:`deal_by_day`.  ``complete`` is a
    day that the last run saw to its end, so that it needn't be read again.

    Accepted responses go to the lake and malformed bodies to ``malformed``, both by day.  Afterwards the lake
    gives up other patches and documents older than RETENTION_DAYS; their games stay in the facts.
    """
    releases = Releases(spark, root, FACTS)
    first = unread_since(releases, patch, run_date)
    if first is not None and first == complete:
        first += dt.timedelta(days=1)
    fetched = fetched_between(read_table(spark, dealt or tables_dir, "match_responses"), first, run_date)
    table = lake.catalog_lake(spark, f"{root}/lake")
    together([
        lambda: lake.land_days(responses.accepted_documents(fetched, patch).withColumn("ingest_date", utc_date(F.col("fetched_at"))), table),
        lambda: lake.overwrite_partitions(responses.corrupt_responses(fetched).withColumn("ingest_date", utc_date(F.col("fetched_at"))),
                                          f"{root}/malformed", ("ingest_date",)),
        lambda: lake.overwrite_table(catalog_lookups(read_table(spark, tables_dir, "asset_catalog"), patch), f"{root}/lookups"),
    ], spark)
    docs = ranked_patch_filter(read_table(spark, dealt or tables_dir, "match_docs"), patch).withColumn("patch", F.lit(patch))
    landed = landed_between(docs.unionByName(spark.table(table).where(F.col("patch") == F.lit(patch))), first, run_date)
    release = add_games(releases, landed, patch, names, run_date, ended=~F.col("patch").eqNullSafe(F.lit(patch)))
    lake.expire(spark, table, patch, run_date - dt.timedelta(days=RETENTION_DAYS))
    return release


def release_summary(releases: Releases, release: Release) -> list[tuple]:
    """(run_date, patch, report, games, report_rows, plays) of every report of a release."""
    games = releases.facts("games", release).where(
        (F.col("patch") == F.lit(release.patch)) & (F.col("ingest_date") <= F.lit(release.run_date)))
    parts = games.select(F.lit("games").alias("report"), F.lit(0).cast("long").alias("plays"))
    for name in REPORTS:
        parts = parts.unionByName(releases.report(name, release).select(F.lit(name).alias("report"), F.col(PLAYS.get(name, "times_played")).alias("plays")))
    found = {r["report"]: r for r in parts.groupBy("report").agg(F.count(F.lit(1)).alias("rows"), F.sum("plays").alias("plays")).collect()}
    count = lambda name, column: (found[name][column] or 0) if name in found else 0
    return [(release.run_date, release.patch, name, count("games", "rows"), count(name, "rows"), count(name, "plays")) for name in REPORTS]


def catch_up_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A daily run for every day of the version feed, in order and into one folder, through patch changes.

    Each run takes the patch that the feed lists first that day, or that of the run before, and publishes
    what one fresh run over everything landed by then would.  Repeating or resuming runs changes nothing.
    Returns one row per run date and report: run_date, patch, report, games covered, report_rows and plays.
    """
    root = (root or Workspace(spark, "catch-up").path).rstrip("/")
    releases, patch, names, rows = Releases(spark, root, FACTS), None, {}, []
    feed = versions.current_patch_by_day(read_table(spark, tables_dir, "version_feed"))
    days, complete = Workspace(spark, "landed-days"), None
    deal_by_day(spark, tables_dir, days)
    for run_date, listed in sorted(tuple(r) for r in feed.where("fetched_on IS NOT NULL").select("fetched_on", "patch").collect()):
        patch = listed or patch
        if patch not in names:
            names = {patch: NameLookup(read_table(spark, tables_dir, "asset_catalog"), patch)}
        rows += release_summary(releases, refresh_day(spark, tables_dir, root, run_date, patch, names[patch], days.path, complete))
        complete = run_date
    for name in ("match_docs", "match_responses"):
        days.delete(table_path(days.path, name))
    return spark.createDataFrame(rows, "run_date date, patch string, report string, games long, report_rows long, plays long")


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=DEFAULT_INGEST_DATE,
                  patch: str | None = None, output_root: str | None = None) -> DataFrame:
    """One run date end to end: retention, ingest, flatten, rarity, catalog refresh, reports.

    The games that the ladder's players had the day before are fetched into ``lake`` under ``output_root`` (by
    default a fresh run folder), and join the facts together with the landed documents of ``tables_dir``.
    Facts cover the patch to date, however old its first games are; nothing landed after the run date counts.
    The patch is the one that the version feed names for ``run_date``, unless one is given.

    A folder may be used across patches, and rerunning a date is safe.  Returns one row per step with the
    rows it produced; the first is the count of raw documents that retention keeps.
    """
    root = (output_root or Workspace(spark, "daily-refresh").path).rstrip("/")
    day = as_date(run_date)
    patch = patch or feed_patch(spark, tables_dir, day) or CURRENT_PATCH
    releases = Releases(spark, root, FACTS)
    first = unread_since(releases, patch, day)
    match_docs = read_table(spark, tables_dir, "match_docs").withColumn("patch", patch_of(F.col("info.game_version")))
    by_now = match_docs.where(F.col("ingest_date") <= F.lit(day))
    steps = [("retention", lake.retained(by_now, patch, day, RETENTION_DAYS).count())]
    ingested = daily_match_ingest(spark, tables_dir, day, lake_path=f"{root}/lake", patch=patch)
    steps.append(("ingest", ingested.count()))
    docs = landed_between(match_docs.unionByName(lake.read_lake(spark, f"{root}/lake")), first, day)
    names = NameLookup(read_table(spark, tables_dir, "asset_catalog"), patch)
    release = add_games(releases, ranked_patch_filter(docs, patch), patch, names, day, ended=~F.col("patch").eqNullSafe(F.lit(patch)))
    units = releases.facts("unit_facts", release)
    steps += [("flatten", units.count()), ("unit_rarity", units.select("unit_name", "unit_rarity").distinct().count())]
    steps.append(("catalog_refresh", refresh_catalog_lookups(spark, tables_dir, patch, lookups_root=f"{root}/lookups").count()))
    steps += [(f"report:{row[2]}", row[4]) for row in release_summary(releases, release)]
    return spark.createDataFrame(steps, "step string, rows bigint")
