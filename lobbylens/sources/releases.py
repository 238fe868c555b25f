"""Fact and report tables that change together, one numbered release at a time.

A load writes the new rows of every fact table as one part, then the reports, and any sums they are built
from, into the slot that readers don't use, and last a row that names the release.  Readers follow that
row, so they see all of a release or none of it.  A load that stops before it leaves the last
release as it was, and its repeat writes the same part again.

Parts are merged like the digits of a binary number that counts up: a new part takes in the
parts below the first one that is free.  So facts lie in few parts, a row is written anew about as often as
the count of loads doubles, and parts are used again instead of deleted.  When rows are to be
forgotten, all that still count are written into one free part.  One load runs at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbylens.sources.workspace import path_exists

SLOTS = 2
WHOLE_PART = 8  # the lowest part that takes all rows when some are forgotten; parts below hold up to 255 later loads


class Release(NamedTuple):
    """One published state; bit i of ``parts`` tells whether part i of the fact tables belongs to it.

    ``basis`` tells what its sums rest on besides the facts; without one it has no sums.
    """

    number: int
    parts: int
    patch: str | None
    run_date: dt.date | None
    basis: str | None = None

    def part_numbers(self) -> list[int]:
        return [i for i in range(self.parts.bit_length()) if self.parts >> i & 1]


RELEASE_SCHEMA = "number long, parts long, patch string, run_date date, basis string"


def together(jobs: Iterable[Callable[[], object]], spark: SparkSession) -> list:
    """Run independent Spark jobs at the same time."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [x.result() for x in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


class Releases:
    """The tables under ``root``; ``schemas`` gives the columns of every fact table."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str | StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def latest(self) -> Release | None:
        """The release that readers see."""
        path = f"{self.root}/releases"
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema(f"{RELEASE_SCHEMA}, slot int").parquet(path).drop("slot")
        return max((Release(*r) for r in rows.collect()), default=None, key=lambda x: x.number)  # one row per slot

    def fact_path(self, name: str) -> str:
        return f"{self.root}/facts/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def facts(self, name: str, release: Release | None) -> DataFrame:
        """Rows of a fact table in ``release``; none without one."""
        if release is None:
            return self.spark.createDataFrame([], self.schemas[name])
        return self._parts(name, release.part_numbers())

    def _parts(self, name: str, parts: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.fact_path(name)}/part={i}" for i in parts])

    def report(self, name: str, release: Release | None = None) -> DataFrame:
        """A report table as of ``release``, by default the latest."""
        release = release or self.latest()
        return self.spark.read.parquet(f"{self.report_path(name)}/slot={release.number % SLOTS}")

    def sums(self, name: str, release: Release) -> DataFrame:
        """A table of sums as of ``release``."""
        return self.spark.read.parquet(f"{self.root}/sums/{name}/slot={release.number % SLOTS}")

    def _write_slot(self, folder: str, tables: Mapping[str, DataFrame], release: Release) -> None:
        together([lambda name=name, rows=rows: rows.write.mode("overwrite").parquet(
            f"{self.root}/{folder}/{name}/slot={release.number % SLOTS}") for name, rows in tables.items()], self.spark)

    def publish(self, new: Mapping[str, DataFrame], reports: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]],
                patch: str | None, run_date: dt.date | None = None, forget: Column | None = None,
                sums: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]] | None = None, basis: str | None = None) -> Release:
        """Add the ``new`` rows of every fact table and publish the ``reports`` built from all facts, as one release.

        ``forget`` is a condition on fact rows; those that meet it are dropped for good.  With ``sums``, the tables
        that it builds from all facts are kept with the release under their ``basis``, and ``reports`` gets them instead.
        """
        last = self.latest()
        used = last.parts if last else 0
        part = next(i for i in range(WHOLE_PART if forget is not None else 0, 64) if not used >> i & 1)
        merged = [i for i in (last.part_numbers() if last else []) if i < part or forget is not None]
        release = Release(last.number + 1 if last else 0, used & ~sum(1 << i for i in merged) | 1 << part, patch, run_date, basis)

        def write(name: str) -> None:
            rows = new[name]
            if merged:
                old = self._parts(name, merged)
                rows = rows.unionByName(old if forget is None else old.where(~F.coalesce(forget, F.lit(False))))
            rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.fact_path(name)}/part={part}")

        together([lambda name=name: write(name) for name in self.schemas], self.spark)
        tables = {name: self.facts(name, release) for name in self.schemas}
        if sums:
            summed = sums(tables)
            self._write_slot("sums", summed, release)
            tables = {name: self.sums(name, release) for name in summed}
        self._write_slot("reports", reports(tables), release)
        self._announce(release)
        return release

    def _announce(self, release: Release) -> None:
        values = [F.lit(value).cast(kind) for value, kind in zip(release, ("long", "long", "string", "date", "string"))]
        row = self.spark.range(0, 1, 1, 1).select(*[value.alias(name) for value, name in zip(values, Release._fields)])
        row.write.mode("overwrite").parquet(f"{self.root}/releases/slot={release.number % SLOTS}")
