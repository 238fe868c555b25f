"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace


def _is_resolved(links: DataFrame) -> bool:
    """Whether every node points at one root, and no root points anywhere."""
    ends = links.selectExpr("node AS id", "1 AS up", "0 AS down").unionByName(links.selectExpr("root AS id", "0 AS up", "1 AS down"))
    ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b): component is the smallest id reachable.

    Alternates large-star and small-star steps: each hangs the neighbours of a
    node below the smallest of them, until every node points at its root.  The
    steps only aggregate minima and join, so a node with very many neighbours is
    never gathered.  Self-loops and repeated edges change nothing; no edges give
    no rows.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, step = saved(links, space, f"{name}-0"), 0
    while not _is_resolved(links):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = saved(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), space, f"{name}-least-{step}")
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root != least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.select("node", F.col("least").alias("root"))).distinct())
        step += 1
        links = saved(small, space, f"{name}-{step}")
    return links.select(F.col("node").alias("id"), F.col("root").alias("component")).unionByName(
        links.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct())
