"""Team-composition archetypes: k-means over each board's active traits.

Each ranked board becomes a sparse 0/1 vector over the trait vocabulary
(active styles only); Spark ML's k-means groups the boards, and each group
is named after its most common traits.  The vocabulary and the centres are
bounded by the number of traits, never by the number of boards.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.operators.catalog import NameLookup
from lobbylens.operators.matches import game_id
from lobbylens.operators.reports import metrics_from_sums, placement_sums
from lobbylens.sources.workspace import checkpoint_root

DEFAULT_ARCHETYPES = 8
# Most distinct traits that board vectors tell apart; beyond it the rarest would be ignored.
MAX_TRAITS = 1 << 18
LABEL_TRAITS = 3


def board_traits(ranked: DataFrame, names: NameLookup) -> DataFrame:
    """One row per participant: match_id, board (position), placement, sorted distinct active trait names.

    Boards are keyed by position, so two participants sharing a placement stay
    apart, and a board without traits keeps an empty list.  Active means any
    style other than code 0 (no style).  Rows stay clustered by game, so the
    per-board grouping needs no shuffle.
    """
    ps = F.col("info.participants")
    zipped = F.arrays_zip(ps.placement.alias("placement"), ps.traits.alias("traits"))
    rows = ranked.select(game_id(ranked).alias("match_id"), F.posexplode(zipped).alias("board", "p")).select(
        "match_id", "board", F.col("p.placement").alias("placement"), F.explode_outer("p.traits").alias("t"))
    named = names.attach(rows.withColumn("trait_id", F.col("t.name")), "trait", "trait_id", "trait")
    active = ~F.col("t.style").eqNullSafe(F.lit(0)) & F.col("t").isNotNull()
    return named.groupBy("match_id", "board", "placement").agg(
        F.array_sort(F.collect_set(F.when(active, F.col("trait")))).alias("traits"))


def assign_archetypes(boards: DataFrame, k: int = DEFAULT_ARCHETYPES, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Add ``cluster`` to each board by k-means on its trait vector."""
    vectorizer = CountVectorizer(inputCol="traits", outputCol="features", binary=True, minDF=1.0, vocabSize=MAX_TRAITS)
    vectors = vectorizer.fit(boards).transform(boards)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).drop("features")


def archetype_labels(clustered: DataFrame, top: int = LABEL_TRAITS) -> DataFrame:
    """Name of each cluster: its ``top`` most frequent traits, most frequent first."""
    counts = clustered.select("cluster", F.explode("traits").alias("trait")).groupBy("cluster", "trait").count()
    order = Window.partitionBy("cluster").orderBy(F.col("count").desc(), F.col("trait"))
    ranked = counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= F.lit(top))
    return ranked.groupBy("cluster").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "trait"))), lambda s: s["trait"]),
                     " + ").alias("archetype"))


def composition_clusters(ranked: DataFrame, names: NameLookup, k: int = DEFAULT_ARCHETYPES,
                         seed: int = 7) -> DataFrame:
    """Placement metrics per archetype: cluster, archetype, boards and the four metrics.

    The boards are checkpointed, as every step of the fit reads them again.
    """
    checkpoint_root(ranked.sparkSession)
    clustered = assign_archetypes(board_traits(ranked, names).checkpoint(), k, seed)
    metrics = metrics_from_sums(placement_sums(clustered, ["cluster"]), ["cluster"])
    labels = archetype_labels(clustered)
    out = metrics.join(labels, "cluster", "left").withColumn("archetype", F.coalesce("archetype", F.lit("(no active trait)")))
    return out.select(F.col("cluster").cast("int").alias("cluster"), "archetype",
                      F.col("times_played").alias("boards"), "avg_placement", "top_4_pct", "top_1_pct", "times_played")
