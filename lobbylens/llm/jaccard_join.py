"""Link documents that share most of their word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.components import connected_components
from lobbylens.llm.fingerprints import mix, shingles, word_hashes
from lobbylens.llm.storage import saved
from lobbylens.operators.joins import join_dimension
from lobbylens.sources.workspace import Workspace

MINHASHES = 136
MISS = 1e-7
GROUP = 32  # documents whose tokens are united in the token-group matrix
BLOCK = 2048  # documents compared in one task
BLOCK_TOKENS = 4_000_000
COLUMNS = 4096


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): the most rows per band with which two sets of that similarity share no band once in 1 / MISS."""
    best = MINHASHES, 1
    for rows in range(1, MINHASHES):
        agree = (percent / 100) ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log1p(-agree))
        if bands * rows <= MINHASHES:
            best = bands, rows
    return best


def band_hashes(tokens: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's minimum under ``rows`` hash functions."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 8192):
        part = tokens[start:start + 8192]
        least = np.minimum(least, (factors[:, None] * part[None, :]).min(axis=1))
    least = least.reshape(bands, rows)
    found = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        found = mix(found + least[:, i])
    return found.view(np.int64)


def _sketch_rows(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = (shingles(word_hashes(text), size) for text in batch["text"])
            found = [(len(x), xxhash.xxh3_128_digest(x.tobytes()), band_hashes(x, bands, rows)) if len(x) else (0, None, None)
                     for x in sets]
            frame = pd.DataFrame(found, columns=["n_shingles", "set_id", "bands"])
            frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield frame
    return sketch


def _token_rows(size: int):
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "family": batch["family"], "block": batch["block"],
                                "tokens": [shingles(word_hashes(text), size).tobytes() for text in batch["text"]]})
    return tokens


def _single_tokens(size: int, percent: int):
    """Every shingle of a document as a row, with the document's ``prefix``: of two linked sets, in any one
    order of shingles, so many first ones of each have a shingle in common."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                sets = [shingles(word_hashes(text), size) for text in part["text"]]
                counts = np.array([len(x) for x in sets])
                yield pd.DataFrame({"family": np.repeat(part["family"].to_numpy(), counts), "doc_id": np.repeat(part["doc_id"].to_numpy(), counts),
                                    "token": np.concatenate(sets).view(np.int64), "size": np.repeat(counts, counts),
                                    "prefix": np.repeat(counts - (counts * percent + 99) // 100 + 1, counts)})
    return tokens


def _split_families(docs: DataFrame, members: DataFrame, size: int, percent: int, space: Workspace) -> DataFrame:
    """(doc_id, family): smaller families of the documents in ``members`` (doc_id, family), without losing a link.

    Half-alike documents, such as pages made from one template, chain into large families.  Taking the
    shingles that are rarest in the family first, two linked documents share one of their first ones, which are
    hardly ever the template's; so only documents that do stay together.  Those that share none are left out.
    """
    rows = saved(join_dimension(docs, members, "doc_id", "inner").mapInPandas(
        _single_tokens(size, percent), "family long, doc_id long, token long, size int, prefix int"), space, "family-tokens")
    key = ["family", "token"]
    held = saved(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), space, "held-tokens")
    # Shingles that only one document holds come first; they fill part of its prefix.
    first = (rows.join(held, key).groupBy("family", "doc_id", "size", "prefix").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("found"))
             .withColumn("room", F.col("prefix") - F.col("size") + F.size("found")).where("room > 0")
             .select("family", "doc_id", F.explode(F.slice("found", F.lit(1), F.col("room"))).alias("x")).select("family", "doc_id", "x.token"))
    first = saved(first, space, "first-tokens")
    hubs = first.groupBy(key).agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = first.join(saved(hubs, space, "token-hubs"), key).select(F.col("doc_id").alias("a"), "b")
    return connected_components(links, space, "split-families").select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each token set the smallest position that links reach; sets link at ``percent`` % Jaccard similarity or more.

    Sets are ordered by their smallest shared token, which alike sets mostly have in
    common, and every GROUP of them is united into one row of the token-group
    matrix.  A set's overlap with a union bounds its overlap with each member, so
    only groups that could hold a link are opened, and their members compared.
    """
    count, sizes = len(sets), np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(count), sizes)
    _, columns, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[columns] > 1  # a token of one set adds to no overlap
    owners, columns = owners[shared], np.unique(columns[shared], return_inverse=True)[1]
    first = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(first, owners, columns)
    order = np.lexsort((sizes, first))
    place = np.argsort(order)
    owners, sizes = place[owners], sizes[order]
    by_column = np.argsort(columns, kind="stable")
    owners, columns = owners[by_column], columns[by_column]
    width = int(columns[-1]) + 1 if len(columns) else 0
    cuts = np.searchsorted(columns, np.arange(0, width + COLUMNS, COLUMNS))

    def matrices() -> Iterator[np.ndarray]:
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            part = np.zeros((count, min(COLUMNS, width - i * COLUMNS)), np.float32)
            part[owners[a:b], columns[a:b] - i * COLUMNS] = 1
            yield part

    starts = np.arange(0, count, GROUP)
    opened = np.ones((count, len(starts)), bool)
    if len(starts) > 1:
        bound = np.zeros((count, len(starts)), np.float32)
        for part in matrices():
            bound += part @ np.maximum.reduceat(part, starts).T
        least = np.minimum.reduceat(sizes, starts)
        opened = bound * (100 + percent) >= percent * (sizes[:, None] + least)
    overlap = np.zeros((count, count), np.float32)
    for part in matrices():
        for group, start in enumerate(starts):
            asking = np.flatnonzero(opened[:, group])
            if len(asking):
                overlap[asking, start:start + GROUP] += part[asking] @ part[start:start + GROUP].T
    links = overlap * (100 + percent) >= percent * (sizes[:, None] + sizes)
    links |= links.T
    np.fill_diagonal(links, True)
    roots = np.arange(count)
    while True:
        reached = np.where(links, roots, count).min(axis=1)
        reached = reached[reached]
        if (reached == roots).all():
            break
        roots = reached
    least = np.full(count, count)
    np.minimum.at(least, roots, order)
    return least[roots][place]


def _links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that join what belongs together among the rows of each (task, family)."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = [np.empty((0, 2), np.int64)]
        for _, family in rows.groupby("family"):
            family = family.drop_duplicates("doc_id").sort_values("doc_id")
            ids = family["doc_id"].to_numpy()
            if len(ids) > 1:
                pairs.append(np.column_stack([ids, ids[linked([np.frombuffer(x, np.uint64) for x in family["tokens"]], percent)]]))
        pairs = np.concatenate(pairs)
        return pd.DataFrame(pairs[pairs[:, 0] != pairs[:, 1]], columns=["a", "b"])

    return members.groupBy("task").applyInPandas(link, "a long, b long")


def _parts(rows: str, tokens: str | None = None):
    """Number of blocks for so many rows and tokens."""
    parts = F.ceil(F.col(rows) / F.lit(BLOCK))
    return (F.greatest(parts, F.ceil(F.col(tokens) / F.lit(BLOCK_TOKENS))) if tokens else parts).cast("int")


def _relabelled(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its label, where ``labels`` (id, label) has one."""
    return (rows.join(labels.withColumnRenamed("id", column), column, "left")
            .withColumn(column, F.coalesce("label", column)).select(rows.columns))


def _across_blocks(tokens: DataFrame, within: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """(doc_id, component) of families that fill several blocks, given the links ``within`` each block.

    One document of each component is compared with those of the other blocks
    first, which joins most of a family.  What is then outside a family's largest
    component is compared with every block of the family.

    A document is in one block, and the links found there lead straight to the
    smallest of its component; so labels are looked up, and only links between
    components are left to resolve at the end.
    """
    spread = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    labels = lambda links: links.toDF("id", "label")

    leaders = tokens.join(within.select(F.col("a").alias("doc_id")), "doc_id", "left_anti").drop("block")
    size = leaders.groupBy("family").agg(F.count("*").alias("n")).select("family", _parts("n").alias("parts"))
    leaders = leaders.join(size, "family").withColumn("task", F.struct("family", spread("parts").alias("i"), F.lit(0).alias("j")))
    joined = saved(_links(leaders, percent), space, "leader-links")
    now = _relabelled(tokens.select("doc_id", "family", F.col("doc_id").alias("component")), "component", labels(within))
    now = saved(_relabelled(now, "component", labels(joined)), space, "labelled")
    main = (now.groupBy("family", "component").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")))
    plan = saved(main.select("family", F.col("most.component").alias("main"), _parts("n").alias("blocks"),
                             F.expr("n - most.n").alias("outside")).where("outside > 0").withColumn("parts", _parts("outside")),
                 space, "outside")
    now = now.select("doc_id", "component")
    if plan.isEmpty():
        return now
    rows = tokens.drop("block").join(now, "doc_id").join(plan, "family")
    residents = rows.withColumn("i", spread("blocks")).withColumn("j", every("parts"))
    visitors = rows.where("component != main").withColumn("j", spread("parts")).withColumn("i", every("blocks"))
    both = residents.unionByName(visitors).select("doc_id", "family", "tokens", F.struct("family", "i", "j").alias("task"))
    links, names = saved(_links(both, percent), space, "visitor-links"), now.toDF("id", "label")
    between = _relabelled(_relabelled(links, "a", names), "b", names)
    return _relabelled(now, "component", labels(connected_components(between, space, "between")))


def similar_documents(docs: DataFrame, space: Workspace, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by a Jaccard similarity of ``percent`` % or more.

    A document's set is its distinct shingles of ``size`` words (A-Z in lower case,
    parted by ASCII white space); a shorter text is one shingle.  ``component_id``
    is the smallest doc_id that links reach.

    Equal sets are compared once.  Documents that share a band of minhashes form
    families; a pair at the threshold misses its family once in ten million.  Inside
    a family, similar documents are grouped and compared by a token-group matrix
    (``linked``), exactly and in blocks of bounded size, so neither a boilerplate
    passage nor thousands of near copies gather in one task, and no pairs are
    written: each block returns only the links that join its components.  Families
    that fill several blocks are split first (``_split_families``), as many of
    them only chain documents that are half alike.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    without a doc_id are left out; repeated rows of a doc_id give repeated results.
    """
    bands, rows = banding(percent)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    sketches = saved(docs.mapInPandas(_sketch_rows(size, bands, rows),
                                      "doc_id long, n_shingles long, set_id binary, bands array<long>"), space, "sketches")
    firsts = (sketches.where("n_shingles > 0").groupBy("set_id")
              .agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n_shingles")))
    firsts = saved(firsts, space, "firsts")
    banded = (sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    buckets = (banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
               .where("least != most").select("band", "least"))
    alike = banded.join(saved(buckets, space, "buckets"), "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    families = connected_components(alike, space, "families")
    members = saved(families.join(firsts, families["id"] == firsts["first"])
                    .select(F.col("id").alias("doc_id"), F.col("component").alias("family"), "n_shingles"), space, "members")
    sized = lambda rows: (rows.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("tokens"))
                          .where("n > 1").select("family", _parts("n", "tokens").alias("blocks")))
    large = saved(sized(members).where("blocks > 1").select("family"), space, "large-families")
    if not large.isEmpty():
        chained = members.join(large, "family", "left_semi")
        split = _split_families(docs, chained.select("doc_id", "family"), size, percent, space)
        members = saved(members.join(large, "family", "left_anti").unionByName(
            chained.drop("family").join(split, "doc_id").select(members.columns)), space, "split-members")
    sizes = sized(members)
    members = saved(members.join(sizes, "family")
                    .withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))),
                    space, "placed")
    total = members.agg(F.sum("n_shingles"), F.max("blocks")).first()
    tokens = join_dimension(docs, members.select("doc_id", "family", "block"), "doc_id", "inner")
    tokens = saved(tokens.mapInPandas(_token_rows(size), "doc_id long, family long, block int, tokens binary"), space, "tokens")
    # Small families share tasks; a block of a large one has its own.
    shared = F.pmod(F.xxhash64("family"), F.lit(1 + (total[0] or 0) * 4 // BLOCK_TOKENS))
    task = F.struct(F.when(F.col("block").isNull(), shared).otherwise(F.col("family")).alias("i"), F.col("block").alias("j"))
    links = saved(_links(tokens.withColumn("task", task), percent), space, "links")
    classes = links.toDF("id", "component")
    if (total[1] or 0) > 1:
        large = _across_blocks(tokens.where("block IS NOT NULL"), links, percent, space).toDF("id", "component")
        classes = classes.join(large, "id", "left_anti").unionByName(large)
    roots = (firsts.join(classes, firsts["first"] == classes["id"], "left")
             .select("set_id", F.coalesce("component", "first").alias("component_id")))
    return (sketches.drop("bands").join(roots, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
