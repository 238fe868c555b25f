"""Sample a corpus so that its tokens meet target shares by source, language and topic."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1_000_000
NULL = "\x01"  # stands for a null source, language or topic while weights are fitted
# Topics told by what a text contains; the first that matches counts.
TOPICS = {"table": r" \| ", "contact": r"\S@\S+\.\S", "licence": r"(?i)\b(copyright|licen[cs]e)", "notice": r"\w!!(\s|$)"}


def topic(text: Column, patterns: Mapping[str, str] = TOPICS, otherwise: str = "prose") -> Column:
    found = F.lit(otherwise)
    for name, pattern in reversed(patterns.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def tempered(shares: pd.Series, power: float) -> pd.Series:
    """Shares raised to ``power`` and scaled to one: below 1, large parts shrink and small ones grow."""
    raised = shares ** power
    return raised / raised.sum()


def rake(cells: pd.DataFrame, tokens: str, targets: Mapping[str, pd.Series], rounds: int = 200,
         tolerance: float = 1e-6) -> np.ndarray:
    """Token weights of ``cells`` that meet every target marginal (iterative proportional fitting).

    ``targets`` has, for each column, the share of every value.  Shares are scaled
    to the values that have tokens.  Each round scales the weights to one marginal
    after the other until none is off by more than ``tolerance``.
    """
    weights = cells[tokens].to_numpy(float)
    weights = weights / max(weights.sum(), 1)
    plans = []
    for column, shares in targets.items():
        codes, values = pd.factorize(cells[column])
        wanted = np.array([float(shares.get(v, 0)) for v in values]) * (np.bincount(codes, weights) > 0)
        plans.append((codes, wanted / max(wanted.sum(), 1e-300)))
    for _ in range(rounds):
        off = 0.0
        for codes, wanted in plans:
            now = np.bincount(codes, weights, len(wanted))
            off = max(off, float(np.abs(now - wanted).max(initial=0)))
            weights = weights * np.divide(wanted, now, out=np.zeros(len(now)), where=now > 0)[codes]
        if off < tolerance:
            break
    return weights


def sampling_rates(cells: pd.DataFrame, tokens: str, targets: Mapping[str, pd.Series], share: float | None = None) -> np.ndarray:
    """The part of each cell to keep, so that ``share`` of all tokens stay and come as near to ``targets`` as they can.

    A cell that holds no more than its weight asks for stays whole.  The others are
    raked again for what is then left of each target, until all can supply their
    weight.  Without ``share``, as much stays as meets the targets exactly, so the
    scarcest cell decides how much that is.  Cells without tokens stay.
    """
    held = cells[tokens].to_numpy(float)
    rates, free = np.ones(len(cells)), np.flatnonzero(held > 0)
    if share is None:
        kept = rake(cells.iloc[free], tokens, targets) / held[free]
        rates[free] = kept / max(kept.max(initial=0), 1e-300)
        return rates
    left = share * held.sum()
    while len(free):
        part = cells.iloc[free]
        wanted = left * rake(part, tokens, targets)
        whole = wanted >= held[free] * (1 - 1e-9)
        if not whole.any():
            rates[free] = wanted / held[free]
            break
        supplied = np.where(whole, held[free], 0)
        rest = pd.Series(np.maximum(wanted - supplied, 0))
        targets = {column: rest.groupby(part[column].to_numpy()).sum() for column in targets}
        left, free = max(left - supplied.sum(), 0), free[~whole]
    return rates


def mix_to_targets(docs: DataFrame, powers: Mapping[str, float], tokens: Column | None = None, seed: int = 7,
                   targets: Mapping[str, Mapping[str, float]] | None = None, share: float | None = None) -> DataFrame:
    """The sampled rows of ``docs``, as they are, with ``mix``: a struct of n_tokens, topic and probability.

    The target shares of ``source``, ``lang`` and ``topic`` are those given in
    ``targets``, or else the corpus's own shares raised to ``powers``.  Tokens are
    summed over all documents by cell (source, language and topic); raking gives
    each cell a token weight, and from that the probability with which its documents
    stay.  ``share`` is the part of all tokens to keep; cells too small to supply
    their weight then stay whole (see ``sampling_rates``).  Whether a document stays
    depends on its doc_id and ``seed`` only, so reruns agree.

    Only the sums by cell reach the driver, MAX_CELLS at most; more raise an error.
    A null source or language is a value of its own.  Null and empty texts have no
    tokens, change no share, and stay.  A column ``topic`` of ``docs`` takes the place of the
    one told from the text.  If ``docs`` has a column ``mix``, that one stays and none is added.
    """
    columns = docs.columns
    told = F.col("topic") if "topic" in columns else topic(F.coalesce("text", F.lit("")))
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), ""))
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", told.alias("topic"),
                       (size if tokens is None else tokens).cast("long").alias("n_tokens"))
    by = ["source", "lang", "topic"]
    cells = docs.groupBy(by).agg(F.sum("n_tokens").alias("tokens")).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(by)}; use coarser ones")
    cells[by] = cells[by].astype(object).where(cells[by].notna(), NULL)
    shares = {}
    for column in by:
        given = (targets or {}).get(column)
        own = cells.groupby(column)["tokens"].sum()
        own = own / max(own.sum(), 1)
        shares[column] = (pd.Series({NULL if k is None else k: v for k, v in given.items()}, dtype=float) if given
                          else tempered(own, powers.get(column, 1.0)))
    rate = sampling_rates(cells, "tokens", shares, share)
    rows = [(*(None if v == NULL else v for v in key), float(p))
            for key, p in zip(cells[by].itertuples(index=False, name=None), rate)]
    table = docs.sparkSession.createDataFrame(rows, "_source string, _lang string, _topic string, probability double")
    same = [docs[k].eqNullSafe(table[f"_{k}"]) for k in by]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    stays = (F.col("n_tokens") == 0) | (drawn < F.col("probability"))
    mix = [] if "mix" in columns else [F.struct("n_tokens", "topic", "probability").alias("mix")]
    return docs.join(F.broadcast(table), same[0] & same[1] & same[2]).where(stays).select("row.*", *mix)
