"""Remove every stretch of text that occurs elsewhere in the corpus, to the byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.fingerprints import Fingerprints, mix, utf8
from lobbylens.llm.frames import gathered
from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

LENGTH = 400
TRIGGER = 32
STEP = 128
PIECE = 1 << 23  # texts are parsed in pieces of so many starts
PHRASES = "doc_id long, inner long, outer long, low int, high int"
STRINGS = "doc_id long, inner long, string long, start int, single boolean"


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost least value in every window of ``width`` values."""
    place = np.uint64((1 << 24) - 1)
    packed = (values & ~place) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(packed) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(packed)] = packed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(packed) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & place).astype(np.int64)


def phrases(values: np.ndarray, length: int = LENGTH, trigger: int = TRIGGER, step: int = STEP) -> dict[str, np.ndarray]:
    """Group the starts of all strings of ``length`` bytes, or word hashes, of a text by the trigger inside them.

    The trigger of a string is the place in it with the least rolling hash, so equal
    strings have it at the same distance from their start.  A phrase is a run of
    starts with one trigger at distances of one ``step``.  ``inner`` is the fingerprint
    of what all strings of such a run hold, whatever part of the run a text has:
    equal strings agree on it.  ``outer`` is that of the whole run: phrases that
    agree on it hold the same strings.
    """
    out = {"inner": [], "outer": [], "low": [], "high": []}
    trigger, step = min(trigger, length), min(step, length)
    for base in range(0, max(len(values) - length + 1, 0), PIECE):
        text = values[base:base + PIECE + length - 1]
        prints, others = Fingerprints(text), Fingerprints(text, 1)
        at = np.arange(len(text) - trigger + 1)
        anchors = _sliding_argmin(prints.of(at, at + trigger), length - trigger + 1)
        starts = np.arange(len(anchors))
        steps = (anchors - starts) // step
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (steps[1:] != steps[:-1])
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(anchors)) - 1
        common = anchors[low] - steps[low] * step
        inner = mix(prints.of(common, common + length - step + 1) + steps[low].astype(np.uint64))
        shape = ((common - low) << 32 | (high - low)).astype(np.uint64)
        out["inner"].append(inner.view(np.int64))
        out["outer"].append(mix(others.of(low, high + length) + shape).view(np.int64))
        out["low"].append(low + base)
        out["high"].append(high + base)
    return {k: np.concatenate([np.empty(0, np.int64), *v]) for k, v in out.items()}


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(utf8(text), np.uint8)


def phrase_rows(length: int, trigger: int = TRIGGER, step: int = STEP, read: Callable[[str | None], np.ndarray] = _bytes):
    """The phrases of each text, which ``read`` turns into bytes or word hashes."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((doc_id, phrases(read(text), length, trigger, step))
                 for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"]))
        return gathered(found, "doc_id")
    return rows


def string_rows(length: int, read: Callable[[str | None], np.ndarray] = _bytes):
    """One row per string of the phrases in question, under two fingerprints."""
    def strings(text: str | None, asked) -> dict[str, np.ndarray]:
        text = read(text)
        low, high, inner = (np.array([x[k] for x in asked], np.int64) for k in ("low", "high", "inner"))
        sizes = high - low + 1
        starts = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return {"inner": np.repeat(inner, sizes), "string": Fingerprints(text, 2).of(starts, starts + length).view(np.int64),
                "start": starts, "single": np.repeat(np.array([x["single"] for x in asked], bool), sizes)}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((doc_id, strings(text, asked)) for batch in batches
                 for doc_id, text, asked in zip(batch["doc_id"], batch["text"], batch["asked"]))
        return gathered(found, "doc_id")
    return rows


def _without(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, repeated in zip(batch["text"], batch["repeated"]):
                values = _bytes(text)
                change = np.zeros(len(values) + 1, np.int64)
                if repeated is not None:
                    packed = np.asarray(repeated, np.int64)
                    np.add.at(change, packed >> 32, 1)
                    np.add.at(change, (packed & 0xFFFFFFFF) + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(values), int(gone.sum()), spans, values[~gone].tobytes()))
            frame = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield frame
    return cut


def drop_repeated_bytes(docs: DataFrame, space: Workspace, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) without any byte of a ``length``-byte string that starts elsewhere too.

    The corpus is parsed into phrases at triggers of a rolling hash (``phrases``).
    Equal phrases stand for one entry of a dictionary, so copied text is compared
    once however often it occurs: phrases whose inner part is unique hold nothing
    repeated; phrases that are equal as a whole are repeated in every byte; only
    where the inner part repeats and the whole doesn't, at the ends of copied
    stretches, are the strings of one phrase per dictionary entry compared one by
    one.  All comparisons are joins and counts of fingerprints of 128 bits.

    All occurrences go, the first included, judged on the input.  Null and empty
    texts have no bytes.  ``kept`` is binary: a cut may part a character.  Rows
    without a doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    parse = saved(docs.mapInPandas(phrase_rows(length), PHRASES), space, "phrases")
    alike = (parse.groupBy("inner").agg(F.count("*").alias("n"), F.min("outer").alias("least"), F.max("outer").alias("most"))
             .where("n > 1").select("inner", F.expr("least = most").alias("same")))
    alike = saved(parse.join(saved(alike, space, "repeated-inner"), "inner"), space, "alike")
    entries = (alike.where("NOT same").groupBy("inner", "outer")
               .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high")).alias("one")))
    entries = saved(entries, space, "entries")
    packed = F.expr("shiftleft(cast(low AS long), 32) + high AS repeated")
    whole = alike.where("same").select("doc_id", packed).unionByName(
        alike.where("NOT same").join(entries.where("n > 1").select("inner", "outer"), ["inner", "outer"]).select("doc_id", packed))
    asked = (entries.select("one.doc_id", F.struct("one.low", "one.high", "inner", F.expr("n = 1").alias("single")).alias("ask"))
             .groupBy("doc_id").agg(F.collect_list("ask").alias("asked")))
    strings = saved(docs.join(asked, "doc_id").mapInPandas(string_rows(length), STRINGS), space, "strings")
    twice = strings.groupBy("inner", "string").agg(F.count("*").alias("n")).where("n > 1").select("inner", "string")
    twice = saved(twice, space, "repeated-strings")
    edges = (strings.where("single").join(twice, ["inner", "string"])
             .select("doc_id", F.expr("shiftleft(cast(start AS long), 32) + start AS repeated")))
    repeated = whole.unionByName(edges).groupBy("doc_id").agg(F.collect_list("repeated").alias("repeated"))
    return docs.join(repeated, "doc_id", "left").mapInPandas(
        _without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
