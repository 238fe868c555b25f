"""Remove passages that repeat across documents: runs of sentences, and of words that end inside one."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.fingerprints import Fingerprints, utf8
from lobbylens.llm.frames import gathered
from lobbylens.llm.repeated_words import words_held_earlier
from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n\s]*|[.!?\n\s]+")
WORD = re.compile(r"[^ \t-\r]+")
SENTENCES = 3
MIN_BYTES = 100
LONG_BYTES = 250
LONG_WORDS = 50
PART_WORDS = 10


def spans(text: str | None, sentences: int = SENTENCES, closing: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, hash) of the run of sentences that begins at each sentence of ``text``.

    A run has ``sentences`` sentences, more while it has under MIN_BYTES bytes
    without blanks, and fewer once it has LONG_WORDS words or LONG_BYTES bytes.  Its
    hash ignores case and white space.  Runs that the text ends too early for are
    left out.

    With ``closing``, sentences at which no run ends get one that does: the shortest
    with LONG_WORDS words or LONG_BYTES bytes.  So short sentences that close a
    long passage belong to a run inside it.
    """
    pieces = SENTENCE.findall(text or "")
    split = [x.lower().split() for x in pieces]
    folded = ["".join(x) for x in split]
    ends = np.cumsum([0] + [len(utf8(x)) for x in folded])
    words = np.cumsum([0] + [len(x) for x in split])
    first = np.arange(len(pieces))
    enough = np.searchsorted(ends, ends[:-1] + MIN_BYTES)
    long = np.minimum(np.searchsorted(ends, ends[:-1] + LONG_BYTES), np.searchsorted(words, words[:-1] + LONG_WORDS))
    last = np.minimum(np.maximum(first + sentences, enough), long)
    whole = (last <= len(pieces)) & (np.diff(ends) > 0)
    first, last = first[whole], last[whole]
    if closing:
        open_ends = np.setdiff1d(np.flatnonzero(np.diff(ends) > 0) + 1, last)
        begin = np.maximum(np.searchsorted(ends, ends[open_ends] - LONG_BYTES, side="right"),
                           np.searchsorted(words, words[open_ends] - LONG_WORDS, side="right")) - 1
        first, last = np.append(first, begin[begin >= 0]), np.append(last, open_ends[begin >= 0])
    hashes = Fingerprints(np.frombuffer(utf8("".join(folded)), np.uint8)).of(ends[first], ends[last])
    return first, last, hashes.view(np.int64)


def _span_rows(sentences: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((doc_id, dict(zip(("first", "last", "hash"), spans(text, sentences, closing=True))))
                 for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"]))
        return gathered(found, "doc_id")
    return rows


def _covered(packed, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the stretches, each packed as begin and end."""
    change = np.zeros(size + 1, np.int64)
    packed = np.asarray(packed, np.int64)
    np.add.at(change, packed >> 32, 1)
    np.add.at(change, packed & 0xFFFFFFFF, -1)
    return np.cumsum(change)[:-1] > 0


def _left(text: str, sentences, words) -> tuple[int, int, str]:
    """(number of sentences, number cut, what is left) of a text without stretches of its sentences and of its words."""
    ends = np.cumsum([0] + [len(x) for x in SENTENCE.findall(text)])
    drop = _covered(sentences, len(ends) - 1)
    begin = np.array([x.start() for x in WORD.finditer(text)] + [len(text)])
    begin[0] = 0
    held = _covered(words, len(begin) - 1)
    edges = np.union1d(ends, begin[np.flatnonzero(np.diff(held, prepend=False, append=False))])
    low, high = edges[:-1], edges[1:]
    sentence = np.searchsorted(ends, low, side="right") - 1
    whole = (low == ends[sentence]) & (high == ends[sentence + 1])
    long = np.searchsorted(begin, high) - np.searchsorted(begin, low) >= PART_WORDS
    gone = drop[sentence] | (held[np.searchsorted(begin, low, side="right") - 1] & (whole | long))
    return len(drop), len(np.unique(sentence[gone])), "".join(text[a:b] for a, b in zip(low[~gone], high[~gone]))


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(len(SENTENCE.findall(text or "")), 0, text or "") if sentences is None else _left(text, sentences, words)
                for text, sentences, words in zip(batch["text"], batch["sentences"], batch["words"])]
        frame = pd.DataFrame(rows, columns=["n_sentences", "n_removed", "text"])
        frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield frame


def drop_repeated_spans(docs: DataFrame, space: Workspace, sentences: int = SENTENCES) -> DataFrame:
    """(doc_id, n_sentences, n_removed, text) without the passages that a document with a smaller doc_id holds.

    Every run of consecutive sentences is hashed (see ``spans``) and joined with
    all others.  The first document of each hash is found by a minimum that is
    combined before the shuffle, and only hashes of several documents are joined
    back.  Passages of LONG_WORDS words that begin or end inside a sentence are found
    word by word (see ``words_held_earlier``).

    A sentence goes if such a run covers it.  Of a sentence that a passage covers in
    part, that part goes if it has PART_WORDS words; ``n_removed`` counts it too.
    What a document repeats of itself alone stays.

    Null and empty texts come back empty, with no sentences.  Rows without a
    doc_id are left out.  A repeated row of a doc_id counts as the same document.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rows = saved(docs.mapInPandas(_span_rows(sentences), "doc_id long, first int, last int, hash long"), space, "spans")
    shared = (rows.groupBy("hash").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("latest"))
              .where("holder < latest").select("hash", "holder"))
    runs = rows.join(saved(shared, space, "repeated"), "hash").where("doc_id > holder")
    passages = words_held_earlier(docs, space, LONG_WORDS)
    packed = "shiftleft(cast({} AS long), 32) + {} AS {}"
    repeated = (runs.select("doc_id", F.expr(packed.format("first", "last", "sentences")))
                .unionByName(passages.select("doc_id", F.expr(packed.format("low", f"high + {LONG_WORDS}", "words"))),
                             allowMissingColumns=True)
                .groupBy("doc_id").agg(F.collect_set("sentences").alias("sentences"), F.collect_set("words").alias("words")))
    return docs.join(repeated, "doc_id", "left").mapInPandas(
        _without, "doc_id long, n_sentences long, n_removed long, text string")
