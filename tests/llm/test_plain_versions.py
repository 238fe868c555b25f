"""Operators without SQL against plain loops that do the same."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import language_id, mixing, resampling, sentence_spans


def runs_of(text):
    """(first, last, folded text) of the runs that sentence deduplication compares, one sentence at a time."""
    pieces = sentence_spans.SENTENCE.findall(text or "")
    folded = ["".join(x.lower().split()) for x in pieces]
    size = lambda a, b: sum(len(x.encode()) for x in folded[a:b])
    words = lambda a, b: sum(len(x.split()) for x in pieces[a:b])
    long = lambda a, b: size(a, b) >= 250 or words(a, b) >= 50
    runs = set()
    for a in range(len(pieces)):
        ends = [b for b in range(a + 1, len(pieces) + 1) if long(a, b) or (b - a >= 3 and size(a, b) >= 100)]
        if folded[a] and ends:
            runs.add((a, ends[0]))
    ended = {b for _, b in runs}
    for b in range(1, len(pieces) + 1):
        starts = [a for a in range(b) if long(a, b)]
        if folded[b - 1] and b not in ended and starts:
            runs.add((starts[-1], b))
    return pieces, [(a, b, "".join(folded[a:b])) for a, b in sorted(runs)]


def words_of(text):
    """(begin, folded word) of each word."""
    return [(m.start(), "".join(c.lower() if c.isascii() else c for c in m[0])) for m in sentence_spans.WORD.finditer(text or "")]


def cut(text, pieces, gone, held):
    """(sentences cut, what is left) once sentences ``gone`` and the words ``held`` are taken out, one sentence at a time."""
    begins = [0] + [b for b, _ in words_of(text)][1:]
    word = -1
    number, left, at = 0, [], 0
    for i, piece in enumerate(pieces):
        parts = []  # of this sentence: [held, words that begin in it, characters]
        for place, c in enumerate(piece, at):
            new = word + 1 < len(begins) and begins[word + 1] == place
            word += new
            if not parts or parts[-1][0] != (word in held):
                parts.append([word in held, 0, ""])
            parts[-1][1] += new
            parts[-1][2] += c
        at += len(piece)
        kept = [x for h, n, x in parts if i not in gone and not (h and (len(parts) == 1 or n >= 10))]
        number += len(kept) < len(parts)
        left += kept
    return number, "".join(left)


def test_repeated_spans(docs, rows, space):
    rows = [r for r in rows if len(r[1] or "") < 20_000]
    found, pieces = defaultdict(list), {}
    passages = defaultdict(list)
    for doc_id, text, *_ in rows:
        pieces[doc_id], runs = runs_of(text)
        for a, b, key in runs:
            found[key].append((doc_id, a, b))
        words = [w for _, w in words_of(text)]
        for a in range(len(words) - 49):
            passages[" ".join(words[a:a + 50])].append((doc_id, a, a + 50))
    gone, held = ({doc_id: set() for doc_id in pieces} for _ in range(2))
    for out, groups in ((gone, found), (held, passages)):
        for places in groups.values():
            for doc_id, a, b in places:
                if doc_id > min(places)[0]:
                    out[doc_id] |= set(range(a, b))
    want = {i: (len(pieces[i]), *cut(text, pieces[i], gone[i], held[i])) for i, text, *_ in rows}
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 20_000)
    assert {r[0]: tuple(r[1:]) for r in sentence_spans.drop_repeated_spans(short, space).collect()} == want
    assert sum(x[1] for x in want.values()) > 50
    assert any(held[i] and x[1] > len(gone[i]) for i, x in want.items())


def test_importance_weights(docs, rows, space):
    target = {r[0] for r in rows if r[0] % 4 == 1}
    raw, good = Counter(range(500)), Counter(range(500))
    grams = {doc_id: resampling.grams(text, 500).tolist() for doc_id, text, *_ in rows}
    for doc_id, found in grams.items():
        raw.update(found)
        good.update(found if doc_id in target else [])
    ratio = {g: math.log(good[g] / good.total()) - math.log(raw[g] / raw.total()) for g in range(500)}
    got = resampling.resample(docs, docs.where(F.col("doc_id").isin(list(target))), space, share=0.3, buckets=500).collect()
    for r in got:
        found = grams[r["doc_id"]]
        assert r["log_weight"] == (pytest.approx(100 * sum(map(ratio.get, found)) / len(found), abs=1e-9) if found else None)
    weighted = sorted((r for r in got if r["log_weight"] is not None), key=lambda r: -r["draw"])
    assert {r["doc_id"] for r in got if r["selected"]} == {r["doc_id"] for r in weighted[:round(0.3 * len(weighted))]}


def test_sampling_probabilities(docs, rows):
    """Plain proportional fitting to two marginals; the scarcest cell decides how much stays."""
    targets = {"source": {"src0": 0.2, "src1": 0.3, "src2": 0.4, None: 0.1}, "lang": {"en": 0.7, None: 0.3}}
    tokens = Counter()
    for _, text, lang, source, _ in rows:
        tokens[source, lang] += len((text or "").split())
    tokens = {k: v for k, v in tokens.items() if v}
    weights = dict(tokens)
    for _ in range(300):
        for place, shares in enumerate(targets.values()):
            now = Counter()
            for cell, weight in weights.items():
                now[cell[place]] += weight
            weights = {cell: weight * shares[cell[place]] / now[cell[place]] for cell, weight in weights.items()}
    rates = {cell: weights[cell] / tokens[cell] for cell in weights}
    most = max(rates.values())
    got = mixing.mix_to_targets(docs.withColumn("topic", F.lit("one")), {}, targets=targets).collect()
    for r in got:
        if r["mix"]["n_tokens"]:
            assert r["mix"]["probability"] == pytest.approx(rates[r["source"], r["lang"]] / most, rel=1e-3)
    hashed = docs.select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 52)) / F.lit(float(1 << 52))).alias("drawn"))
    drawn = {r["doc_id"]: r["drawn"] for r in hashed.collect()}
    stay = {i for i, text, lang, source, _ in rows if not (text or "").split() or drawn[i] < rates[source, lang] / most}
    assert {r["doc_id"] for r in got} == stay and len(stay) < len(rows)


def test_language_scores():
    """Kernels of every two texts, counted as sets, and the regression solved on them."""
    texts = ["the old stone house by the river", "a green field and an iron gate", "das alte Haus aus Stein am Fluss",
             "ein grünes Feld und ein eisernes Tor", "la vieille maison de pierre", "un champ vert et une porte en fer"]
    labels, asked = ["en", "en", "de", "de", "fr", "fr"], ["the river and the gate", "das Feld am Haus", "une maison et un champ"]

    def kernel(a, b):
        total = 0
        for i in range(len(language_id.ORDERS)):
            x, y = ({g for g in language_id.presence(t).tolist() if g // language_id.BUCKETS == i} for t in (a, b))
            total += len(x & y) / math.sqrt(len(x) * len(y))
        return total / len(language_id.ORDERS)

    own = np.array([[kernel(a, b) for b in texts] for a in texts])
    # With every text as a landmark the approximation is exact, and this is plain kernel ridge regression.
    wanted = np.array([[1.0 if x == y else -1.0 for y in ("de", "en", "fr")] for x in labels])
    solved = np.linalg.solve(own + 1e-2 * len(texts) / 100 * np.eye(len(texts)), wanted)
    scores = np.array([[kernel(a, b) for b in texts] for a in asked]) @ solved
    model = language_id.fit([language_id.presence(x) for x in texts], labels)
    assert [x[0] for x in model.predict(asked)] == [("de", "en", "fr")[i] for i in scores.argmax(1)] == ["en", "de", "fr"]
    assert [x[1] for x in model.predict(asked)] == pytest.approx(np.clip((scores.max(1) + 1) / 2, 0, 1), abs=1e-3)
