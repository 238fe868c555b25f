import time
from collections import defaultdict

from pyspark.sql import functions as F

from lobbylens.llm import line_dedup, sentence_spans
from lobbylens.sources.workspace import Workspace

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def test_shared_lines_equal_brute_force(docs, rows, space):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r[0]: tuple(r[1:]) for r in line_dedup.drop_shared_lines(docs, space).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 5


def test_very_long_texts_of_shared_lines(spark, space):
    """Five made-up logs that share 200,000 lines; each has one line of its own among them."""
    lines = F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.concat(i, F.lit(" a line that all of the five logs have in common")))
    own = F.concat(F.lit("own "), "id")
    text = F.array_join(F.array_insert(lines, 1000, own), "\n")
    logs = spark.range(5).select(F.col("id").alias("doc_id"), text.alias("text"))
    started = time.monotonic()
    got = line_dedup.drop_shared_lines(logs, space).select("doc_id", "n_lines", "n_dropped", F.left("kept", F.lit(9))).collect()
    assert time.monotonic() - started < 60
    assert sorted(map(tuple, got)) == [*[(i, 200_001, 200_000, f"own {i}") for i in range(4)], (4, 200_001, 0, "1 a line ")]


def test_shared_lines_without_rows(none, space):
    assert line_dedup.drop_shared_lines(none, space).collect() == []


def test_repeated_passages_go_but_the_first(docs, texts, space):
    got = {r["doc_id"]: r for r in sentence_spans.drop_repeated_spans(docs, space).collect()}
    assert len(got) == len(texts)
    passage = [i for i, t in enumerate(texts) if t and t.count("\n") == 2 and len(t) > 600]
    assert len(passage) == 8
    first, *others = (got[i * 3 + 1] for i in passage)
    assert first["n_removed"] == 0 and first["text"] == texts[passage[0]]
    for i, row in zip(passage[1:], others):
        before, middle, after = texts[i].split("\n")
        assert middle not in row["text"] and before in row["text"] and after in row["text"]
    assert got[7 * 3 + 1]["text"] == texts[7]
    clean = texts.index(None)
    assert got[clean * 3 + 1]["text"] == "" and got[clean * 3 + 1]["n_sentences"] == 0


def test_spans_of_long_and_short_sentences():
    long = "word " * 80
    first, last, _ = sentence_spans.spans(long + ". " + "Short one. " * 30)
    assert (first[0], last[0]) == (0, 1)
    assert all(last[1:] - first[1:] >= 3)
    assert len(sentence_spans.spans(None)[0]) == len(sentence_spans.spans("...")[0]) == 0


def test_long_passages_of_few_short_words_go(spark, space):
    """Made-up passages of 51 words in two sentences, between texts that differ."""
    words = [f"{a}{b}" for a in "abcdefg" for b in "aeioumnt"][:51]
    for i, cut in enumerate((26, 50, 1)):
        passage = " ".join(words[:cut]) + ". " + " ".join(words[cut:]) + ". "
        assert len("".join(passage.split())) < sentence_spans.LONG_BYTES
        around = [(f"Opening {x} of this text. ", f"Closing {x} of this text.") for x in ("one", "two", "three")]
        docs = spark.createDataFrame([(n, a + passage + b) for n, (a, b) in enumerate(around)], "doc_id long, text string")
        got = {r["doc_id"]: r["text"] for r in sentence_spans.drop_repeated_spans(docs, Workspace(spark, f"passage-{i}")).collect()}
        assert got == {n: a + passage * (n == 0) + b for n, (a, b) in enumerate(around)}


def test_passages_inside_sentences_go(spark, space):
    """Made-up passages of 51 words that begin and end inside a sentence of the text around them."""
    words = [f"{a}{b}" for a in "abcdefg" for b in "aeioumnt"][:51]
    passages = [" ".join(words), " ".join(words[:20]) + ". " + " ".join(words[20:]), ", ".join(reversed(words))]
    around = [("We read one", "before noon."), ("They heard two", "at night."), ("You wrote three", "in spring.")]
    docs = spark.createDataFrame([(p * 3 + n, f"{a} {passage} {b}") for p, passage in enumerate(passages) for n, (a, b) in enumerate(around)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: (r["n_removed"], r["text"]) for r in sentence_spans.drop_repeated_spans(docs, space).collect()}
    for p, passage in enumerate(passages):
        for n, (a, b) in enumerate(around):
            assert got[p * 3 + n] == ((0, f"{a} {passage} {b}") if n == 0 else (1 + (p == 1), f"{a} {b}"))


def test_what_only_one_document_repeats_stays(spark, space):
    """A made-up refrain, four times in one song, and a second song without it."""
    refrain = "The river runs down to the sea tonight. Nobody knows the name of the boat. We sing until the lanterns fade away. "
    songs = [(1, refrain * 4), (2, "Another song of the hills, with words of its own. " + "la " * 200)]
    got = sentence_spans.drop_repeated_spans(spark.createDataFrame(songs, "doc_id long, text string"), space).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["text"]) for r in got) == [(i, 0, t) for i, t in songs]


def test_spans_without_rows(none, space):
    assert sentence_spans.drop_repeated_spans(none, space).collect() == []
