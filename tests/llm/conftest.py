"""Small documents made up for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

from lobbylens.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "an of the river stone light wind house green seven walk under paper cloud iron gate silver north field song".split()


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences of random words."""
    text, left = [], words
    while left > 0:
        n = min(left, rng.randint(4, 12))
        text.append(" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n)).capitalize() + ".")
        left -= n
    return " ".join(text)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 30, 120, 400])) for _ in range(60)]
    passage = prose(rng, 90)
    near = []
    for i in range(25):
        words = base[i % 5].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return (base + near + [base[7]] * 6 + [prose(rng, 40) + "\n" + passage + "\n" + prose(rng, 50) for _ in range(8)]
            + [None, "", "   ", "\n\n", "word", "two words", "é" * 500, "ab" * 900, "a" * 1000, prose(rng, 9000),
               "Menu  of the whole site, home, about, contact\nown text"] + [f"\tMENU  of the whole site, home, about, contact \nno {i}" for i in range(6)])


@pytest.fixture(scope="session")
def rows(texts):
    return [(i * 3 + 1, t, [None, "en"][i % 2], f"src{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "hash").repartition(5)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def space(spark):
    return Workspace(spark, "test")
