"""Small documents for the text operators, made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "vel", "dor", "é", "an", "ip"]


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def changed(text: str, at: int, word: str) -> str:
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, short, empty and null texts, tied and repeated rows, one very long text."""
    long = prose(1, 400)
    rows = [(i, prose(i + 100, 30 + 7 * i)) for i in range(12)]
    rows += [(20, long), (21, long), (22, changed(long, 7, "Other")), (23, changed(long, 300, "word")), (24, long.upper())]
    rows += [(30, None), (31, ""), (32, " \t\n"), (33, "one"), (34, "One two"), (35, "one  two\x0bthree\n\nfour"), (36, "...")]
    rows += [(40, prose(5, 60)), (40, prose(5, 60)), (41, "It's <|endoftext|> here,  naïve “quotes” 漢字 and 12½ more."),
             (None, prose(6, 50)), (None, None), (50, prose(2, 30000))]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """``odd_texts`` as a table whose other columns have names that operators use too."""
    return spark.createDataFrame([(i, t, "x", 1, 2.0) for i, t in odd_texts],
                                 "doc_id long, text string, id string, hash int, toxic double").repartition(3).persist()


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.where("false")
