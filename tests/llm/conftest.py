"""Small made-up corpora, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["th", "er", "é", "on", "an", "re", "la", "ß", "ou", "in", "st"]


def prose(pick: random.Random, n: int) -> str:
    """Made-up words with capitals, punctuation and line breaks."""
    out = []
    for _ in range(n):
        word = "".join(pick.choice(SYLLABLES) for _ in range(pick.randint(1, 4)))
        out.append((word.capitalize() if pick.random() < 0.1 else word) + pick.choice(["", "", "", "", ",", ".", "!!", " |", "\n"]))
    return " ".join(out)


# Texts that break careless code: nothing, white space of all kinds, one word, repeated lines, other scripts.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b", "\t a\x0bb\x0cc \r\n", "x x x x x x x x", "same line\nsame line\nother\nsame line\n", "漢字 🙂 ½ Σσς",
             "\u0085 \u00a0 \u2003", "*** ### <|>", "THE The the THE the The", "\\<s>\\\\</s>"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows of (doc_id, text) and their table, in which columns with clashing names are added."""
    pick = random.Random(11)
    texts = [prose(pick, pick.choice([3, 20, 60, 150])) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " more", prose(pick, 20000)] + ODD_TEXTS
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "k", 5, None) for i, t in rows], "doc_id long, text string, key string, size int, lost string")
    return rows, table.repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
