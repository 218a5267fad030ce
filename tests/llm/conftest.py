"""Small invented documents with awkward cases, shared by the text-operator tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["the", "re", "ing", "on", "as", "er", "lo", "mi", "ña", "ü", "st"]
COMMON = "this line is long enough to count and shows up in many of the texts"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def prose(rng: random.Random, words: int) -> str:
    """Sentences with capital letters, commas and full stops."""
    parts = []
    while words > 0:
        size = rng.randint(4, 12)
        parts.append(sentence(rng, size).replace(" ", ", ", rng.random() < 0.4).capitalize() + ".")
        words -= size
    return " ".join(parts)


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """(doc_id, text), made up for the tests: copies, near copies, shared lines, empty and very long texts."""
    rng = random.Random(3)
    rows: list[tuple[int, str | None]] = [
        (0, None), (1, ""), (2, "   \n\t "), (3, "one"), (4, "one two"), (5, "ONE  two\n"), (6, "\n\n"),
        (7, "a\x1cb a\x85b a\xa0b"), (8, "\U0001f600 é́ 日本"), (9, sentence(rng, 30_000)),
    ]
    for i in range(10, 60):
        rows.append((i, "\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 8)))))
    for i in range(60, 90):
        lines = [sentence(rng, 12), rng.choice([COMMON, COMMON.upper(), f" \t{COMMON} "]), sentence(rng, 9)]
        rows.append((i, "\n".join(lines + lines[1:2] * (i % 2))))
    base = sentence(rng, 400)
    for i in range(90, 110):
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(i, rows[20][1]) for i in range(110, 118)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names the operators use inside."""
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, doc int").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
