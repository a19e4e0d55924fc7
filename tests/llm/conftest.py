"""Documents that every operator has to cope with, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the river and stone of a long road to old mill where rain falls on green hills by noon día über 北京".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(50) if rng.random() < 0.5 else ''}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null ids and texts, empty and blank texts, repeated rows, ties, copies and a very long text."""
    a, b = prose(1, 300), prose(2, 120)
    edited = " ".join("changed" if i == 150 else w for i, w in enumerate(a.split()))
    return [(1, a), (2, a), (3, edited), (4, b), (4, b), (None, b), (5, None), (None, None), (6, ""), (7, " \n\t "),
            (8, "one"), (9, "a b c d"), (10, b + "\n" + b + "\n\n" + b), (11, prose(3, 30) + " " + a[:900] + " " + prose(4, 40)),
            (12, "word " * 3000), (13, prose(5, 40_000)), (14, "x" * 100_000), (15, "  lead\u00a0 and\u2003trail  \x1c!"),
            (16, prose(6, 25).upper() + " <|endoftext|> it's"), (17, "\n".join([prose(7, 9)] * 4))]


@pytest.fixture(scope="session")
def odd_texts(spark, odd_rows):
    """The rows with an extra column whose name clashes with results."""
    return spark.createDataFrame([(*r, "kept") for r in odd_rows], "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def no_texts(spark):
    return spark.createDataFrame([], "doc_id long, text string")
