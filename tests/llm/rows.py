"""Small document tables. All texts are made up for the tests."""

from __future__ import annotations

import random

ODD = [(900, None), (901, ""), (902, " \n "), (903, "é"), (None, "without an id"), (904, "x" * 40_000)]


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))


def documents(spark, rows):
    """(doc_id, text) rows with other columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "l", 1, 2) for i, t in rows], "doc_id long, text string, line string, row int, n int")
