"""Small corpora that the tests build, with the odd rows that every operator must bear."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Spark's Python workers import the library too, from wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SYLLABLES = "an be co du el fi ga ho in ka lo mu ne os pa".split()


def sentence(seed: int, words: int = 60) -> str:
    """Invented prose, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, source): NULLs, empty, blank and very long texts, repeated rows and odd characters."""
    long_text = " ".join(sentence(k, 500) for k in range(60))
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t ", "a"),
        (4, long_text, "b"),
        (5, "one", "b"),
        (5, "one", "b"),
        (6, "Élan ñandú 日本語 😀\x00 end", "c"),
        (None, "no id at all", "c"),
        (8, "a " * 400, "c"),
    ]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of (doc_id, text, source) rows, with columns whose names an operator might use itself."""

    def make(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return docs.selectExpr("*", "'x' as score", "1 as size", "'y' as spans", "0 as doc", "'z' as label", "2 as n_words")

    return make
