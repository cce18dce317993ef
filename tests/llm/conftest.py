"""Rows for the corpus operators; all texts, names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component long, hash string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from ``(doc_id, text, lang, source)``, with extra columns whose names clash."""

    def make(rows):
        return spark.createDataFrame([(*row, None, 1, "x") for row in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, blank, repeated and very long texts, and a row of nulls."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    return make_docs([(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", "a"), (4, "the cat", "en", None),
                      (4, "the cat", "en", None), (5, "The  cat", "fr", "b"), (6, long, "en", "b"),
                      (7, long + " end", "en", "b"), (8, "12 ## 34", None, "c"), (None, "the cat", None, None),
                      (9, "naïve Größe ▁ \u2028 日本語 🙂", "de", "")])


@pytest.fixture(scope="session")
def words():
    draw = random.Random(1)
    return ["".join(draw.choice("aeioubdfgklmnprstv") for _ in range(draw.randrange(2, 8))) for _ in range(3000)]
