"""Small document tables for the training-text operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; ids count from 0."""
    def make(*texts, **more):
        rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make
